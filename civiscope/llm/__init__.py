"""Operators that turn a raw text corpus into training data for language models.

Each operator takes a DataFrame of documents with a BIGINT ``doc_id`` and a STRING ``text``.
Unless documented otherwise:

- it returns one row per input row, and an empty DataFrame for empty input;
- null text is treated as empty, and long text is never truncated;
- IDs may be null or duplicated, and duplicate rows produce the same result;
- other columns pass through, unless a result column of the same name overwrites them.

The rest of the library does not depend on this package.
"""
