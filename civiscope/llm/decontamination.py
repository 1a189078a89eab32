"""Benchmark contamination detection using a prefix-filtered set containment join.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency.
A document can contain the window only if it has every shingle, so a one-token prefix is enough.
Joining on that rarest token yields few candidates. Those that pass the length and positional
filters are then verified word by word. Everything runs in Spark SQL.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from civiscope.llm.corpus import (
    join_on_row_key,
    broadcast_if_small,
    filter_by_keys,
    row_key,
    text_or_empty,
)
from civiscope.operators.frames import join_aggregate, with_columns_once
from civiscope.storage.workspace import materialize

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)

# Caps the Bloom filter of benchmark shingles at 2**20 rows of 64 bits, for any benchmark size.
_FILTER_BLOCK_BITS = 20


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words inside a benchmark window) and the sorted ``item_ids``.

    See :func:`find_window_matches` for the matching rules. Items with a null ID count towards
    ``n_hit`` but are not listed, and duplicate IDs are listed once. Null or empty text has zero
    words, an empty benchmark matches nothing, and duplicate rows get identical results. Other
    columns pass through.
    """
    matches = find_window_matches(documents, benchmark, window_words, shingle_words)
    matched_positions = sequence("start", col("start") + col("length") - 1)
    hits = matches.groupBy("row_key").agg(
        size(array_distinct(flatten(collect_set(matched_positions)))).alias("n_hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    n_words = size(_tokenize_words()).cast("long")
    return join_on_row_key(documents.withColumn("n_words", n_words), hits).withColumns(
        {
            "n_hit": coalesce("n_hit", lit(0)).cast("long"),
            "item_ids": coalesce(
                "item_ids", array().cast(hits.schema["item_ids"].dataType)
            ),
        }
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
) -> DataFrame:
    """Drop rows whose text contains a benchmark window, leaving the rest unchanged.

    Rows with null or empty text are kept. Duplicate rows are either all kept or all dropped.
    """
    matches = find_window_matches(documents, benchmark, window_words, shingle_words)
    return filter_by_keys(documents, matches.select("row_key").distinct(), "anti")


def find_window_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
) -> DataFrame:
    """Return ``row_key``, ``item_id``, ``start`` and ``length`` (in words) for each window match.

    ``benchmark`` must have ``item_id`` and ``text``. A window is ``window_words`` consecutive words
    of an item, or the whole of a shorter, non-empty item. Matching is ASCII case-insensitive.
    ``shingle_words`` affects only the number of candidates, never the result.
    """
    item_windows = materialize(_build_benchmark_windows(benchmark, window_words))
    shingles = materialize(_build_window_shingles(item_windows, shingle_words))
    candidates = materialize(
        _find_candidate_shingles(documents, shingles, window_words)
    )
    prefixes = _select_rarest_shingles(shingles, candidates)

    start = col("position") - col("offset")
    length = col("length")
    is_within_bounds = (length <= col("n_words")) & start.between(
        0, col("n_words") - length
    )
    passage = F.slice("context", start - col("context_start") + 1, length)
    is_match = when(is_within_bounds, array_join(passage, " ") == col("window"))
    window_bytes = octet_length("window")
    return (
        candidates.join(broadcast_if_small(prefixes, window_bytes), ["token", "width"])
        .where(is_match)
        .join(broadcast_if_small(item_windows, window_bytes), "window")
        .select("row_key", "item_id", start.alias("start"), "length")
    )


def _tokenize_words() -> Column:
    """Split text into lowercase words, using one ``translate`` as it is far cheaper than regex."""
    replacements = ascii_lowercase + " " * len(_SEPARATORS)
    normalized = translate(text_or_empty(), ascii_uppercase + _SEPARATORS, replacements)
    return array_remove(split(normalized, " "), "")


def _shingle_hash(
    words: Column, position: Column, width: Column, max_width: int
) -> Column:
    """Hash the ``width`` words starting at ``position``."""
    return xxhash64(
        *(when(width > k, get(words, position + k)) for k in range(max_width))
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    last_start = greatest(size("words") - window_words, lit(0))
    window = array_join(F.slice("words", col("start") + 1, window_words), " ")
    return (
        benchmark.select("item_id", _tokenize_words().alias("words"))
        .where(size("words") > 0)
        .withColumn("start", explode(sequence(lit(0), last_start)))
        .select("item_id", window.alias("window"))
        .distinct()
    )


def _build_window_shingles(item_windows: DataFrame, shingle_words: int) -> DataFrame:
    """Shingle each distinct window. A window shorter than ``shingle_words`` yields one shingle."""
    token = _shingle_hash(col("words"), col("offset"), col("width"), shingle_words)
    return (
        item_windows.select("window")
        .distinct()
        .withColumn("words", split("window", " "))
        .withColumn("length", size("words"))
        .withColumn("width", least("length", lit(shingle_words)))
        .withColumn("offset", explode(sequence(lit(0), col("length") - col("width"))))
        .select("window", "length", "width", "offset", token.alias("token"))
    )


def _find_candidate_shingles(
    documents: DataFrame, shingles: DataFrame, window_words: int
) -> DataFrame:
    """Return document shingles that may occur in the benchmark, with their surrounding words.

    A bounded-size Bloom filter discards the rest during the scan, so the corpus is tokenized once
    and never shuffled. The downstream join eliminates false positives.
    """
    widths = [row.width for row in shingles.select("width").distinct().collect()] or [1]
    block = shiftrightunsigned("token", 64 - _FILTER_BLOCK_BITS).alias("block")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int((token >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = shingles.groupBy(block).agg(bit_or(mask).alias("known_bits"))

    words = col("words")
    position = col("position")
    width = col("width")
    context_start = greatest(position + width - window_words, lit(0))
    context = F.slice(words, context_start + 1, position + window_words - context_start)
    texts = documents.select("doc_id", "text")
    return (
        with_columns_once(texts, {"row_key": row_key(), "words": _tokenize_words()})
        .select("row_key", words, explode(lit(widths)).alias("width"))
        .select("*", posexplode(words).alias("position", "word"))
        .where(position + width <= size(words))
        .withColumn("token", _shingle_hash(words, position, width, max(widths)))
        .select("*", block)
        .join(broadcast(bloom_filter), "block")
        .where(col("known_bits").bitwiseAND(mask) == mask)
        .select(
            "row_key",
            "token",
            width,
            position,
            size(words).alias("n_words"),
            context_start.alias("context_start"),
            context.alias("context"),
        )
    )


def _select_rarest_shingles(shingles: DataFrame, candidates: DataFrame) -> DataFrame:
    """Select each window's rarest shingle.

    Windows with a shingle absent from the corpus cannot match and are dropped.
    """
    frequencies = candidates.groupBy("token").agg(count("*").alias("frequency"))
    sort_key = struct(
        coalesce("frequency", lit(0)).alias("frequency"), "token", "offset"
    )
    return (
        join_aggregate(shingles, frequencies, ["token"], "left")
        .groupBy("window", "length", "width")
        .agg(F.min(sort_key).alias("rarest"))
        .where(col("rarest.frequency") > 0)
        .select("window", "length", "width", "rarest.token", "rarest.offset")
    )
