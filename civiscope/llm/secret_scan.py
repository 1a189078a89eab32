"""Secret scanning that uses ownership counts to distinguish real credentials from examples.

Regex patterns find candidates, and the distinct repositories and owners of each candidate's hash
are counted across the corpus. A key shared by many owners is assumed to come from documentation,
while a random-looking key with a single owner is probably live. Uses only Spark SQL, and no
candidate leaves its task as plaintext.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from civiscope.llm.corpus import join_on_row_key, row_key, text_or_empty
from civiscope.operators.frames import join_aggregate, with_columns_once
from civiscope.storage.workspace import materialize

LIVE, EXAMPLE, WEAK = "live", "example", "weak"


@dataclass(frozen=True)
class SecretPattern:
    """A regex that captures a candidate secret in ``value_group``, which must end the match."""

    name: str
    pattern: str
    value_group: int = 0
    min_value_length: int = 1


BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_value_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# Patterns too prone to false positives without the ownership counts: passwords in URLs, and long
# tokens that have a well-known prefix or combine digits with mixed-case letters.
LOOSE_PATTERNS = (
    SecretPattern("url", r"://[^\s/:@]++:([^\s/@]++)(?=@)", value_group=1),
    SecretPattern(
        "opaque",
        r"(?<![\w-])(?=[\w-]{24})"
        r"(?:gh[pousr]_|xox[abprs]-|[rs]k_live_|(?=[\w-]*\d)(?=[\w-]*[A-Z])(?=[\w-]*[a-z]))[\w-]+",
    ),
)

_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|xxxx|1234567"
)
_SECRET_LENGTH_RANGE = (8, 4096)
_MIN_DISTINCT_CHARS = 6


def find_secrets(
    documents: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 10,
) -> DataFrame:
    """Add ``findings``: every candidate secret in the text, classified and sorted by position.

    A finding has ``start`` and ``end`` (code point offsets, end exclusive), ``kind``,
    ``value_start``, ``value_sha256``, ``n_owners``, ``n_repositories`` and a ``verdict``:

    - ``example`` if the value has at least ``example_owners`` owners across the corpus, or has
      multiple owners and appears in at least ``example_repositories`` repositories;
    - otherwise ``live`` if it looks generated rather than like a placeholder;
    - otherwise ``weak``.

    ``owner`` and ``repository`` are column names. Null counts as one distinct owner, and as one
    distinct repository per owner. Duplicate rows do not affect the counts and get the same
    findings. Null or empty text has no findings, and other columns pass through.
    """
    matches = materialize(_find_matches(documents, owner, repository))
    n_owners = col("n_owners")
    n_repositories = col("n_repositories")
    is_example = (n_owners >= example_owners) | (
        (n_owners > 1) & (n_repositories >= example_repositories)
    )
    verdict = when(is_example, EXAMPLE).when(col("looks_live"), LIVE).otherwise(WEAK)
    finding = struct(
        "start",
        "end",
        "kind",
        "value_start",
        "value_sha256",
        n_owners,
        n_repositories,
        verdict.alias("verdict"),
    )
    findings = (
        join_aggregate(
            _locate_candidates(matches), _count_ownership(matches), ["value_sha256"]
        )
        .groupBy("row_key")
        .agg(sort_array(collect_list(finding)).alias("findings"))
    )
    empty_array = array().cast(findings.schema["findings"].dataType)
    return join_on_row_key(documents, findings).withColumn(
        "findings", coalesce("findings", empty_array)
    )


def _find_matches(documents: DataFrame, owner: str, repository: str) -> DataFrame:
    """Return every pattern's matches, each with its index and code point gap from the previous."""
    rows = documents.select(
        "doc_id", "text", col(owner).alias("owner"), col(repository).alias("repository")
    )
    all_matches = concat(*map(_extract_pattern_matches, BASE_PATTERNS + LOOSE_PATTERNS))
    return with_columns_once(rows, {"row_key": row_key()}).select(
        "row_key", "owner", "repository", inline(all_matches)
    )


def _extract_pattern_matches(kind: SecretPattern) -> Column:
    """Return an array with one struct per match of the pattern.

    Spark does not return the match offsets, so split on the pattern to get the gaps between matches.
    """
    text = text_or_empty()
    pattern = lit(kind.pattern)

    def to_match_struct(part: Column, index: Column) -> Column:
        value = part["value"]
        return struct(
            lit(kind.name).alias("kind"),
            index.alias("number"),
            length(part["gap"]).alias("gap"),
            length(part["match"]).alias("length"),
            length(value).alias("value_length"),
            sha2(value, 256).alias("value_sha256"),
            (length(value) >= kind.min_value_length).alias("is_candidate"),
            _is_likely_secret(value).alias("looks_live"),
        )

    parts = arrays_zip(
        split(text, kind.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, kind.value_group).alias("value"),
    )
    matches = F.filter(parts, lambda part: part["match"].isNotNull())
    return when(
        text.rlike(kind.pattern), transform(matches, to_match_struct)
    ).otherwise(array())


def _is_likely_secret(value: Column) -> Column:
    return (
        length(value).between(*_SECRET_LENGTH_RANGE)
        & value.rlike("[A-Za-z]")
        & value.rlike("[0-9]|^AKIA")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
        & (size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARS)
    )


def _locate_candidates(matches: DataFrame) -> DataFrame:
    """Return the candidates of each distinct row with their offsets in the text."""
    cumulative_window = (
        Window.partitionBy("row_key", "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    end = col("end")
    return (
        matches.drop("owner", "repository")
        .distinct()
        .withColumn("end", F.sum(col("gap") + col("length")).over(cumulative_window))
        .where("is_candidate")
        .withColumns(
            {"start": end - col("length"), "value_start": end - col("value_length")}
        )
    )


def _count_ownership(matches: DataFrame) -> DataFrame:
    """Return exact counts of distinct owners and repositories for each candidate hash.

    Runs in three stages, each partially aggregated before its shuffle, to avoid skew from hot keys.
    """
    return (
        matches.where("is_candidate")
        .select("value_sha256", "owner", "repository")
        .distinct()
        .groupBy("value_sha256", "owner")
        .agg(count("*").alias("n_repositories"))
        .groupBy("value_sha256")
        .agg(
            count("*").alias("n_owners"),
            F.sum("n_repositories").alias("n_repositories"),
        )
    )
