"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

_SYLLABLES = (
    "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo ré ñu ße".split()
)


def generate_words(seed: int | str, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int | str, count: int = 80) -> str:
    return " ".join(generate_words(seed, count))


def make_document_rows(texts: Iterable[str | None], first_id: int = 0) -> list[tuple]:
    return [
        (doc_id, text, f"site-{doc_id % 7}")
        for doc_id, text in enumerate(texts, first_id)
    ]


EDGE_CASE_ROWS = [
    (9001, None, "site-1"),
    (9002, "", None),
    (9003, " \t\r\n\x0b\x0c", "site-1"),
    (9004, "\x00 naïve İ K ẞ 😀 漢字 wide line\x85next", "site-2"),
    (None, prose("no id"), "site-2"),
    (None, prose("no id either"), None),
    (None, None, None),
    (9005, prose("repeated row"), "site-3"),
    (9005, prose("repeated row"), "site-3"),
    (9006, prose("shared id"), "site-3"),
    (9006, prose("other text"), "site-4"),
    (-(2**63), "one", "site-4"),
    (2**63 - 1, prose("very long", 40_000), "site-5"),
]


def table(rows: Sequence[tuple], schema: pa.Schema = DOCUMENT_SCHEMA) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(table(rows, schema)).repartition(3)


def read(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def has_shuffle(df: DataFrame) -> bool:
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    return " Exchange " in plan.getvalue()


def sort_rows(rows: Iterable) -> list:
    return sorted(map(tuple, rows), key=repr)
