"""Export the first few messages of a topic as JSON Lines, for auditing."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, translate, when

from civiscope.functions import json_values
from civiscope.operators.ranking import top_n_per_key
from civiscope.sources.history import MESSAGE_LOG, table_path
from civiscope.sources.log import read_log
from civiscope.storage import files
from civiscope.storage.workspace import materialize, resolve_output_folder

DEFAULT_COUNT = 5

_POLL_SEC = 1
_MAX_BROADCAST_IDS = 100_000


def get_first_messages(messages: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` messages of each topic, numbered by ``position``.

    Candidates are selected by id alone, so that only their payloads need to be sorted.
    The payload breaks ties between summaries, which have no id, and alerts that share an id.
    """
    earliest = top_n_per_key(
        messages.select("topic", "msg_id"), ["topic"], ["msg_id"], count, "rank"
    )
    ids = materialize(earliest.select(col("msg_id").alias("wanted_id")))
    if ids.count() <= _MAX_BROADCAST_IDS:
        ids = broadcast(ids)
    candidates = messages.join(
        ids, col("msg_id").eqNullSafe(col("wanted_id")), "left_semi"
    )
    return top_n_per_key(
        candidates, ["topic"], ["msg_id", "payload"], count, "position"
    )


def format_sample_lines(messages: DataFrame) -> DataFrame:
    """Format each message as one JSON line, wrapping invalid JSON as ``{"raw": text}``."""
    is_valid_json = json_values.is_json("payload")
    # Valid JSON has line breaks only between tokens, so they are safe to remove.
    line = when(is_valid_json, translate("payload", "\r\n", "")).otherwise(
        json_values.to_json_object(col("payload").alias("raw"))
    )
    return messages.select(
        "topic",
        "position",
        "msg_id",
        is_valid_json.alias("readable"),
        line.alias("line"),
    )


def export_sample(
    spark: SparkSession,
    source: str,
    path: str,
    topic: str | None = None,
    count: int = DEFAULT_COUNT,
    timeout_sec: float | None = None,
) -> DataFrame:
    """Write the first ``count`` messages of ``topic``, or of each topic, to the file ``path``.

    Polls until the given topic, if any, has ``count`` messages or the timeout expires. Without a
    timeout, samples the current contents of the log. No file is written if the sample is empty.
    """

    def read_messages() -> DataFrame:
        log_df = read_log(spark, source)
        return log_df.where(col("topic") == topic) if topic else log_df

    deadline = time.monotonic() + (timeout_sec or 0)
    while time.monotonic() < deadline and not (
        topic and read_messages().limit(count).count() == count
    ):
        time.sleep(_POLL_SEC)

    lines = materialize(format_sample_lines(get_first_messages(read_messages(), count)))
    if not lines.isEmpty():
        sorted_rows = lines.orderBy("topic", "position").toLocalIterator()
        files.write_parts(spark, path, (f"{row.line}\n" for row in sorted_rows))
    return lines


def topic_sample_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the first five messages of each topic as JSON lines, undecodable ones as raw text."""
    path = f"{resolve_output_folder(spark, 'topic_sample', output)}/topic_samples.jsonl"
    return export_sample(spark, table_path(data_dir, MESSAGE_LOG), path)
