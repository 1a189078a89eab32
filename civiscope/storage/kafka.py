"""Kafka as a secondary sink for published messages. Requires Spark's Kafka connector."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from civiscope.sources.log import to_kafka_records

ACKNOWLEDGEMENTS = ("all", "1", "0")
COMPRESSIONS = ("lz4", "zstd", "snappy", "gzip", "none")


@dataclass(frozen=True)
class Delivery:
    """Kafka producer settings. The defaults prevent loss, duplicates and reordering on retry."""

    acks: str = "all"
    idempotence: bool = True
    retries: int = 10
    compression: str = "lz4"

    def __post_init__(self):
        if self.idempotence and (self.acks != "all" or self.retries < 1):
            raise ValueError(
                "Idempotence needs retries, and acknowledgements from all replicas"
            )

    def options(self) -> dict[str, str]:
        return {
            "kafka.acks": self.acks,
            "kafka.enable.idempotence": str(self.idempotence).lower(),
            "kafka.retries": str(self.retries),
            "kafka.compression.type": self.compression,
        }


def send_to_kafka(
    messages: DataFrame, brokers: str, namespace: str | None, producer_config: Delivery
) -> None:
    """Deliver each message to its ``topic`` at least once."""
    options = {"kafka.bootstrap.servers": brokers, **producer_config.options()}
    to_kafka_records(messages, namespace).write.save(format="kafka", **options)
