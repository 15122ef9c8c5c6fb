"""Message sinks: a Kafka topic (``kafka://<bootstrap>/<topic>``) or a folder.

Kafka writes use ``acks=all`` and an idempotent producer, so producer retries
do not duplicate messages; folder writes replace their target, so a retried
batch replaces rather than repeats what it published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fraudlens.sources.tables import _kafka_parts

KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.enable.idempotence": "true",
}


def write_messages(messages: DataFrame, target: str) -> None:
    """Publish ``msg_key``/``msg_value`` rows (other columns are kept in folders)."""
    if target.startswith("kafka://"):
        bootstrap, topic = _kafka_parts(target)
        writer = messages.selectExpr("msg_key AS key", "msg_value AS value").write.format("kafka")
        writer = writer.option("kafka.bootstrap.servers", bootstrap).option("topic", topic)
        for k, v in KAFKA_PRODUCER_OPTIONS.items():
            writer = writer.option(k, v)
        writer.save()
    else:
        messages.write.mode("overwrite").parquet(target)
