"""Batch and streaming readers.

A topic is either a Parquet table of captured messages (``topic_partition``,
``topic_offset``, ``msg_key``, ``msg_value``, ``broker_ts``) or a live Kafka
topic named ``kafka://<bootstrap>/<topic>``. Both are normalised to the same
message columns: ``source_partition``, ``source_offset``, ``msg_key``,
``msg_value`` and ``arrival_ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = (
    "topic_partition INT, topic_offset BIGINT, msg_key STRING, msg_value STRING, broker_ts TIMESTAMP"
)
PAYMENT_REQUESTS_SCHEMA = "request_id BIGINT, received_at TIMESTAMP, source_app STRING, body STRING"


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def _kafka_parts(source: str) -> tuple[str, str]:
    rest = source[len("kafka://"):]
    bootstrap, _, topic = rest.partition("/")
    return bootstrap, topic


def _normalise_topic(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("topic_partition").cast("int").alias("source_partition"),
        F.col("topic_offset").cast("bigint").alias("source_offset"),
        F.col("msg_key").cast("string").alias("msg_key"),
        F.col("msg_value").cast("string").alias("msg_value"),
        F.col("broker_ts").cast("timestamp").alias("arrival_ts"),
    )


def _normalise_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("arrival_ts"),
    )


def with_parallelism_floor(df: DataFrame) -> DataFrame:
    """Spread a small input over all cores when it has fewer splits than cores.

    Large inputs already have many splits and are left untouched (no shuffle);
    a table of a few row groups would otherwise decode on one or two threads.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def evenly_spread(messages: DataFrame) -> DataFrame:
    """Spread messages over tasks of like size, more of them the more messages there are.

    A captured file may hold all its rows in one block, which Spark cannot split however
    many tasks it plans, so the number of splits does not tell how large a task is.
    """
    return messages.hint("rebalance", "source_partition", "source_offset")


def read_topic(spark: SparkSession, source: str) -> DataFrame:
    """Bounded replay of a topic from its earliest to its latest offset.

    Rows captured twice at the same partition and offset are still present;
    :func:`distinct_messages` or the decoders remove them.
    """
    if source.startswith("kafka://"):
        bootstrap, topic = _kafka_parts(source)
        raw = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load()
        )
        return with_parallelism_floor(_normalise_kafka(raw))
    return with_parallelism_floor(_normalise_topic(spark.read.parquet(source)))


def stream_path(spark: SparkSession, path: str) -> str:
    """A file-stream path for ``path``: a folder as is, a single file as a one-file glob."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_table_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def read_topic_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Unbounded read of a topic from the earliest offset.

    Kafka offset ranges are split over at least as many tasks as cores
    (``minPartitions``, no shuffle); captured files are split as Spark reads them. ``max_offsets_per_trigger``
    or ``max_files_per_trigger`` bounds a micro-batch.
    """
    if source.startswith("kafka://"):
        bootstrap, topic = _kafka_parts(source)
        raw = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("minPartitions", spark.sparkContext.defaultParallelism)
        )
        if max_offsets_per_trigger:
            raw = raw.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return _normalise_kafka(raw.load())
    raw = read_table_stream(spark, source, TOPIC_SCHEMA, max_files_per_trigger)
    return _normalise_topic(raw)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (partition, offset); verbatim copies of a message collapse."""
    # Rows sharing a partition and offset are verbatim copies, so a plain
    # distinct (a hash aggregate with map-side combining) collapses them.
    return messages.distinct()


def read_payment_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        F.col("request_id").cast("bigint"),
        F.col("received_at").cast("timestamp"),
        F.col("source_app").cast("string"),
        F.col("body").cast("string"),
    )


def read_dashboard_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        F.col("request_id").cast("bigint"),
        F.col("requested_at").cast("timestamp"),
        F.col("endpoint").cast("string"),
        F.col("user_param").cast("string"),
        F.col("severity_param").cast("string"),
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The Parquet transaction archive; a partitioned folder or a single table.
    Spark takes the days of a partitioned folder for dates; they are text."""
    archive = spark.read.parquet(path)
    archive = archive.drop("batch")  # the streaming archive keeps the days of each batch apart
    if "date_partition" not in archive.columns:  # a snapshot has no days
        return archive
    return archive.withColumn("date_partition", F.col("date_partition").cast("string"))
