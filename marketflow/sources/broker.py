"""The multiplexed broker topic.

Records come in the broker's seven-column layout (key, value, topic, partition,
offset, timestamp, timestampType).  ``(partition, offset)`` identifies a record;
an exported topic may hold the same record twice, so consumers take one row per
pair.  Live topics are read with Spark's Kafka source; exported topics are Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.json import decode_utf8

BROKER_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
BROKER_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
RECORD_KEY = ("partition", "offset")

# Consumer settings of the landing stream: start at the earliest offset, cap each
# micro-batch at 4,500 records and fail instead of skipping offsets the broker lost.
MAX_RECORDS_PER_BATCH = 4500


def kafka_options(bootstrap_servers: str, topic: str, secret: str | None = None,
                  max_records_per_batch: int = MAX_RECORDS_PER_BATCH) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")`` over SASL_SSL with a PLAIN login.

    ``secret`` is the connection string used as the password; pass it from a secret
    store or session setting, never from code.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "kafka.request.timeout.ms": "60000",
        "kafka.session.timeout.ms": "45000",
        "kafka.heartbeat.interval.ms": "15000",
        "maxOffsetsPerTrigger": str(max_records_per_batch),
        "failOnDataLoss": "true",
        "startingOffsets": "earliest",
    }
    if secret is not None:
        options.update({
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.jaas.config": (
                "org.apache.kafka.common.security.plain.PlainLoginModule required "
                f'username="$ConnectionString" password="{secret}";'
            ),
        })
    return options


def kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """A live topic as a stream in the broker layout."""
    return spark.readStream.format("kafka").options(**options).load()


#: Session settings that name a live topic; the secret is its connection string.
TOPIC_SETTINGS = ("marketflow.topic.servers", "marketflow.topic.name", "marketflow.topic.secret")


def topic_stream(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The topic that the session's settings name, as a live stream; without one, ``files``.

    ``files`` is any stream in the broker layout, such as a replayed export.
    """
    servers, name, secret = (spark.conf.get(setting, None) for setting in TOPIC_SETTINGS)
    if servers is None:
        return files
    if name is None:
        raise ValueError(f"{TOPIC_SETTINGS[0]} is set, but not {TOPIC_SETTINGS[1]}")
    return kafka_stream(spark, kafka_options(servers, name, secret))


def read_broker_records(spark: SparkSession, path: str) -> DataFrame:
    """An exported topic (Parquet in the broker layout) as a batch DataFrame.

    When the export is too coarse to keep every core busy (fewer scan splits than the
    default parallelism, e.g. one large row group), the records are hash-partitioned
    on (partition, offset) right away.  Every consumer later groups copies of a
    record by that same key, so that exchange replaces a later one instead of adding
    one; well-split inputs are read as they are.
    """
    records = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() < parallelism:
        records = records.repartition(parallelism * 2, *RECORD_KEY)
    return records


def with_raw(records: DataFrame) -> DataFrame:
    """Adds ``raw``, the value decoded as UTF-8 text (NULL stays NULL)."""
    return records.withColumn("raw", decode_utf8(F.col("value")))


def one_per_record(records: DataFrame) -> DataFrame:
    """One row per ``(partition, offset)``; repeated copies of a record collapse."""
    return records.dropDuplicates(list(RECORD_KEY))


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value as text next to topic, partition and offset, one row per record."""
    return one_per_record(records.select(
        decode_utf8(F.col("key")).alias("key"),
        decode_utf8(F.col("value")).alias("value"),
        "topic", "partition", "offset",
    ))
