"""Named Parquet tables of a folder, read as batch DataFrames or as streams.

Every table lives in ``{folder}/{name}.parquet``, a file or a folder of part
files. Streams read the same table with a fixed schema, or a landing directory
that receives new Parquet files of one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POSTS_SCHEMA = ("post_id bigint, user_id bigint, created_at timestamp, ingested_at timestamp, "
                "lang string, source string, text string, hashtags array<string>, reply_to_post_id bigint")
MESSAGES_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                   "timestamp timestamp, timestamp_type int")
AIRLINE_POSTS_SCHEMA = ("post_id bigint, airline_sentiment string, sentiment_confidence double, "
                        "negative_reason string, carrier string, author string, repost_count int, "
                        "text string, created_at timestamp, user_timezone string")

STREAM_SCHEMAS = {"posts": POSTS_SCHEMA, "sentiment_messages": MESSAGES_SCHEMA,
                  "airline_posts": AIRLINE_POSTS_SCHEMA}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_stream(spark: SparkSession, folder: str, name: str, schema: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``.

    The table may be one file or a folder of part files; new part files are
    picked up as they arrive. The schema is fixed up front (``STREAM_SCHEMAS``
    by default), as a stream must not infer it.
    """
    reader = spark.readStream.schema(schema or STREAM_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream reads a single file only through a pattern; this one matches the table's own name alone.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def read_landing(spark: SparkSession, path: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file landing in the directory ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """Stream the records of a Kafka topic in the shape of ``MESSAGES_SCHEMA``.

    Needs the Kafka connector on the classpath; the servers are passed
    through and not printed.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select("key", "value", "topic", "partition", "offset", "timestamp",
                      raw["timestampType"].alias("timestamp_type"))


def posts_from_records(records: DataFrame, schema: str = POSTS_SCHEMA) -> DataFrame:
    """Post rows from records whose value is a JSON object of the post's fields.

    Works on a stream or a table. A value that is not valid JSON gives a row
    of nulls; its record position is kept in ``topic, partition, offset``.
    """
    parsed = F.from_json(F.col("value").cast("string"), schema)
    return records.select(parsed.alias("p"), "topic", "partition", "offset").select("p.*", "topic", "partition",
                                                                                    "offset")
