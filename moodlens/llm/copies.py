"""Exact deduplication as a stateful stream.

Digests of landed documents stream through keyed state on disk (RocksDB) that
never expires. For each digest it holds the identifier of the document that
stays, where that document's content lies, and how many documents had the
digest. Whatever hits known state is then compared byte by byte, so that a
collision of digests never drops a document.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.llm.tables import locator, sized
from moodlens.session import fresh_location, saved

#: Files of digests that one micro-batch reads at most.
FILES_PER_BATCH = 1000

#: State on disk, without space set aside in each of many small stores.
_STATE = {"spark.sql.streaming.stateStore.providerClass":
          "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
          "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in _STATE}
    for key, value in _STATE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def normalised(text: str | Column) -> Column:
    """The text with A to Z in lower case, and nothing else changed. Null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _keeper() -> list[Column]:
    """Of a group, the largest id, its place, and the number of documents. Null ids come last."""
    order = F.coalesce("doc_id", F.lit(-(2 ** 63)))
    return [F.max("doc_id").alias("keep_id"), F.max_by("file", order).alias("keep_file"),
            F.max_by("row", order).alias("keep_row"), F.count(F.lit(1)).alias("group_size")]


def track_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the digests under ``folder`` through the keyed state; return each key's last state.

    Digests that land in the folder later join the same state when this is
    called again. A replayed batch overwrites its own output.
    """
    def publish(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/changes/batch={batch}")

    digests = spark.read.parquet(f"{folder}/digests")
    with _state_on_disk(spark):
        stream = (spark.readStream.schema(digests.schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
                  .parquet(f"{folder}/digests").groupBy("key").agg(*_keeper())
                  .writeStream.outputMode("update").option("checkpointLocation", f"{folder}/state")
                  .foreachBatch(publish).trigger(availableNow=True).start())
        stream.awaitTermination()
    state = "key string, keep_id long, keep_file long, keep_row long, group_size long"
    changes = spark.read.schema(state).parquet(f"{folder}/changes/batch=*")
    return changes.groupBy("key").agg(*(F.max_by(c, "group_size").alias(c) for c in ("keep_id", "keep_file", "keep_row")),
                                      F.max("group_size").alias("group_size"))


def find_copies(docs: DataFrame, digits: int = 64) -> DataFrame:
    """Decide for every document whether it stays.

    ``docs`` has ``doc_id`` and ``text`` and is read from Parquet files. Texts
    are equal if they are the same after lower-casing A to Z; null counts as
    empty. Of equal texts the one with the largest id stays; of rows that
    repeat that id, exactly one stays. Null ids count as smallest. Other columns do not matter.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``
    and the document's place (``file``, ``row``). ``digits`` is how much of the
    hexadecimal digest the state is keyed by.
    """
    spark = docs.sparkSession
    folder = fresh_location(spark, "exact-copies")
    file, row = locator(docs)
    digest = F.sha2(normalised("text"), 256)
    (docs.select(F.col("doc_id").cast("long"), digest.alias("text_sha256"), file.alias("file"), row.alias("row"))
     .withColumn("key", F.substring("text_sha256", 1, digits)).write.parquet(f"{folder}/digests"))
    digests = spark.read.parquet(f"{folder}/digests")
    groups = saved(track_digests(spark, folder), "exact-groups")

    # Full bytes of everything that hit known state: one text for each key, or the digest has a collision.
    hits = sized(groups.where("group_size > 1").select("key"))
    content = docs.select("doc_id", normalised("text").alias("content"), F.substring(digest, 1, digits).alias("key"),
                          file.alias("file"), row.alias("row"))
    texts = content.join(hits, "key", "left_semi").groupBy("key", "content").agg(F.count(F.lit(1)).alias("n"))
    collided = saved(texts.groupBy("key").count().where("count > 1").select("key"), "digest-collisions")
    found = ["doc_id", "keep_id", "group_size", (F.struct("file", "row") == F.struct("keep_file", "keep_row")).alias("kept"),
             "text_sha256", "file", "row"]
    if collided.isEmpty():
        return digests.join(groups, "key").select(*found)
    apart = content.join(sized(collided), "key", "left_semi").withColumn("text_sha256", F.sha2("content", 256))
    return (digests.join(sized(collided), "key", "left_anti").join(groups, "key").select(*found)
            .unionByName(apart.join(apart.groupBy("key", "content").agg(*_keeper()), ["key", "content"]).select(*found)))


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that :func:`find_copies` drops, with the same columns."""
    dropped = saved(find_copies(docs).where("not kept").select(F.col("file").alias("__file"), F.col("row").alias("__row")), "dropped-copies")
    file, row = locator(docs)
    return docs.join(sized(dropped), (file == dropped["__file"]) & (row == dropped["__row"]), "left_anti")
