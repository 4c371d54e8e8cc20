"""Reply trees as training conversations.

Every way from a tree's first message down to a message without replies is a
branch. Branches are ranked by the scores of their messages, and each chosen
branch becomes one text in which turns are marked, with the spans that a model
should learn from. All of it is DataFrame work: self-joins that double the
distance they look back, so that a thread of n messages takes log2(n) joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlens.session import fresh_location, saved

#: A turn is ``<turn ROLE>``, a newline, the text, and this mark.
END = "</turn>\n"
#: Roles whose texts a model learns from.
LEARNED = ("assistant",)


def escape(text: Column) -> Column:
    """Put a backslash after the ``<`` of anything in a text that could pass for a turn's mark."""
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*/?turn)", r"<$1")


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation, in order."""
    head = r"^<turn ([^>\\]*+(?:\\.[^>\\]*+)*+)>\n"
    turns = F.split(formatted, END)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda turn: F.struct(
        F.regexp_replace(F.regexp_extract(turn, "(?s)" + head, 1), r"(?s)\\(.)", "$1").alias("role"),
        unescape(F.regexp_replace(turn, "(?s)" + head, "")).alias("text")))


def learned_texts(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"])))


def best_branches(messages: DataFrame, branches: int) -> DataFrame:
    """``tree_id``, ``branch`` (its last message), ``rank``, ``message_id`` and ``turn`` of each chosen branch's messages."""
    spark = messages.sparkSession
    link = messages.select("tree_id", "message_id", F.col("parent_id").alias("up"), "score")
    known = link.select("tree_id", F.col("message_id").alias("up"), F.lit(True).alias("known"))
    # A message whose parent is missing begins a branch, as the first message does.
    link = (link.join(known, ["tree_id", "up"], "left")
            .select("tree_id", "message_id", F.when(F.col("known"), F.col("up")).alias("up"), "score", F.lit(1).alias("turns")))
    folder = fresh_location(spark, "reply-links")

    def written(rows: DataFrame, step: int | str) -> DataFrame:
        rows.write.parquet(f"{folder}/step={step}")
        return read(step)

    def read(step: int | str) -> DataFrame:
        return spark.read.schema(link.schema).parquet(f"{folder}/step={step}")

    # Step k leads 2^k messages up and sums what lies between, for messages that far from their beginning; nearer ones are finished.
    steps = [written(link, 0).where("up is not null")]
    largest = read(0).groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    while 2 ** (len(steps) - 1) < largest and not steps[-1].isEmpty():
        far = steps[-1].unionByName(read("*").where("up is null")).select(
            "tree_id", F.col("message_id").alias("up"), F.col("up").alias("farther"),
            F.col("score").alias("more"), F.col("turns").alias("before"))
        steps.append(written(steps[-1].join(far, ["tree_id", "up"]).select(
            "tree_id", "message_id", F.col("farther").alias("up"), (F.col("score") + F.col("more")).alias("score"),
            (F.col("turns") + F.col("before")).alias("turns")), len(steps)).where("up is not null"))
    answered = steps[0].select("tree_id", F.col("up").alias("message_id"))
    # Messages that answer each other in a ring never reach a beginning.
    ends = read("*").where("up is null").join(answered, ["tree_id", "message_id"], "left_anti")
    order = Window.partitionBy("tree_id").orderBy(F.desc("score"), "message_id")
    chosen = (ends.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches)
              .select("tree_id", F.col("message_id").alias("branch"), "rank", "message_id", F.col("turns").alias("turn")))
    chosen = saved(chosen, "branches")
    for k, step in enumerate(steps[:-1]):
        above = (chosen.join(step.select("tree_id", "message_id", "up"), ["tree_id", "message_id"])
                 .select("tree_id", "branch", "rank", F.col("up").alias("message_id"), (F.col("turn") - 2 ** k).alias("turn")))
        # Saved, so that a step's plan reads one table however long the branches are.
        chosen = saved(chosen.unionByName(above), "branches")
    return chosen


def format_conversations(messages: DataFrame, branches: int = 1, learned: tuple[str, ...] = LEARNED) -> DataFrame:
    """Format the ``branches`` best branches of each tree.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``,
    ``text`` and ``score``. A branch's score is the sum of its messages'; ties
    go to the smaller last message. Null roles, texts and scores count as empty
    and 0. Messages without tree or id are left out; of messages that repeat an
    id in a tree, the first by parent, role and text counts. Other columns do not matter.

    Returns ``tree_id``, ``branch``, ``rank``, ``formatted`` and ``loss_spans``:
    start and end, in characters, of the texts to learn from.
    """
    texts = (messages.where("tree_id is not null and message_id is not null")
             .select("tree_id", "message_id", "parent_id", F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
             .groupBy("tree_id", "message_id").agg(F.min(F.struct("parent_id", "role", "text", "score")).alias("m"))
             .select("tree_id", "message_id", "m.*"))
    texts = saved(texts, "reply-messages")
    head = F.concat(F.lit("<turn "), F.regexp_replace("role", r"([\\>])", r"\\$1"), F.lit(">\n"))
    before = Window.partitionBy("tree_id", "branch").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    turns = (best_branches(texts, branches).join(texts, ["tree_id", "message_id"])
             .select("tree_id", "branch", "rank", "turn", "role", head.alias("head"), escape(F.col("text")).alias("body"))
             .withColumn("size", F.length("head") + F.length("body") + len(END))
             .withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)) + F.length("head")))
    span = F.struct(F.col("start").cast("int").alias("start"), (F.col("start") + F.length("body")).cast("int").alias("end"))
    return (turns.groupBy("tree_id", "branch", "rank")
            .agg(F.array_sort(F.collect_list(F.struct("turn", F.concat("head", "body", F.lit(END)).alias("marked")))).alias("turns"),
                 F.array_sort(F.collect_list(F.when(F.col("role").isin(*learned), span))).alias("loss_spans"))
            .select("tree_id", "branch", "rank", F.array_join("turns.marked", "").alias("formatted"), "loss_spans"))
