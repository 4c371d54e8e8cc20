"""Lexicon sentiment of sentences and posts.

The map form folds a lexicon literal over each sentence's tokens inside one
projection; it needs no shuffle and works on streams. When the lexicon is too
large for a literal, ``score_sentences`` falls back to exploding tokens and
joining the lexicon, which Spark broadcasts when it is small enough and
shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.functions import text as T
from moodlens.functions.labels import score_class, sentiment_label
from moodlens.functions.lexicon import MAX_MAP_ENTRIES, LexiconTooLarge, language_maps, lexicon_map, lexicon_score
from moodlens.operators.posts import earliest_delivery, require_text, split_sentences, spread

# Words that double the weight of the next one, and words that turn the sign of the next three (beside those in n't).
EMPHASIS = ("very", "really", "so", "too")
NEGATORS = ("not", "no", "never")


class LexiconScorer:
    """Scores texts with a lexicon.

    Up to ``MAX_MAP_ENTRIES`` entries the lexicon is a map literal folded
    over each text's tokens: one projection, no shuffle, fit for streams.
    A larger lexicon stays a table: the distinct texts are tokenized and
    joined with it (Spark broadcasts the lexicon when its size allows and
    shuffles otherwise), and the scores are joined back by text. A stream
    takes the map form at any size, as it must keep no state.
    """

    def __init__(self, lexicon: DataFrame, token_col: str = "token", weight_col: str = "weight"):
        self.lexicon = lexicon.select(F.col(token_col).alias("token"),
                                      F.col(weight_col).cast("int").alias("weight"))
        try:
            self.weights: Column | None = lexicon_map(lexicon, token_col, weight_col)
        except LexiconTooLarge:
            self.weights = None

    def score(self, text: Column | str) -> Column:
        """Integer lexicon score of a sentence (or of a whole text taken as one), by the map form."""
        if self.weights is None:
            return lexicon_score(T.tokens(text), lexicon_map(self.lexicon, max_entries=None))
        return lexicon_score(T.tokens(text), self.weights)

    def score_frame(self, df: DataFrame, text_col: str, out_col: str) -> DataFrame:
        """``df`` with ``out_col``, the score of ``text_col`` (null for a null text)."""
        if self.weights is not None or df.isStreaming:
            return df.withColumn(out_col, self.score(text_col))
        # Each distinct text is scored once: partial aggregation collapses a
        # text repeated across many rows before any token is exploded.
        texts = df.select(F.col(text_col).alias("_t")).where(F.col("_t").isNotNull()).distinct()
        toks = texts.select("_t", F.explode(T.tokens("_t")).alias("token"))
        sums = (toks.join(self.lexicon, "token", "inner").groupBy("_t")
                .agg(F.sum("weight").cast("int").alias("_s")))
        joined = df.join(sums, df[text_col].eqNullSafe(sums["_t"]), "left")
        score = F.when(F.col(text_col).isNull(), F.lit(None).cast("int")).otherwise(F.coalesce("_s", F.lit(0)))
        return joined.withColumn(out_col, score).drop("_t", "_s")


def _join_scores(sentences: DataFrame, lexicon: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Score by exploding tokens and joining the lexicon; for very large lexicons."""
    toks = sentences.select(*keys, F.explode(T.tokens("sentence")).alias("token"))
    lex = lexicon.select("token", F.col("weight").cast("int").alias("weight"))
    sums = (toks.join(lex, "token", "inner").groupBy(*keys)
            .agg(F.sum("weight").cast("int").alias("score")))
    return (sentences.join(sums, list(keys), "left")
            .withColumn("score", F.coalesce("score", F.lit(0))))


def score_sentences(sentences: DataFrame, lexicon: DataFrame, key: str = "post_id") -> DataFrame:
    """``key, pos, sentence, score, sentiment_class`` for every sentence row."""
    scorer = LexiconScorer(lexicon)
    if scorer.weights is not None or sentences.isStreaming:
        scored = sentences.withColumn("score", scorer.score("sentence"))
    else:
        scored = _join_scores(sentences, lexicon, [key, "pos"])
    return scored.select(key, "pos", "sentence", "score", score_class("score").alias("sentiment_class"))


def sentence_sentiments(valid_posts: DataFrame, lexicon: DataFrame, key: str = "post_id") -> DataFrame:
    """Every sentence of every valid text with its label: ``key, pos, sentence, sentiment``."""
    scored = score_sentences(split_sentences(valid_posts, key=key), lexicon, key)
    return scored.select(key, "pos", "sentence", sentiment_label("sentiment_class").alias("sentiment"))


def with_longest_sentence(df: DataFrame, scorer: LexiconScorer | None, text_col: str = "text") -> DataFrame:
    """Add ``sentence`` (the longest, first on a tie) and, given a scorer,
    ``sentiment_class`` and ``sentiment``.

    The longest sentence is chosen before anything is scored, so only one
    sentence per text is tokenized.
    """
    out = df.withColumn("sentence", T.longest(T.sentences(text_col)))
    if scorer is not None:
        # The score is its own column so that the class buckets read it once
        # instead of repeating the fold in every branch.
        out = (scorer.score_frame(out, "sentence", "_score")
               .withColumn("sentiment_class", score_class("_score"))
               .withColumn("sentiment", sentiment_label("sentiment_class"))
               .drop("_score"))
    return out


def longest_sentence_sentiment(valid_posts: DataFrame, lexicon: DataFrame,
                               key: str = "post_id") -> DataFrame:
    """One row per valid text: ``key, sentence, sentiment_class, sentiment``."""
    scored = with_longest_sentence(valid_posts, LexiconScorer(lexicon))
    return scored.select(key, "sentence", "sentiment_class", "sentiment")


def labelled_posts(posts: DataFrame, lexicon: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Posts reduced to their earliest delivery, valid texts only, labelled by
    their longest sentence.

    Returns ``post_id``, the requested ``columns``, ``sentence``,
    ``sentiment_class`` and ``sentiment``. Only the requested columns travel
    through the deduplicating shuffle.
    """
    carried = [c for c in columns if c not in ("post_id", "text")]
    first = earliest_delivery(posts, [*carried, "text"])
    valid, _ = require_text(first)
    scored = with_longest_sentence(valid, LexiconScorer(lexicon))
    return scored.select("post_id", *carried, "sentence", "sentiment_class", "sentiment")


def multilingual_scores(valid_posts: DataFrame, lexicon: DataFrame, max_entries: int = MAX_MAP_ENTRIES) -> DataFrame:
    """Posts labelled by their longest sentence, with the word weights of their own language.

    ``valid_posts`` has one row per post with ``post_id``, ``lang`` and ``text``,
    and ``lexicon`` has ``lang``, ``token`` and ``weight``. A post whose language
    is null or has no entries gets a null score and class, and NO_IDEA. A
    lexicon beyond ``max_entries`` is joined instead of being part of the plan.
    """
    posts = with_longest_sentence(valid_posts, None).select("post_id", "lang", "sentence")
    try:
        weights = F.try_element_at(language_maps(lexicon, max_entries), F.col("lang"))
        scored = posts.withColumn("score", F.when(weights.isNotNull(), lexicon_score(T.tokens("sentence"), weights)))
    except LexiconTooLarge:
        entries = lexicon.where("lang is not null and token is not null").groupBy("lang", "token").agg(F.min("weight").alias("weight"))
        tokens = posts.select("post_id", "lang", F.explode(T.tokens("sentence")).alias("token"))
        sums = tokens.join(entries, ["lang", "token"]).groupBy("post_id").agg(F.sum("weight").cast("int").alias("sum"))
        known = entries.select("lang").distinct().withColumn("known", F.lit(0))
        scored = posts.join(known, "lang", "left").join(sums, "post_id", "left").withColumn(
            "score", F.when(F.col("known").isNotNull(), F.coalesce("sum", "known")))
    classes = scored.withColumn("sentiment_class", F.when(F.col("score").isNotNull(), score_class("score")))
    return classes.select("post_id", "lang", "sentence", "score", "sentiment_class", sentiment_label("sentiment_class").alias("sentiment"))


def context_classes(rated: DataFrame, lexicon: DataFrame, text_col: str = "text") -> DataFrame:
    """``rated`` with ``plain_class`` and ``context_class`` of each text, taken as one sentence.

    In context, a word directly after one of ``EMPHASIS`` weighs double, and an
    odd number of negators among the three words before it turns its sign.
    """
    scorer = LexiconScorer(lexicon)
    weights = scorer.weights if scorer.weights is not None else lexicon_map(scorer.lexicon, max_entries=None)
    tokens = F.col("_tokens")

    def adjusted(token: Column, at: Column) -> Column:
        near = F.slice(tokens, F.greatest(at - 2, F.lit(1)), F.least(at, F.lit(3)))
        negations = F.size(F.filter(near, lambda w: w.isin(*NEGATORS) | w.endswith("n't")))
        double = F.when((at > 0) & F.coalesce(F.get(tokens, at - 1).isin(*EMPHASIS), F.lit(False)), 2).otherwise(1)
        return F.coalesce(F.try_element_at(weights, token), F.lit(0)) * double * F.when(negations % 2 == 1, -1).otherwise(1)

    total = F.aggregate(F.transform(tokens, adjusted), F.lit(0), lambda a, x: a + x)
    scored = rated.withColumn("_tokens", T.tokens(text_col)).withColumns({"_plain": lexicon_score(tokens, weights), "_context": total})
    return scored.withColumns({"plain_class": score_class("_plain"), "context_class": score_class("_context")}).drop("_tokens", "_plain", "_context")


def delivery_classes(posts: DataFrame, lexicon: DataFrame, columns: Sequence[str] = (), **extra: Column) -> DataFrame:
    """``post_id``, ``ingested_at``, ``columns``, ``sentiment_class`` and ``extra`` of every delivery, on tables and streams."""
    rows = spread(posts.select("post_id", "ingested_at", "text", *columns))
    scored = with_longest_sentence(rows, LexiconScorer(lexicon)).withColumns(
        {"sentiment_class": F.when(T.text_error("text").isNull(), F.col("sentiment_class")), **extra})
    return scored.select("post_id", "ingested_at", *columns, "sentiment_class", *extra)


def post_classes(posts: DataFrame, lexicon: DataFrame, columns: Sequence[str] = (), **extra: Column) -> DataFrame:
    """``post_id``, ``columns`` and ``sentiment_class`` of every post; the class is null if its text cannot be scored.

    For reports that show no text. Every delivery is scored where it is read,
    and only ids, times and the class go through the shuffle that picks the
    earliest delivery, in a hash aggregation. Scoring the few repeated
    deliveries costs less than moving and sorting all texts. ``extra`` columns
    are computed from each delivery.
    """
    carried = [c for c in columns if c not in ("post_id", "text")]
    scored = delivery_classes(posts, lexicon, carried, **extra)
    arrived = F.coalesce("ingested_at", F.lit("0001-01-01").cast("timestamp"))
    return scored.groupBy("post_id").agg(*(F.min_by(c, arrived).alias(c) for c in (*carried, "sentiment_class", *extra)))


def post_labels(posts: DataFrame, lexicon: DataFrame, columns: Sequence[str] = (), **extra: Column) -> DataFrame:
    """:func:`post_classes` of the posts with a valid text, and their ``sentiment``."""
    classes = post_classes(posts, lexicon, columns, **extra)
    return classes.where("sentiment_class is not null").withColumn("sentiment", sentiment_label("sentiment_class"))
