"""Jobs on tables of any size and layout, and sessions without settings. Texts are made up for the tests."""

from __future__ import annotations

import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from moodlens.functions import text as T
from moodlens.operators import keywords as K
from moodlens.operators import scoring as S
from moodlens.plans import labelled_posts as LP
from moodlens.plans import post_trends as PT
from moodlens.sources.tables import read_stream, read_table
from moodlens.streaming import jobs as SJ


@pytest.mark.parametrize("text, sentences", [
    ("Hello. . World", ["Hello.", ".", "World"]), ("! Great trip. ok", ["!", "Great trip.", "ok"]),
    ("It ends here.   ", ["It ends here."]), ("Wait... what?! Yes", ["Wait...", "what?!", "Yes"]), ("." * 80_000, ["." * 80_000])])
def test_sentences_end_after_a_mark_before_white_space(spark, text, sentences):
    assert spark.createDataFrame([(text,)], "t string").select(T.sentences("t")).first()[0] == sentences


@pytest.fixture()
def folder(spark, medium, scratch):
    """The small tables again, with posts in a folder of part files, beside a table of a similar name."""
    for name in ("lexicon", "track_terms"):
        read_table(spark, medium, name).write.parquet(f"{scratch}/{name}.parquet")
    posts = read_table(spark, medium, "posts")
    posts.repartition(4).write.parquet(f"{scratch}/posts.parquet")
    posts.limit(5).write.parquet(f"{scratch}/posts.parquet_old")
    return scratch


def test_streams_read_single_files_and_folders(spark, medium, folder):
    rows = [SJ.post_stream_scoring(spark, x) for x in (medium, folder)]
    assert rows[0].count() > 0 and rows[0].exceptAll(rows[1]).isEmpty() and rows[1].exceptAll(rows[0]).isEmpty()


def test_a_stream_scores_with_a_lexicon_of_any_size(spark, folder, scratch):
    lexicon = read_table(spark, folder, "lexicon").select("token", "weight")
    large = lexicon.unionByName(spark.range(5000).select(F.concat(F.lit("unused"), "id").alias("token"), F.lit(3).alias("weight")))
    stream = read_stream(spark, folder, "posts").select("post_id", "text")
    scored = S.LexiconScorer(large).score_frame(stream, "text", "score")
    scored.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/c").trigger(availableNow=True).start(f"{scratch}/o").awaitTermination()
    expected = S.LexiconScorer(lexicon).score_frame(read_table(spark, folder, "posts").select("post_id", "text"), "text", "score")
    assert expected.exceptAll(spark.read.parquet(f"{scratch}/o")).isEmpty()


def test_a_filter_takes_many_terms(spark):
    posts = spark.createDataFrame([(1, "Fly SkyRail now"), (2, "nothing")], "post_id long, text string")
    terms = spark.range(10_001).select(F.concat(F.lit("term"), "id").alias("term"), F.lit(True).alias("active"))
    terms = K.active_terms(terms.unionByName(spark.createDataFrame([("SkyRail", True)], "term string, active boolean")))
    assert [(r.post_id, r.matched_terms) for r in K.keyword_filter(posts, terms).collect()] == [(1, ["skyrail"])]


def test_labels_are_found_before_the_shuffle(spark, medium, odd):
    plan = PT.user_sentiment_profile(spark, medium)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
    for tables in (medium, odd):
        posts, lexicon = read_table(spark, tables, "posts"), read_table(spark, tables, "lexicon")
        after = S.labelled_posts(posts, lexicon).select("post_id", "sentiment_class", "sentiment")
        before = S.post_labels(posts, lexicon)
        assert after.exceptAll(before).isEmpty() and before.exceptAll(after).isEmpty()


def test_words_of_a_long_text_are_counted_in_linear_time(spark, scratch):
    text = " ".join(f"word{i}" for i in range(20_000)) + " word7"
    (spark.createDataFrame([(1, "negative", text)], "post_id long, airline_sentiment string, text string")
     .write.parquet(f"{scratch}/airline_posts.parquet"))
    rows = {r.word: (r.n, r.n_docs) for r in LP.term_frequency_by_class(spark, scratch).collect()}
    assert len(rows) == 20_000 and rows["word7"] == (2, 1) and rows["word8"] == (1, 1)


def test_a_plain_session_can_write(scratch):
    code = ("from moodlens.session import build_session, materialize, fresh_location\n"
            "s = build_session('local[2]')\n"
            "s.range(3).write.parquet(fresh_location(s, 'x')); assert materialize(s.range(3)).count() == 3\n")
    from pathlib import Path
    root = str(Path(__file__).resolve().parents[1])
    subprocess.run([sys.executable, "-c", f"import sys; sys.path.insert(0, {root!r})\n{code}"], cwd=scratch, check=True, timeout=120)
