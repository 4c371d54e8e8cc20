"""Corpus operators against brute force, round trips and held-out rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from moodlens.llm import chat, copies, fingerprints, language, mixing, pieces, quality, secrets, similar, warc
from moodlens.llm.tables import with_groups
from moodlens.operators import graphs

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, __place string"


def words(n: int, seed: int, letters: str = "abcdefghij") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(n))


@pytest.fixture()
def landed(spark, tmp_path):
    """Writes (doc_id, text) rows as a documents table with odd extra columns and reads it back."""
    def land(rows):
        path = str(tmp_path / f"docs{len(list(tmp_path.iterdir()))}")
        spark.createDataFrame([(i, t, None, None, None, "x", None) for i, t in rows], DOCS).write.parquet(path)
        return spark.read.parquet(path)
    return land


ODD = [(1, "Same Text"), (2, "same text"), (2, "same text"), (3, None), (4, ""), (None, "SAME TEXT"), (5, "É same"), (6, "é same"),
       (7, "x " * 60_000), (8, "X " * 60_000), (None, None)]


@pytest.mark.parametrize("digits", [64, 1])  # one digit makes most digests collide
def test_copies_match_brute_force(landed, digits):
    found = copies.find_copies(landed(ODD), digits).collect()
    same = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for _, t in ODD)
    top = {}
    for i, t in ODD:
        t = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        top[t] = max(top.get(t, -1), -1 if i is None else i)
    assert sorted((r.text_sha256, r.group_size, r.keep_id) for r in found) == sorted(
        (hashlib.sha256(t.encode()).hexdigest(), n, top[t]) for t, n in same.items() for _ in range(n))
    assert sum(r.kept for r in found) == len(same)


def test_stages_keep_columns_and_take_empty_tables(landed):
    docs = landed(ODD)
    assert copies.without_copies(docs).columns == docs.columns
    assert copies.without_copies(docs).count() == 5
    empty = docs.where("doc_id < 0")
    assert copies.without_copies(empty).isEmpty() and similar.without_similar(empty).isEmpty()
    assert mixing.mixture(empty).isEmpty()


def test_similar_documents_match_brute_force(landed):
    rows = [(i, words(80, i)) for i in range(60)]
    for i in range(60, 90):  # copies with a few words changed, more and more of them
        text = rows[i % 7][1].split()
        for k in range(i % 5):
            text[(13 * k + i) % 80] = f"new{i}{k}"
        rows.append((i, " ".join(text)))
    rows += [(100, "!!"), (101, None), (102, "one two"), (103, "One, two."), (None, "one two"), (104, "a " * 50_000)]
    sets = [similar.shingles(t) for _, t in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            common = len(np.intersect1d(a, b))
            if len(a) and common >= 0.8 * (len(a) + len(b) - common):
                root = [root[j] if x == root[i] else x for x in root]
    found = similar.find_similar(landed(rows)).collect()
    classes = {}
    for (i, _), r in zip(rows, root):
        classes[r] = max(classes.get(r, -1), -1 if i is None else i)
    expected = Counter((i, classes[r] if classes[r] >= 0 else None) for (i, _), r in zip(rows, root))
    assert Counter((r.doc_id, r.class_id) for r in found) == expected
    assert sum(r.kept for r in found) == len(classes)


def test_crowds_of_near_copies_share_one_class(landed):
    base = words(60, 1).split()
    rows = [(i, " ".join(base[:i % 55] + [f"own{i}"] + base[i % 55 + 1:])) for i in range(700)]
    found = similar.find_similar(landed(rows)).collect()
    sets = {tuple(t.split()) for _, t in rows}
    assert {r.class_id for r in found} == {699} and sum(r.kept for r in found) == 1
    assert max(r.links for r in found) < len(sets) and min(r.links for r in found) > 0


def test_no_link_of_a_crowd_is_lost(spark, monkeypatch):
    """Sketches that all share some tokens, too few for a link, while every two neighbours share nearly all."""
    draw = np.random.default_rng(5)
    common, rows = draw.integers(0, 2**32, 40, dtype=np.uint32), []
    for i in range(0, 800, 2):
        own = draw.integers(0, 2**32, 24, dtype=np.uint32)
        for key in (i, i + 1):
            own[0] = key
            rows.append((key, np.concatenate([own, common]).tobytes()))
    monkeypatch.setattr(similar, "LEVELS", 1)  # the first buckets are not split again
    sets = spark.createDataFrame(rows, "key long, sketch binary")
    links = {frozenset(r) for r in similar.candidate_links(sets, 0.4).collect()}
    assert links == {frozenset((i, i + 1)) for i in range(0, 800, 2)}


def test_comparisons_grow_in_step_with_a_crowd(spark, monkeypatch):
    """Twice as many sketches that share some tokens, but too few for a link, take about twice as many rows."""
    draw, compared, sizes = np.random.default_rng(5), similar._compared, []
    common = draw.integers(0, 2**32, 40, dtype=np.uint32)
    monkeypatch.setattr(similar, "LEVELS", 1)  # the first buckets are not split again

    def counted(buckets, *rest):
        sizes[-1] += buckets.count()
        return compared(buckets, *rest)

    monkeypatch.setattr(similar, "_compared", counted)
    for n in (500, 2000):
        own = [draw.integers(0, 2**32, 24, dtype=np.uint32) for _ in range(n // 2)]
        rows = [(i, np.concatenate([own[i // 2], common]).tobytes()) for i in range(n)]
        sizes.append(0)
        links = similar.candidate_links(spark.createDataFrame(rows, "key long, sketch binary"), 0.4).collect()
        assert {frozenset(r) for r in links} == {frozenset((i, i + 1)) for i in range(0, n, 2)}
    assert sizes[1] < 6 * sizes[0]


def test_components(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 7000), (7000, 50)]
    found = {r.node: r.root for r in graphs.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 50: 50, 100: 50, 7000: 50}


def test_languages_on_held_out_texts(landed, spark):
    rows = [(words(20, i, "abcdef") if i % 2 else words(20, i, "defghij"), "aa" if i % 2 else "bb") for i in range(80)]
    model = language.train(spark.createDataFrame(rows + [(None, "aa"), ("x", None)], "text string, lang string"))
    fresh = [(1, words(30, 999, "abcdef")), (2, words(30, 998, "defghij")), (3, None), (4, " 12 !"), (5, words(40_000, 3, "abcdef"))]
    docs = landed(fresh)
    found = {r.doc_id: r.found for r in docs.select("doc_id", language.predict(docs, model).alias("found")).collect()}
    assert [found[i].lang for i in range(1, 6)] == ["aa", "bb", "und", "und", "aa"]
    assert found[3].score == 0 and all(0 <= x.score <= 1 for x in found.values())


def test_no_language_to_learn(landed, spark):
    docs = landed([(1, "some text"), (2, None)])
    model = language.train(spark.createDataFrame([(None, "aa"), ("x", None)], "text string, lang string"))
    assert {tuple(r.found) for r in docs.select(language.predict(docs, model).alias("found")).collect()} == {("und", 0.0)}
    empty = docs.where("doc_id < 0")
    assert empty.select(language.predict(empty, language.train(empty))).collect() == []


def test_quality_on_held_out_texts(landed, spark):
    docs = landed([(i, words(30, i) + "." if i % 3 else words(30, i).upper().replace(" ", "!! ")) for i in range(300)] + [(400, None)])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(1, None), (None, 1), (999, 0)], "doc_id long, quality int")
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality.quality_score(docs, quality.train(docs, labels)).alias("s")).collect()}
    assert all((scores[i] >= 0.3) == (i % 3 > 0) for i in range(200, 300)) and 0 <= scores[400] <= 1
    none = quality.train(docs, labels.where("doc_id < 0"))
    assert quality.score(none, "any") == 0.5


def test_fingerprints_follow_edits(spark):
    texts = [words(300, i) for i in range(20)]
    rows = [(a, a[:len(a) * 2 // 3] + b[:len(a) // 3], b, None) for a, b in zip(texts, texts[1:])]
    prints = spark.createDataFrame(rows, "a string, e string, b string, n string").select(*(fingerprints.fingerprint(c).alias(c) for c in "aebn"))
    for row in prints.select(fingerprints.likeness("a", "a").alias("same"), fingerprints.likeness("a", "e").alias("near"),
                             fingerprints.likeness("a", "b").alias("far"), "n").collect():
        assert row.same == 1 and row.near > row.far >= 0 and row.n == fingerprints.digest("")


def test_fingerprints_tell_short_texts_apart():
    pairs = [("ab", "ba"), ("yes", "no!"), ("one two", "two one"), ("aaaabbbbb", "aaaaabbbb"), ("0123456789", "0113456789"), ("a", "b")]
    left, right = (fingerprints._digests(pd.Series(x)) for x in zip(*pairs))
    assert (left != right).all() and (fingerprints._likenesses(left, right) < 0.9).all()
    assert fingerprints._likenesses(left, right)[1] < 0.5 and (fingerprints._likenesses(left, left) == 1).all()


def test_pieces_equal_the_library(landed):
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR is not set")
    rows = list(enumerate(["", None, "  a  b\t\n c ", "ab" * 3000, "x² don't <s> ▁é漢🎉!!", words(500, 1), "." * 3000, " "]))
    docs = landed(rows)
    with open(path, "rb") as file:
        library = pieces.encoder(file.read()).library
    found = pieces.encoded(docs, path)
    assert set(found.columns) == {*docs.columns, "ids", "decoded", "merged"} - {"text"}
    texts = dict(rows)
    for r in found.collect():
        assert r.ids == library.encode(texts[r.doc_id] or "") and r.merged
        assert r.decoded == library.decode(r.ids)
    assert found.count() == len(rows) and pieces.encoded(docs.where("doc_id < 0"), path).isEmpty()


def test_secrets(spark):
    # Made-up credentials.
    dense = "q7Rz0LmX2vKp9TnB4cWd8YsE"
    texts = [f"é token = {dense[:12]} then AKIA{'B7' * 8} or deadbeefdeadbeef", f"see {dense} here", "example0A" + dense, "token=short", None,
             "the_long_name_of_a_thing and " + "z" * 30, dense * 2000]
    rows = (spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", "text", secrets.known_secrets("text").alias("known"))
            .select("i", secrets.span_list(F.col("known")).alias("k"), secrets.span_list(secrets.dense_secrets("text", "known")).alias("d")).orderBy("i").collect())
    a = texts[0]
    assert rows[0].k == f"assign:2:22,access:{a.index('AKIA')}:{a.index(' or')},hex:{a.index('dead')}:{len(a)}" and rows[0].d == ""
    assert rows[1].d == f"entropy_base64:4:{4 + len(dense)}"
    assert [r.k + r.d for r in rows[2:6]] == ["", "", "", ""]
    assert rows[6].d == f"entropy_base64:0:{len(texts[6])}"


def test_secrets_in_lower_case_and_beside_stand_ins(spark):
    # Made-up credentials.
    lower, dense = "q7rz0lmx2vkp9tnb4cwd8yse", "q7Rz0LmX2vKp9TnB4cWd8YsE"
    texts = [f"see {lower} here", f"example/{dense}", f"{dense}_placeholder", f"EXAMPLE={lower}", f"{dense[:12]}EXAMPLE{dense[12:]}",
             "internationalization2024 or some-long-words-2024-joined"]
    found = [r.d for r in spark.createDataFrame(list(enumerate(texts)), "i int, text string").select(
        "i", secrets.span_list(secrets.dense_secrets("text", secrets.known_secrets("text"))).alias("d")).orderBy("i").collect()]
    for text, spans, key in zip(texts, found, (lower, dense, dense, lower)):
        places = [tuple(map(int, x.split(":")[1:])) for x in spans.split(",") if x]
        assert any(a <= text.index(key) and b >= text.index(key) + len(key) for a, b in places), text
    assert found[4:] == ["", ""]


def test_sliding_entropy_equals_counting_each_window(spark):
    text = "".join(random.Random(5).choices("aaaabcdeF0123456789", k=90))
    hot = [i for i in range(len(text) - 19)
           if -sum(n / 20 * math.log2(n / 20) for n in Counter(text[i:i + 20]).values()) >= 3.2]
    spans = []
    for i in hot:
        if spans and spans[-1][1] >= i:
            spans[-1][1] = i + 20
        else:
            spans.append([i, i + 20])
    found = spark.createDataFrame([(text,)], "t string").select(secrets._dense(F.col("t"), 3.2).alias("s")).first().s
    assert [[s.start, s.end] for s in found] == spans


def test_plans_do_not_grow_with_threads(spark):
    """A thread of 2,000 made-up turns is read back in order, by a plan as large as for 20 turns."""
    sizes = []
    for turns in (20, 2000):
        messages = spark.range(1, turns + 1).selectExpr("7L tree_id", "id message_id", "if(id > 1, id - 1, null) parent_id",
                                                        "if(id % 2 = 1, 'user', 'assistant') role", "concat('turn ', id) text", "1.0 score")
        formatted = chat.format_conversations(messages)
        sizes.append(len(formatted._jdf.queryExecution().optimizedPlan().toString().splitlines()))
        row = formatted.select("loss_spans", chat.read_turns(F.col("formatted")).alias("turns")).first()
        assert [t.text for t in row.turns] == [f"turn {i}" for i in range(1, turns + 1)] and len(row.loss_spans) == turns // 2
    assert sizes[0] == sizes[1]


def test_reply_trees_choose_the_best_branch_and_read_back(spark):
    mark = r"\### </turn> <turn x> <\/turn>"  # made up to look like the template's marks
    rows = [(1, 1, None, "user", mark, 0.0), (1, 2, 1, "assistant", "low", 1.0), (1, 3, 1, "assistant", mark, 2.0), (1, 4, 3, "a>b\\", None, None),
            (2, 5, 6, "user", "ring", 1.0), (2, 6, 5, "user", "ring", 1.0), (3, 7, 99, None, "lost parent", 1.0), (None, 8, None, "user", "no tree", 1.0)]
    rows += [(9, i, i - 1 if i else None, "assistant" if i % 2 else "user", f"t{i}", 1.0) for i in range(70)]
    found = (chat.format_conversations(spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double"), 2)
             .select("*", chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_texts(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect())
    by = {(r.tree_id, r["rank"]): r for r in found}
    assert set(by) == {(1, 1), (1, 2), (3, 1), (9, 1)}
    assert [tuple(t) for t in by[1, 1].turns] == [("user", mark), ("assistant", mark), ("a>b\\", "")] and by[1, 1].learned == [mark]
    assert by[1, 2].learned == ["low"] and by[3, 1].turns[0].role == ""
    assert [t.text for t in by[9, 1].turns] == [f"t{i}" for i in range(70)] and by[9, 1].learned == [f"t{i}" for i in range(1, 70, 2)]


def test_mixture_meets_its_targets(landed, spark, tmp_path):
    rows = [(i, words(50, i), "ab"[i % 7 == 0], f"s{i % 3 * (i % 2)}") for i in range(600)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mixing.mixture(docs, 0.5).toPandas()
    tokens = mixed["__tokens"]
    assert abs((tokens * mixed["__probability"]).sum() / tokens.sum() - 0.5) < 1e-6
    cells = mixed[tokens > 0].drop_duplicates(["__source", "__lang", "__topic"])
    for name in ("__source", "__lang"):
        target = mixed[tokens > 0].groupby(name)["__tokens"].sum() ** mixing.FLATTEN
        assert (cells.groupby(name)["__weight"].sum() - target / target.sum()).abs().max() < 1e-3
    assert mixed[tokens == 0]["__sampled"].all() and 0.3 < mixed["__sampled"].mean() < 0.7


def test_mixture_sample_has_its_target_shares(spark):
    rows = [(i, words(20, i), "ab"[i % 7 == 0], f"s{i % 3 * (i % 2)}") for i in range(6000)]
    mixed = mixing.mixture(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).toPandas()
    expected, drawn = mixed["__tokens"] * mixed["__probability"], mixed["__tokens"] * mixed["__sampled"]
    for name in ("__source", "__lang"):
        target = mixed.groupby(name)["__tokens"].sum() ** mixing.FLATTEN
        for part, error in ((expected, 1e-3), (drawn, 0.01)):
            assert (part.groupby(mixed[name]).sum() / part.sum() - target / target.sum()).abs().max() < error
    # Language b is the scarcest: all of it is drawn.
    assert mixed["__sampled"][mixed["__lang"] == "b"].mean() > 0.99


def test_archives_round_trip(spark, tmp_path):
    big = words(400, 1)
    rows = [(1, "http://a/ b", big), (2, None, big), (3, "u", "small"), (4, "u", "small"), (5, "u", None), (6, "é", "<p>é</p>" * 40_000), (None, None, big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, str(tmp_path / "archives"))).collect()}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert found[i].record_type == ("revisit" if i in (1, None) else "response") and found[i].refers_to == (2 if i in (1, None) else None)
        assert i in (1, None) or bytes(found[i].payload) == data
    assert warc.read_archives(warc.write_archives(pages.where("page_id < 0"), str(tmp_path / "none"))).isEmpty()


def test_pieces_stay_right_when_parts_are_forgotten(monkeypatch):
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR has no vocabulary")
    monkeypatch.setattr(pieces, "REMEMBERED", 3 * pieces.PART_BYTES)
    with open(path, "rb") as file:
        own = pieces.PieceEncoder(file.read())
    for text in ["one two three four", "one five", "six seven eight nine", "one two", "", "ten eleven twelve one"] * 2:
        assert own.encode([text])[0][0].tolist() == own.library.encode(text)
        assert len(own.known.older) <= 3 + 4


def test_large_and_small_groups_join_alike(spark):
    members = {0: 5000, 1: 30, **dict.fromkeys(range(2, 2000), 2)}
    groups = spark.createDataFrame([(k, n, -k) for k, n in members.items()], "key long, members long, name long")
    rows = spark.range(12_000).select("id", F.when(F.col("id") < 5000, 0).when(F.col("id") < 11_900, F.col("id") % 2500).alias("key"))
    plain = rows.join(groups, "key", "left")
    assert sorted(map(str, with_groups(rows, groups, "key", "members").collect())) == sorted(map(str, plain.collect()))
