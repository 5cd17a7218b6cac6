"""Text operators on small rows made up for the test, against plain Python."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from tailrisk.llm import languages, leaks, lines, mixture, near_duplicates, pages, passages, sketches, toxicity
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_lines string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, None, f"s{i % 2}" if i % 5 else None, "x") for i, t in enumerate(texts)], SCHEMA)


def test_lines_of_many_documents_go(spark):
    texts = [f"own {i}\n  SHARED line \n" for i in range(3)] + [None, "", "Shared Line"]
    found = {r.doc_id: r for r in lines.drop_common_lines(_docs(spark, texts), min_documents=4).collect()}
    assert found[0].kept == "own 0\n" and (found[0].n_lines, found[0].n_dropped) == (3, 1)
    assert found[3].kept == "" and found[3].n_lines == 1
    assert found[5].kept == "" and found[5].n_dropped == 1


def test_repeated_passages_match_plain_windows(spark):
    random.seed(1)
    word = lambda: random.choice("abcdefgh")
    shared = [word() for _ in range(30)]
    texts = [" ".join([word() for _ in range(15)] + shared + [word() for _ in range(9)]) for _ in range(6)]
    texts += [None, "", "a " * 60, texts[0]]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        gone = [False] * len(words)
        for s in range(len(words) - 19):
            window = tuple(words[s:s + 20])
            if window in seen:
                gone[s:s + 20] = [True] * 20
            seen.add(window)
        expected[i] = " ".join(w for w, g in zip(words, gone) if not g)
    assert {r.doc_id: r.kept for r in passages.drop_repeated_passages(_docs(spark, texts)).collect()} == expected


def test_near_duplicates_form_groups(spark):
    base = [f"w{i}" for i in range(100)]
    edited = base[:50] + ["other"] + base[51:]
    texts = [" ".join(base), " ".join(edited), " ".join(base), None, "", "short text", "short text"]
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(_docs(spark, texts)).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 5}


def test_near_duplicates_without_an_id_or_with_a_shared_one(spark):
    base = [f"w{i}" for i in range(100)]
    edited = " ".join(base[:50] + ["other"] + base[51:])
    rows = [(None, edited), (4, "quite another text of seven whole words"), (4, " ".join(base)), (9, edited + " more")]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in found) == [(0, 96, 4), (4, 3, 4), (4, 96, 4), (9, 97, 4)]


def test_long_bitmaps_tie_all_similar_sets():
    """Sets of many sizes, some of them edited copies of others."""
    random = np.random.default_rng(7)
    sets = []
    for size in (3, 30, 64, 65, 120, 130, 500, 520, 3000):
        one = random.integers(0, 2 ** 63, size, dtype=np.uint64)
        longer = np.append(one, random.integers(0, 2 ** 63, size // 10, dtype=np.uint64))
        sets += [np.unique(one), np.unique(longer), np.unique(random.integers(0, 2 ** 63, size, dtype=np.uint64))]
    rows = pd.DataFrame({"node": range(len(sets)), "size": [len(s) for s in sets],
                         "bits": [near_duplicates.long_bitmap(s).tobytes() for s in sets]})
    label = dict(near_duplicates.tie_by_long_bitmaps(rows, 85).itertuples(index=False, name=None))
    root = [label.get(i, i) for i in range(len(sets))]
    assert all(root[i] == root[i + 1] for i in range(0, len(sets), 3))
    assert len({*root[9::3], *root[11::3]}) == len(root[9::3]) + len(root[11::3])


def test_index_keys_never_miss_a_similar_set():
    random = np.random.default_rng(4)
    for size in (2, 5, 20, 60, 70, 75, 200):
        one = np.unique(random.integers(0, 2 ** 63, size, dtype=np.uint64))
        swapped = one.copy()
        swapped[:len(one) // 14] = random.integers(0, 2 ** 63, len(one) // 14, dtype=np.uint64)
        other = np.unique(swapped)
        common = len(np.intersect1d(one, other))
        if (one.shape == other.shape and (one == other).all()) or 100 * common < 85 * (len(one) + len(other) - common):
            continue
        keys = [near_duplicates.index_keys(s, ~np.isin(s, one) | ~np.isin(s, other), np.ones(len(s), bool),
                                           s % np.uint64(2) == 0, 85) for s in (one, other)]
        assert len(np.intersect1d(*keys))


def test_targets_stop_at_the_repeat_limit():
    assert mixture.target_sizes([100, 100], [5, 1], 1.5, 2) == [200, 100]
    assert mixture.target_sizes([0, 10], [5, 1], 1.5, 2) == [0, 15]


def test_mix_meets_its_targets(spark):
    texts = ["w " * (i % 17) for i in range(200)] + [None]
    rows = mixture.draw_documents(_docs(spark, texts), block_words=50).collect()
    taken = {}
    for row in rows:
        assert sum(d.words for d in row.draws) <= 2 * row["size"]
        taken[row.source] = taken.get(row.source, 0) + sum(d.words for d in row.draws)
    assert all(abs(taken[r.source] - r.target) <= 1 for r in rows)


def test_unmarked_pages_lose_the_lines_they_share(spark):
    page = "<div>Site name</div><p>{}</p><div>Imprint &amp; rights</div>"
    rows = [(1, "http://a.org/x/1", page.format("one  text")), (2, "http://a.org/x/2", page.format("two")), (3, None, None)]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {1: "one text", 2: "two", 3: ""}


def test_marked_pages_are_compared_but_keep_their_article(spark):
    page = ("<div>Site name</div><h1>Title {0}</h1><article><p>text {0}</p><p>Passage of both</p></article>"
            "<div>Imprint</div>")
    rows = [(1, "http://a.org/x/1", page.format(1)), (2, "http://a.org/x/2", page.format(2)),
            (3, "http://b.org/alone", page.format(3)), (4, "http://a.org/x/1", "<script>no text</script>")]
    found = pages.extract_text(spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in found) == [
        (1, "Title 1\ntext 1\nPassage of both"), (1, "Title 1\ntext 1\nPassage of both"),
        (2, "Title 2\ntext 2\nPassage of both"), (3, "text 3\nPassage of both"), (4, "")]


def test_a_page_under_two_urls_keeps_its_text(spark):
    rows = [(1, "http://a.org/x", "<p>one</p>"), (2, "http://a.org/x?print=1", "<p>one</p>")]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in found] == ["one", "one"]


@pytest.mark.parametrize("toxic", [np.zeros(4, np.int64), np.ones(4, np.int64)])
def test_one_label_alone_gives_low_scores(toxic):
    model = toxicity.train([b"a b"] * 4, toxic, np.array(["en"] * 4))
    assert (model.scores([b"", b"a b c"]) < 0.5).all()


def test_likeness_counts_shared_pieces(spark):
    rows = spark.createDataFrame([(1, "a, b, c, d", "a, b, c, e"), (2, "same", "same"), (3, None, "")],
                                 "id long, one string, other string")
    pairs = rows.select("id", F.array(F.struct(F.lit("p").alias("pair"), sketches.pieces(F.col("one")).alias("left"),
                                               sketches.pieces(F.col("other")).alias("right"))).alias("pairs"))
    assert {r.id: round(r.likeness, 3) for r in sketches.likeness(pairs, "id").collect()} == {1: 0.6, 2: 1.0, 3: 1.0}


def test_likeness_of_short_and_long_texts_needs_no_exchange(spark):
    digests = lambda first, last: F.transform(F.sequence(first, last), lambda i: F.hash(i))
    n = F.col("id") * F.col("id") + 1
    pairs = spark.range(30).select("id", F.array(F.struct(
        F.lit("p").alias("pair"), digests(F.lit(1).cast("long"), 2 * n).alias("left"), digests(n + 1, 3 * n).alias("right"))).alias("pairs"))
    found = sketches.likeness(pairs, "id")
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert [round(row.likeness, 9) for row in found.collect()] == [round(1 / 3, 9)] * 30
    recovered = pairs.select(sketches.differences(F.col("pairs")[0]["left"], F.col("pairs")[0]["right"]).alias("apart"), (2 * n).alias("all"))
    assert recovered.where("apart = all").count() >= 20 and recovered.where("apart <> all").count() == 0


def test_many_equally_edited_copies_of_an_item_are_found(spark):
    item = [f"w{i}" for i in range(36)]
    edited = [f"x{i}" if i % 6 == 3 else word for i, word in enumerate(item)]
    texts = [" ".join(item)] + [f"own{i} " + " ".join(edited) for i in range(20)] + ["w0 w1 w2 and nothing else"]
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.score for r in leaks.find_leaks(_docs(spark, texts), items).collect()}
    assert found == {0: 1.0, **{i: 0.75 for i in range(1, 21)}}


def test_a_rare_language_keeps_its_runs_beside_a_large_one(spark):
    letters = np.random.default_rng(1).integers(0x4E00, 0x9FA5, 2_100_000)
    large = ["".join(map(chr, part)) for part in np.split(letters, 20)]
    docs = spark.createDataFrame([("aa", t) for t in large] + [("zz", "quick brown fox")], "lang string, text string")
    found = languages.fit(docs)
    assert found.names == ["aa", "zz"]
    assert sum(len(model.levels[0][0]) for model in found.models) > 2_000_000


def test_copies_of_one_document_keep_their_lines(spark):
    body = [" ".join(f"w{line}x{i}" for i in range(20)) for line in range(5)]
    exact = ["\n".join(body).upper()] * 12
    edited = ["\n".join([f"copy {i}", *(line.replace("w", "v") for line in body)]) for i in range(12)]
    others = [f"own text {'abcdefghijkl'[i] * 9} of page {i}\nall rights reserved" for i in range(12)]
    docs = _docs(spark, exact + edited + others).withColumn("n_chars", F.length("text").cast("long"))
    kept = {r.doc_id: r.text for r in corpus_pipeline.drop_common_lines(spark, docs, "").collect()}
    assert [kept.get(i) for i in range(24)] == exact + edited
    assert [kept[i] for i in range(24, 36)] == [text.split("\n")[0] for text in others]


def test_rejection_limits_count_all_labelled_texts(spark):
    plain, other = "the cat sat on the mat", "quick zebras jump over dwarves"
    docs = spark.createDataFrame([("en", plain)] * 600 + [("en", other)] * 60, "lang string, text string").coalesce(1)
    found = languages.fit(docs, deviations=2)
    bits = found.entropies([plain.encode()] * 600 + [other.encode()] * 60)[0][:, 0]
    assert found.limits[0] == pytest.approx(bits.mean() + 2 * bits.std() + 0.1)
