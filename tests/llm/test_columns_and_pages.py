"""Input columns named like an operator's own ones, and pages as browsers read them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tailrisk.llm import leaks, lines, mixture, near_duplicates, pages, passages, quality

CLASHING = ["_text", "_id", "_order", "_source", "_block", "_later", "_key", "_page", "_other", "_lines", "root"]
RESULTS = ["kept", "score", "size", "n_lines", "shard", "predicted"]
ITEM = " ".join(f"item{i}" for i in range(20))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [f"all rights reserved\n{' '.join(f'own{i}x{j}' for j in range(12))}" for i in range(12)]
    texts += [texts[3], None, "", ITEM]
    rows = spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    return rows.select("*", *(F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in CLASHING))


def _same_columns(found, given, names):
    """All rows found still hold what the columns held in the input."""
    wanted = {row.doc_id: [row[name] for name in names] for row in given.collect()}
    rows = found.collect()
    assert rows and all([row[name] for name in names] == wanted[row.doc_id] for row in rows)
    return rows


@pytest.mark.parametrize("operator", [
    lines.drop_common_lines, passages.drop_repeated_passages, mixture.draw_documents,
    mixture.training_shards, near_duplicates.drop_near_duplicates])
def test_operators_return_all_input_columns(docs, operator):
    _same_columns(operator(docs), docs, CLASHING)


def test_leaks_return_all_input_columns(spark, docs):
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    assert [row.doc_id for row in _same_columns(leaks.find_leaks(docs, items), docs, CLASHING)] == [15]
    assert 15 not in {row.doc_id for row in _same_columns(leaks.drop_leaks(docs, items), docs, CLASHING)}


def test_pipeline_stages_return_the_documents_columns(spark, docs, tmp_path):
    docs = docs.select("*", *(F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in RESULTS if name != "shard"))
    spark.createDataFrame([(1, 0, 1)], "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    extra = [name for name in docs.columns if name not in ("text", "n_chars")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        _same_columns(found, docs, extra)
    mixed = corpus_pipeline.mix_sources(spark, docs, str(tmp_path))
    _same_columns(mixed, docs, CLASHING)


def test_elements_without_end_tags_end_where_html_ends_them():
    page = '<article><h1>T</h1><p>one<p class="notice">advert<p>two<p>three</article>'
    assert pages.blocks(page) == (["T", "one", "two", "three"], True)
    page = '<article><ul><li>a<li class=share>x<li>b</ul><table><tr><td>1<td class=ads>2<tr><td>3</table><p class=promo>x</article>y'
    assert pages.blocks(page) == (["a", "b", "1", "3"], True)


def test_a_dropped_element_ends_with_the_one_around_it():
    assert pages.blocks("<article><div><span class=share>x</div><p>text</b> on</article>")[0] == ["text on"]
    assert pages.blocks("<article><div class=menu><div>x</div>y</div>text</article>")[0] == ["text"]


def test_shared_lines_are_a_longest_common_subsequence():
    random = np.random.default_rng(4)
    for _ in range(300):
        one, other = (random.integers(0, 5, random.integers(0, 12)).tolist() for _ in range(2))
        longest = np.zeros((len(one) + 1, len(other) + 1), int)
        for i, a in enumerate(one):
            for j, b in enumerate(other):
                longest[i + 1, j + 1] = longest[i, j] + 1 if a == b else max(longest[i, j + 1], longest[i + 1, j])
        shared = pages.shared_lines(one, other)
        rest = iter(other)
        assert shared.sum() == longest[-1, -1]
        assert all(line in rest for line, is_shared in zip(one, shared) if is_shared)


def test_very_long_pages_are_aligned_in_little_memory():
    one = np.random.default_rng(1).permutation(6000).tolist()
    other = one[:2000] + [-1] + one[4000:] + one[2000:4000]
    shared = pages.shared_lines(one, other)
    assert shared.sum() >= 4000 and shared[:2000].all()


def test_quality_tells_texts_of_unseen_documents(spark):
    # Texts and labels are made up for the test.
    random = np.random.default_rng(2)
    words = {1: "river stone bridge village winter morning carpenter letter".split(), 0: "click buy cheap free win now offer casino".split()}
    rows = [(i, " ".join(random.choice(words[i % 2], 30)), "en", f"s{i % 3}", i % 2) for i in range(300)]
    docs = spark.createDataFrame([*rows, (300, None, None, None, None)], "doc_id long, text string, lang string, source string, good int")
    labels = docs.where("doc_id < 200").select("doc_id", F.col("good").alias("quality"))
    found = quality.score_quality(docs, quality.fit(docs, labels)).collect()
    assert len(found) == 301 and all(0 <= row.quality_score <= 1 for row in found)
    unseen = [row for row in found if 200 <= row.doc_id < 300]
    assert sum((row.quality_score >= 0.5) == row.good for row in unseen) >= 95
