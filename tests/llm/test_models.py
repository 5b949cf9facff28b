"""Language, quality, search and mixing: held-out accuracy and brute force."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm.language_id import identify_languages
from ledgerspark.llm.quality import isotonic_levels, score_quality
from ledgerspark.llm.queries import judge_quality, predict_languages
from ledgerspark.llm.source_mixing import mix_sources, word_count
from ledgerspark.llm.vector_search import nearest_by_inner_product


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_languages_of_held_out_texts(spark, tables):
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = predict_languages(spark, tables).where("held_out").join(truth, "doc_id")
    assert found.agg(F.mean((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_languages_of_odd_texts(odd_documents, no_documents):
    found = identify_languages(odd_documents, F.lit(True)).collect()
    assert len(found) == odd_documents.count()
    assert {r["doc_id"] for r in found if r["lang_pred"] == "und"} == {0, 1, 2, 6}
    assert all(0 <= r["score"] <= 1 for r in found)
    assert {r["lang_pred"] for r in identify_languages(odd_documents, F.lit(False)).collect()} == {"und"}
    assert identify_languages(no_documents, F.lit(True)).count() == 0


def test_quality_of_held_out_texts(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    rows = judge_quality(spark, tables).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.95


def test_quality_of_odd_texts(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(3, 1), (9, 0), (9, 0), (4, None), (77, 1), (None, 1), (5, 8)], "doc_id long, quality int")
    found = score_quality(odd_documents, labels, F.lit(True)).collect()
    assert len(found) == odd_documents.count() and all(0 <= r["score"] <= 1 for r in found)
    assert {r["score"] for r in score_quality(odd_documents, labels.limit(0), F.lit(True)).collect()} == {1.0}
    assert score_quality(no_documents, labels, F.lit(True)).count() == 0


def test_isotonic_levels_pool_neighbours_out_of_order():
    assert isotonic_levels(np.array([1, 1, 2, 1]), np.array([0, 1, 1, 1])).tolist() == [0.0, 2 / 3, 2 / 3, 1.0]


def test_search_equals_brute_force(spark):
    draws = np.random.default_rng(0)
    vectors = [(k, [float(x) for x in draws.integers(-3, 4, 4) / 4]) for k in range(300)]
    odd = [(300, None), (301, [1.0, None, 0.0, 0.0]), (302, [math.nan] * 4), (303, [math.inf, 0.0, 0.0, 0.0]), (304, []), (305, [1.0]), (350, [0.5]), (None, [1.0] * 4)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").repartition(5)
    whole = {k: np.floor(np.array(v) * 256).astype(int) for k, v in vectors + [(305, [1.0]), (350, [0.5])]}
    expected = []
    for query in [k for k in whole if k % 50 == 0]:
        scored = sorted((-int(whole[query] @ v), k) for k, v in whole.items() if k != query and len(v) == len(whole[query]))
        expected += [(query, rank, k, -score) for rank, (score, k) in enumerate(scored[:5], 1)]
    for at_once in (4096, 2):
        found = nearest_by_inner_product(table, F.col("vec_id") % 50 == 0, 5, queries_at_once=at_once)
        assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert nearest_by_inner_product(table.limit(0), F.lit(True), 5).count() == 0


def test_mixture_keeps_its_limits(spark):
    rows = [(k, "one two three four", "large" if k < 4000 else "middle" if k < 5000 else "small") for k in range(5200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    read = {}
    for r in mix_sources(docs, most_repeats=3.0).groupBy("source").agg(F.sum("mix_tokens").alias("n"), F.first("mix_weight").alias("w"), F.countDistinct("doc_id").alias("docs"), F.max("mix_place").alias("end")).collect():
        read[r["source"]] = r
    total = sum(r["n"] for r in read.values())
    assert {s: r["docs"] for s, r in read.items()} == {"large": 4000, "middle": 1000, "small": 200}
    assert read["small"]["n"] == pytest.approx(3 * 200 * 4, rel=0.02)
    for r in read.values():
        assert r["n"] / total == pytest.approx(r["w"], rel=0.02) and r["end"] < 1.05
    weights = [r["w"] for r in mix_sources(docs, target_entropy=0.9).groupBy("source").agg(F.first("mix_weight").alias("w")).collect()]
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(0.9, abs=1e-6)


@pytest.mark.parametrize("most_repeats", [1.0, 1.5, 4.0, 1000.0])
def test_mixture_weights_equal_their_formula(spark, most_repeats):
    tokens = {"large": 900, "middle": 300, "small": 50}
    docs = spark.createDataFrame([(k, "w " * 10, source) for source, n in tokens.items() for k in range(n // 10)], "doc_id long, text string, source string")
    found = {r["source"]: r["mix_weight"] for r in mix_sources(docs, most_repeats).select("source", "mix_weight").distinct().collect()}
    # The largest source is read once and the smallest most often: (900 / 50) ** (1 - exponent) times.
    exponent = max(0.0, 1 - math.log(most_repeats) / math.log(900 / 50))
    total = sum(n**exponent for n in tokens.values())
    assert found == pytest.approx({source: n**exponent / total for source, n in tokens.items()})


def test_words_of_scripts_without_spaces(spark):
    texts = {"two words": 2, " a,b\tc ": 2, "日本語": 3, "see 東京 now": 4, "ภาษาไทย": 7, "": 0, None: 0, "東京tower!": 3, "\U00020000x": 2}
    rows = spark.createDataFrame([(text, n) for text, n in texts.items()], "text string, n long")
    assert all(r["n"] == r["found"] for r in rows.withColumn("found", word_count(F.col("text"))).collect())


def test_mixture_of_odd_rows(odd_documents, no_documents):
    mixed = mix_sources(odd_documents)
    assert mixed.where("turn = 1").count() == odd_documents.count()
    assert set(odd_documents.columns) < set(mixed.columns)
    assert mix_sources(no_documents).count() == 0
