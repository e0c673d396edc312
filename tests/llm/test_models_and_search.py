"""Learned operators by held-out accuracy, and vector search and URL rules against brute force."""

import os
from math import floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelflow.llm import mixing, quality, queries, url_filter, vector_search
from parcelflow.llm.common import read_table


@pytest.mark.parametrize("spread", ["equal lengths", "unequal lengths", "close copies"])
def test_top_products_equal_brute_force(spark, spread):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(900, 8))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    if spread == "unequal lengths":
        x *= rng.lognormal(0, 1.5, size=(900, 1))
    if spread == "close copies":
        x[100:500] = x[:1] + rng.normal(size=(400, 8)) / 500
        x[500:520] = x[499]
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(x)]
    odd = [(None, rows[0][1], None), (2001, None, None), (2050, [1.0, None], None), (2100, [float("nan")] * 8, None), (2150, [float("inf")] * 8, None), (2200, [], None), rows[50]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, norm string")
    got = vector_search.top_k_products(table, F.col("vec_id") % 50 == 0, k=5, bucket_rows=128, query_rows=8).collect()
    q = np.array([[floor(256 * c) for c in v] for v in x])
    expected = []
    for i in range(0, 900, 50):
        scores = q @ q[i]
        best = sorted((j for j in range(900) if j != i), key=lambda j: (-scores[j], j))[:5]
        expected += [(i, r + 1, j, int(scores[j])) for r, j in enumerate(best)]
    assert sorted(map(tuple, got)) == expected


def test_quality_is_told_apart_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = queries.quality_scores(spark, folder).join(read_table(spark, folder, "labels").select("doc_id", "quality"), "doc_id").where("held_out").toPandas()
    assert (scored["predicted"] == scored["quality"]).mean() > 0.98


def test_quality_scores_need_no_labels_and_take_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b c"), (3, "x" * 300_000)], "doc_id long, text string")
    model = quality.fit_quality(docs, spark.createDataFrame([(None, 1, 0), (1, None, 0)], "doc_id long, quality int, toxic int"))
    scores = [r[0] for r in docs.select(quality.quality_score(model, F.col("text"))).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)


def test_rates_reach_the_target_weights(spark):
    rng = np.random.default_rng(2)
    rows = [(int(t), p.tolist()) for t, p in zip(rng.integers(1, 900, 3000), rng.dirichlet([0.05, 0.1, 0.02], 3000))]
    measured = spark.createDataFrame(rows, "tokens long, member array<double>")
    weights = [0.5, 0.2, 0.3]
    rate, totals, _ = mixing.fit_rates(measured, weights, steps=60)
    assert np.allclose(totals / totals.sum(), weights, atol=0.01)
    assert measured.select(F.min(rate)).first()[0] >= 0


@pytest.mark.parametrize("shares", [[0.97, 0.01, 0.01, 0.01], [0.85, 0.1, 0.05, 0]])
def test_scarce_domains_reach_their_weights_and_absent_ones_have_none(spark, shares):
    rng = np.random.default_rng(3)
    domain = rng.choice(4, 4000, p=shares)
    member = mixing.softmax(rng.normal(size=(4000, 4)) + 7 * np.eye(4)[domain])
    measured = spark.createDataFrame([(int(t), p.tolist()) for t, p in zip(rng.integers(1, 900, 4000), member)], "tokens long, member array<double>")
    weights = np.array([0.55, 0.17, 0.16, 0.12])
    rate, totals, targets = mixing.fit_rates(measured, weights.tolist(), least_rate=1.0)
    there = np.array(shares) > 0
    assert np.allclose(totals[there] / totals[there].sum(), weights[there] / weights[there].sum(), atol=0.001)
    assert np.array_equal(targets > 0, there) and measured.select(F.min(rate)).first()[0] >= 1


def test_no_document_is_lost_in_a_mix(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = read_table(spark, folder, "documents")
    mixed = mixing.mixed(docs, read_table(spark, folder, "labels"), mixing.LANGUAGE_WEIGHTS)
    assert mixed.columns == docs.columns
    assert mixed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_longest_url_rule_wins(spark):
    cases = {
        "https://WWW.Example.com/en/1?x=/de/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://blog.example.com/en/2#top": ("blog.example.com", "/en/2", "example.com/en/", "block"),
        "http://example.com/de/": ("example.com", "/de/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/fr/x": ("a.net", "/fr/x", "net/fr/", "block"),
        "http://a.net/FR/x": ("a.net", "/FR/x", None, "allow"),
        "http://spam-farm.org/": ("spam-farm.org", "/", None, "block"),
        "http://com?x": ("com", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    good = [(100 + i, f"http://garden{i}.org/en/{i}", "garden words in a page") for i in range(30)]
    bad = [(200 + i, f"http://spam-farm{i}.org/en/{i}", None) for i in range(10)]
    pages = spark.createDataFrame([(i, u, "<p>spam farm garden</p>") for i, u in enumerate(cases)] + good + bad, "page_id long, url string, html string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judged_urls(pages).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_names_are_split_into_their_likeliest_words():
    costs = {"free": 3.0, "casino": 5.0, "cas": 9.0, "in": 2.0, "o": 9.0}
    assert url_filter.split_name("freecasino", costs, 12.0) == ["free", "casino"]
    assert url_filter.split_name("", costs, 12.0) == []
