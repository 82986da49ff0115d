"""Vector searches against brute force; URL lists by hand-made cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm.nearest import nearest_vectors
from rivulet.llm.url_lists import judge_captures
from rivulet.llm.vector_links import linked_vectors


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    base = rng.standard_normal((60, 24))
    rows = [*base, *(base[:40] + rng.normal(0, 0.25, (40, 24))), *base[:15], *(base[:5] * 3)]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [1.0, 2.0], [], [float("inf")] * 24]
    return [(i, [float(v) for v in row]) for i, row in enumerate(rows)] + [(200 + i, v) for i, v in enumerate(odd)]


def test_nearest(spark, vectors):
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(3)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest_vectors(df, "vec_id % 10 = 0").collect()}
    x = np.array([v for i, v in vectors if i < 200])
    assert len(got) == 10 * len(range(0, len(x), 10))
    for q in range(0, len(x), 10):
        score = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(len(x)), score)) if i != q][:10]
        assert [got[q, k + 1][0] for k in range(10)] == best
    assert nearest_vectors(df.limit(0), "true").count() == 0


def test_links(spark, vectors):
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(3)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in linked_vectors(df).collect()}
    x = np.array([v for i, v in vectors if i < 200])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= 0.9
    group = np.arange(len(x))
    for _ in range(10):
        group = np.where(close, group[None, :], len(x)).min(axis=1)
    assert got == {i: (int(close[i].sum()) - 1, int(group[i]), bool(group[i] == i)) if i < 200 else (0, i, True) for i, _ in vectors}


def test_repeated_and_missing_vector_ids(spark, vectors):
    rows = [*vectors[:50], vectors[0], vectors[0], (None, vectors[0][1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    links = linked_vectors(df).collect()
    assert len(links) == len(rows) and [r.n_links for r in links if r.vec_id == 0] == [2, 2, 2]
    found = nearest_vectors(df, "vec_id = 1").collect()
    assert len({r.vec_id for r in found}) == len(found) and None not in {r.vec_id for r in found}


def test_rows_of_one_id_take_one_place(spark):
    rng = np.random.default_rng(3)
    rows = [(0, [1.0] * 16), *((1, [1.0] * 15 + [1 + i / 100]) for i in range(14)),
            *((i, [float(v) for v in rng.standard_normal(16)]) for i in range(2, 40))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    got = [r.vec_id for r in nearest_vectors(df.coalesce(1), "vec_id = 0").orderBy("rank").collect()]
    x = np.array([v for _, v in rows[15:]])
    assert got == [1, *(np.argsort(np.linalg.norm(x - 1, axis=1), kind="stable")[:9] + 2)]


def test_lists_as_of_the_fetch(spark):
    captures = spark.createDataFrame([
        (1, "https://A.bad.example:80/x?q", "2024-01-15"), (2, "https://a.bad.example/", "2024-02-15"),
        (3, "https://a.bad.example/", "2024-01-10"), (4, "https://notbad.example/", "2024-01-15"),
        (5, "http://ok.example/ads/1", "2024-01-15"), (6, "http://ok.example/adsense", "2024-01-15"),
        (7, None, "2024-01-15"), (8, "nonsense", "2024-01-15"), (9, "https://a.bad.example/", None),
        (2, "https://a.bad.example/", "2024-02-15")], "id int, url string, at string").selectExpr("*", "timestamp(at) AS fetched_at", "1 AS rank")
    changes = spark.createDataFrame([
        ("l", "bad.example", True, "2024-01-10"), ("l", "bad.example", True, "2024-01-12"), ("l", "bad.example", False, "2024-02-15"),
        ("m", "ok.example/ads", True, "2024-01-01"), ("m", None, True, "2024-01-01")], "list_name string, pattern string, listed boolean, at string"
    ).selectExpr("list_name", "pattern", "listed", "timestamp(at) AS changed_at")
    got = judge_captures(captures, changes).collect()
    assert sorted((r.id, r.blocked, r.n_entries) for r in got) == [
        (1, True, 1), (2, False, 0), (2, False, 0), (3, True, 1), (4, False, 0), (5, True, 1), (6, False, 0), (7, False, 0), (8, False, 0), (9, False, 0)]
    assert {r.list_name for r in got if r.blocked} == {"l", "m"}
    assert not judge_captures(captures, changes.limit(0)).where("blocked").count()


def test_listed_paths_keep_their_case(spark):
    captures = spark.createDataFrame([("http://site.example/Ads/1",), ("http://site.example/ads/1",)], "url string")
    changes = spark.createDataFrame([("spam", "Site.Example/Ads", True)], "list_name string, pattern string, listed boolean")
    got = judge_captures(captures.selectExpr("url", "timestamp'2024-02-01' AS fetched_at"),
                         changes.selectExpr("*", "timestamp'2024-01-01' AS changed_at"))
    assert {r.url: r.pattern for r in got.collect()} == {
        "http://site.example/Ads/1": "site.example/Ads", "http://site.example/ads/1": None}


def test_queries_sent_to_every_index_block_are_not_broadcast(spark):
    rows = spark.createDataFrame([(i, [float(i), 1.0, 2.0]) for i in range(20)], "vec_id long, embedding array<double>")
    plan = nearest_vectors(rows, "vec_id % 5 = 0", 3)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
