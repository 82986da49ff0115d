"""Exact medians against Python's, over values made up for the test."""

import random
from statistics import median

from rivulet.operators.medians import exact_medians


def test_medians_equal_those_of_sorted_values(spark):
    rng = random.Random(4)
    groups = {"one": [3.5], "two": [1.0, 2.0], "even": [rng.random() for _ in range(5000)],
              "odd": [rng.gauss(0, 1e6) for _ in range(4999)], "equal": [7.0] * 3000 + [8.0] * 2999,
              "split": [1.0] * 1000 + [9.0] * 1000, None: [float(i) for i in range(2501)]}
    rows = [(k, x) for k, values in groups.items() for x in values] + [("none", None), ("two", None)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, x double").repartition(5)
    for accuracy in (100, 1000, 10000):
        assert {r.k: r.median for r in exact_medians(df, ["k"], "x", accuracy).collect()} == {k: median(v) for k, v in groups.items()}
    assert exact_medians(df, [], "x").first()[0] == median(x for _, x in rows if x is not None)
    assert exact_medians(df.limit(0), ["k"], "x").count() == 0
