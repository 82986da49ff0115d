from rivulet.operators import quality


def test_unique_ignores_nulls_but_combination_groups_them(spark):
    df = spark.createDataFrame([(None, 1), (None, 1), ("a", 2)], "k string, t int")
    assert quality.repeated_values(df, "k").count() == 0
    assert [tuple(r) for r in quality.repeated_combinations(df, ["k", "t"]).collect()] == [(None, 1, 2)]


def test_sum_mismatch_passes_on_null(spark):
    a = spark.createDataFrame([(10.0,)], "x double")
    b = spark.createDataFrame([(11.0,)], "x double")
    n = spark.createDataFrame([(None,)], "x double")
    assert quality.sum_mismatch(a, b, "x", "x").count() == 1
    assert quality.sum_mismatch(a, n, "x", "x").count() == 0


def test_sums_do_not_depend_on_the_order_of_rows(spark):
    cents = [(k * 37 % 9973 + k % 100 / 100 * (10 ** (k % 9)),) for k in range(5000)]
    a = spark.createDataFrame(cents, "x double").repartition(7)
    b = spark.createDataFrame(cents[::-1], "x double").coalesce(1)
    assert quality.sum_mismatch(a, b, "x", "x").count() == 0
    one_more = b.union(spark.createDataFrame([(0.01,)], "x double"))
    assert quality.sum_mismatch(a, one_more, "x", "x").count() == 1


def test_negative_totals_only(spark):
    df = spark.createDataFrame([(1, -1.0), (2, 0.0), (3, None), (4, 5.0), (4, -6.0)], "k int, v double")
    assert sorted(r.k for r in quality.negative_totals(df, "k", "v").collect()) == [1, 4]


def test_rowcount_mismatch(spark):
    a = spark.range(3)
    assert quality.rowcount_mismatch(a, spark.range(3)).count() == 0
    assert quality.rowcount_mismatch(a, spark.range(4)).count() == 1
