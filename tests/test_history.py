import datetime as dt

from pyspark.sql import functions as F

from rivulet.operators.history import backdate_first_versions, history_backfill, history_step

SCHEMA = "k bigint, a string, b string, at timestamp_ntz"


def ts(day, hour=0):
    return dt.datetime(2021, 1, day, hour)


def rows(df, cols=("k", "a", "updated_at", "valid_from", "valid_to")):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))


def test_later_unchanged_batch_opens_a_new_version(spark):
    b1 = spark.createDataFrame([(1, "x", None, ts(1))], SCHEMA)
    b2 = spark.createDataFrame([(1, "x", None, ts(2))], SCHEMA)
    h = history_step(None, b1, ["k"], "at", ["a", "b"])
    h = history_step(h, b2, ["k"], "at", ["a", "b"])
    assert rows(h) == [(1, "x", ts(1), ts(1), ts(2)), (1, "x", ts(2), ts(2), None)]


def test_rerun_older_batch_and_missing_key_change_nothing(spark):
    b1 = spark.createDataFrame([(1, "x", None, ts(1)), (2, "y", None, ts(1))], SCHEMA)
    b2 = spark.createDataFrame([(1, "z", None, ts(2))], SCHEMA)
    h = history_step(history_step(None, b1, ["k"], "at", ["a", "b"]), b2, ["k"], "at", ["a", "b"])
    before = rows(h)
    for again in (b2, b1, spark.createDataFrame([(1, "w", None, ts(2))], SCHEMA)):
        h = history_step(h, again, ["k"], "at", ["a", "b"]).checkpoint()
        assert rows(h) == before
    # key 2 never reappeared and stays open
    assert (2, "y", ts(1), ts(1), None) in before


def test_one_version_per_key_and_time_smallest_attributes_nulls_last(spark):
    batch = spark.createDataFrame(
        [(1, None, "q", ts(1)), (1, "b", "q", ts(1)), (1, "a", None, ts(1)), (1, "a", "c", ts(1)),
         (1, "a", "c", ts(1))], SCHEMA)
    h = history_backfill(batch, ["k"], "at", ["a", "b"])
    assert [(r.a, r.b) for r in h.collect()] == [("a", "c")]


def test_stepwise_equals_backfill(spark):
    data = [(k, f"v{(k * d) % 3}", None if d % 2 else "s", ts(d)) for k in range(1, 6) for d in range(1, 6)
            if (k + d) % 4]
    df = spark.createDataFrame(data, SCHEMA)
    full = history_backfill(df, ["k"], "at", ["a", "b"])
    h = None
    for d in range(1, 6):
        h = history_step(h, df.filter(F.col("at") == F.lit(ts(d))), ["k"], "at", ["a", "b"]).checkpoint()
    cols = ("k", "a", "b", "scd_id", "updated_at", "valid_from", "valid_to")
    assert rows(h, cols) == rows(full, cols)


def test_scd_id_unique_per_key_and_time(spark):
    df = spark.createDataFrame([(k, "a", "b", ts(d)) for k in range(3) for d in range(1, 4)], SCHEMA)
    h = history_backfill(df, ["k"], "at", ["a", "b"])
    assert h.select("scd_id").distinct().count() == h.count() == 9


def test_backdating_only_first_day_first_version(spark):
    df = spark.createDataFrame(
        [(1, "a", None, ts(1, 9)), (1, "b", None, ts(1, 15)), (2, "c", None, ts(2)), (1, "d", None, ts(3))],
        SCHEMA)
    h = backdate_first_versions(history_backfill(df, ["k"], "at", ["a", "b"]), ["k"])
    got = {(r.k, r.a): r.valid_from for r in h.collect()}
    far = dt.datetime(1111, 1, 1)
    assert got == {(1, "a"): far, (1, "b"): ts(1, 15), (2, "c"): ts(2), (1, "d"): ts(3)}


def test_a_fold_broadcasts_neither_history_nor_batch(spark):
    first, second = (spark.createDataFrame([(1, "x", "y", ts(d))], "k bigint, a string, b string, at timestamp_ntz") for d in (1, 2))
    step = history_step(history_step(None, first, ["k"], "at", ["a", "b"]), second, ["k"], "at", ["a", "b"])
    plan = step._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 1 and "Broadcast" not in plan
    assert sorted((r.valid_from, r.valid_to) for r in step.collect()) == [(ts(1), ts(2)), (ts(2), None)]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_backdating_gathers_only_the_versions_of_the_first_day(spark):
    df = spark.createDataFrame([(k, f"v{k}", "b", ts(d)) for k in range(20) for d in range(1, 6)], SCHEMA)
    dim = backdate_first_versions(history_backfill(df, ["k"], "at", ["a", "b"]).checkpoint(), ["k"])
    gathered = plan_of(dim).partition("Exchange hashpartitioning(k")[2]
    assert "BroadcastNestedLoopJoin BuildRight, Cross, coalesce((cast(valid_from" in gathered.partition("Scan")[0]
    assert sum(r.valid_from == dt.datetime(1111, 1, 1) for r in dim.collect()) == 20


def test_version_ids_are_derived_after_the_shuffles(spark):
    df = spark.createDataFrame([(1, "x", "y", ts(1))], SCHEMA)
    history = history_backfill(df, ["k"], "at", ["a", "b"])
    before, _, shuffled = plan_of(history).partition("Exchange")
    assert "md5" in before and "md5" not in shuffled
