import datetime as dt
import os

from pyspark.sql import functions as F

from rivulet.operators.history import history_backfill, history_step
from rivulet.sinks.history_store import HistoryStore

SCHEMA = "k bigint, a string, at timestamp_ntz"
COLS = ["k", "a", "scd_id", "updated_at", "valid_from", "valid_to"]


def ts(d):
    return dt.datetime(2021, 1, d)


def rows(df):
    return sorted(repr(tuple(r[c] for c in COLS)) for r in df.collect())


def data(spark):
    return spark.createDataFrame(
        [(k, f"v{(k * d) % 3}", ts(d)) for k in range(6) for d in range(1, 8) if (k + d) % 3], SCHEMA)


def test_store_equals_backfill_with_reruns_and_out_of_order(spark, scratch):
    df = data(spark)
    store = HistoryStore(spark, os.path.join(scratch, "h"), ["k"], ["a"])
    for d in [*range(1, 8), 3, 4, 1]:
        store.fold(df.where(F.col("at") == F.lit(ts(d))), "at")
    assert rows(store.read()) == rows(history_backfill(df, ["k"], "at", ["a"]))


def test_fold_stopped_between_writes_recovers(spark, scratch):
    df = data(spark)
    store = HistoryStore(spark, os.path.join(scratch, "h"), ["k"], ["a"])
    for d in range(1, 5):
        store.fold(df.where(F.col("at") == F.lit(ts(d))), "at")
    batch = df.where(F.col("at") == F.lit(ts(5)))
    stepped = history_step(store.open_versions(), batch, ["k"], "at", ["a"]).checkpoint()
    closed = stepped.where(F.col("valid_to").isNotNull())
    store._merge_closed(closed, [ts(5).date()])  # the run stops here, before rewriting the open part
    store.fold(batch, "at")
    for d in (6, 7):
        store.fold(df.where(F.col("at") == F.lit(ts(d))), "at")
    assert rows(store.read()) == rows(history_backfill(df, ["k"], "at", ["a"]))


def test_digests_are_derived_on_reading_and_not_stored(spark, scratch):
    store = HistoryStore(spark, os.path.join(scratch, "h"), ["k"], ["a"])
    history = history_backfill(data(spark), ["k"], "at", ["a"])
    store.replace(history)
    assert "scd_id" not in spark.read.parquet(store.open_path).columns + spark.read.parquet(store.closed_path).columns
    assert rows(store.read()) == rows(history)
