"""Replacing stored tables: a write that fails partway changes nothing, a rerun completes it."""

import pytest
from pyspark.sql import functions as F

from rivulet.plans.trips.cleaning import clean_and_write
from rivulet.sinks.history_store import HistoryStore
from rivulet.sinks.tables import replace_table, write_table


def failing(df, column):
    """The rows of ``df``, with an error as soon as a task computes them."""
    return df.withColumn(column, F.when(F.col(column).isNotNull(), F.raise_error(F.lit("stopped"))).otherwise(F.col(column)).cast(df.schema[column].dataType))


@pytest.mark.parametrize("write", [lambda spark, df, path: write_table(df, path), replace_table])
def test_failed_overwrite_keeps_the_old_table(spark, scratch, write):
    path = f"{scratch}/table"
    write(spark, spark.range(5), path)
    with pytest.raises(Exception, match="stopped"):
        write(spark, failing(spark.range(9), "id"), path)
    assert spark.read.parquet(path).count() == 5
    write(spark, spark.range(9), path)
    assert spark.read.parquet(path).count() == 9


def test_table_may_be_replaced_by_what_it_held(spark, scratch):
    path = f"{scratch}/table"
    write_table(spark.range(5), path)
    assert replace_table(spark, spark.read.parquet(path).where("id > 1"), path).count() == 3


def test_failed_fold_keeps_the_history(spark, scratch):
    store = HistoryStore(spark, f"{scratch}/history", ["k"], ["v"])
    day = "k int, v int, at timestamp"
    first = spark.sql("SELECT 1 AS k, 1 AS v, timestamp'2022-01-01' AS at")
    second = spark.sql("SELECT 1 AS k, 2 AS v, timestamp'2022-01-02' AS at")
    assert first.schema.names == [c.split()[0] for c in day.split(", ")]
    store.fold(first, "at")
    with pytest.raises(Exception, match="stopped"):
        store.fold(failing(second, "v"), "at")
    assert [r.v for r in store.read().collect()] == [1]
    store.fold(second, "at")
    assert sorted((r.v, r.valid_to is None) for r in store.read().collect()) == [(1, False), (2, True)]


def test_year_without_trips_ends_empty_on_a_rerun(spark, scratch):
    def trips(*years):
        return spark.createDataFrame([(f"{y}-05-01 10:00:00", f"{y}-05-01 10:30:00", 5.0, 1.0) for y in years],
                                     "p string, d string, trip_distance double, passenger_count double").select(
            F.col("p").cast("timestamp_ntz").alias("lpep_pickup_datetime"),
            F.col("d").cast("timestamp_ntz").alias("lpep_dropoff_datetime"), "trip_distance", "passenger_count")

    clean_and_write(trips(2020), "green", scratch, (2020,))
    clean_and_write(trips(2021, 2022), "green", scratch, (2021, 2022))
    run = clean_and_write(trips(2021), "green", scratch, (2021, 2022))
    assert sorted(r.year for r in spark.read.parquet(run.output_path).collect()) == [2020, 2021]
