"""Warehouse refreshes after the first build, and reports published from the marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.history import merge_equal_versions
from rivulet.plans.listings import jobs, marts, model
from rivulet.plans.listings.monitoring import arrived_late
from rivulet.plans.listings.warehouse import RAW_TABLES, ListingsWarehouse, look_back_days
from rivulet.session import run_dir
from rivulet.sources import read_table

#: The full build, and the daily run that follows it with the scrape delivered on its day.
FIRST_RUN, NEXT_RUN, NEXT_SCRAPE = "2022-02-08 20:30:00", "2022-02-09 20:30:00", "2022-02-07"
#: Suburb rows ingested before this time are there for the first run; the others come with the next.
SUBURBS_REVISED = "2021-07-01 00:00:00"
#: The fact's first contents arrived before this time; an evening and a morning run then refresh it.
EVENING_CUT, EVENING_RUNS = "2021-09-01 00:00:00", ("2021-09-10 20:30:00", "2021-09-11 08:30:00")


def listings_warehouse_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing-area mart after a full run and a daily run a day later, which leaves late rows out."""
    raw = {name: read_table(spark, data_dir, name) for name in RAW_TABLES}
    revised = F.col("ingestion_timestamp") >= F.lit(SUBURBS_REVISED).cast("timestamp_ntz")
    suburbs = raw["nsw_lga_suburb"]
    warehouse = ListingsWarehouse(spark, run_dir(spark, "listings_warehouse_next_day"))
    warehouse.run({**raw, "nsw_lga_suburb": suburbs.where(~revised)}, FIRST_RUN)
    delivered = {"listings": raw["listings"], "nsw_lga_suburb": suburbs.where(revised)}
    return warehouse.run_daily(delivered, NEXT_RUN, scrape_date=NEXT_SCRAPE, previous_run=FIRST_RUN)


def fact_listings_evening_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact after an evening run, which looks back 40 days for late rows, and a morning run, which looks back 3."""
    warehouse = jobs.fact_of_rows_before(spark, data_dir, "fact_listings_evening_lookback", EVENING_CUT)
    for run_time in EVENING_RUNS:
        warehouse.refresh_fact_insert_overwrite(run_time, look_back_days(run_time))
    return warehouse.fact()


def fact_listings_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact without late rows, then repaired: all facts of every listing that has late rows are replaced."""
    warehouse = jobs.warehouse_with_dimensions(spark, data_dir, "fact_listings_late_repair")
    listings = warehouse.listings()
    warehouse.write_fact(listings.where(~arrived_late()))
    return warehouse.repair_late_facts(listings.where(arrived_late()))


def marts_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing-area mart after the fact's look-back refresh, brought up to date from the changed dates alone."""
    warehouse = jobs.fact_of_rows_before(spark, data_dir, "marts_after_refresh", jobs.INCREMENTAL_CUT)
    warehouse.refresh_marts()
    warehouse.refresh_fact_insert_overwrite(jobs.INCREMENTAL_RUN, 3, batch_listings=warehouse.listings())
    warehouse.refresh_marts()
    return warehouse.read("datamart", "dm_listing_neighbourhood")


def host_history_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host history with consecutive versions of equal attributes merged into one."""
    return merge_equal_versions(model.host_history(read_table(spark, data_dir, "listings")), ["host_id"], model.HOST_ATTRS)


#: Each published report: the mart and the columns that its lines are sorted by, before the month.
REPORTS = {
    "dm_listing_neighbourhood": (marts.mart_listing_neighbourhood, marts.LISTING_AREA_KEYS),
    "dm_property_type": (marts.mart_property_type, marts.PROPERTY_KEYS),
    "dm_host_neighbourhood": (marts.mart_host_neighbourhood, marts.HOST_AREA_KEYS),
}


def stored_lines(spark: SparkSession, path: str) -> DataFrame:
    """A table's rows with ``line_number``, their place in the stored files, from 1.

    Spark numbers the files of a sorted write in order.  Lines are counted
    per file, and each file starts where those before it end.
    """
    part = F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).cast("int")
    rows = spark.read.parquet(path).select("*", part.alias("_part"), F.col("_metadata.row_index").alias("_row"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("_part").agg(F.count("*").alias("_lines"))
              .select("_part", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_start")))
    return (rows.join(starts, "_part").withColumn("line_number", F.col("_start") + F.col("_row") + 1)
            .drop("_part", "_row", "_start"))


def datamart_sorted_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three marts written as sorted reports; returns each report's lines with their numbers and keys."""
    warehouse = jobs.warehouse_with_fact(spark, data_dir, "datamart_sorted_reports")
    columns: Sequence[str] = ("listing_neighbourhood_lga", "host_neighbourhood_lga", "property_type", "room_type", "accommodates")
    out = None
    for report, (mart, keys) in REPORTS.items():
        warehouse.write(marts.publish_order(mart(warehouse.fact()), keys), "datamart", report)
        lines = stored_lines(spark, warehouse.path("datamart", report))
        typed = [F.col(c) if c in keys else F.lit(None).cast("double" if c == "accommodates" else "string").alias(c) for c in columns]
        lines = lines.select(F.lit(report).alias("report"), "line_number", *typed, "month_year")
        out = lines if out is None else out.unionByName(lines)
    return out
