"""Reports on the listing deliveries themselves: late rows, and how long listings stay active."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import run_dir
from rivulet.sinks.tables import write_table
from rivulet.sources.tables import read_table

#: The last incremental run that still reads a scrape date starts this long after its midnight.
LOOK_BACK_CLOSES = "INTERVAL '3 20:30' DAY TO MINUTE"

LATE_ARRIVALS_SQL = """
WITH marked AS (
    SELECT *, ingestion_timestamp > scraped_date + INTERVAL 3 DAY + INTERVAL 1230 MINUTE AS late FROM listings)
SELECT scraped_date, count(*) AS total_rows, count(*) FILTER (late) AS late_rows,
    count(DISTINCT listing_id) FILTER (late) AS late_listings,
    min(ingestion_timestamp) FILTER (late) AS first_arrival, max(ingestion_timestamp) FILTER (late) AS last_arrival
FROM marked GROUP BY scraped_date HAVING count(*) FILTER (late) > 0
"""

COHORT_RETENTION_SQL = """
WITH seen AS (SELECT listing_id, date_trunc('month', scraped_date)::DATE AS month_year, has_availability = 't' AS active FROM listings),
first AS (SELECT listing_id, min(month_year) AS cohort_month FROM seen GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_listings FROM first GROUP BY 1),
months AS (SELECT cohort_month, cohort_listings, unnest(generate_series(cohort_month, (SELECT max(month_year) FROM seen), INTERVAL 1 MONTH))::DATE AS month_year FROM sizes),
counts AS (SELECT cohort_month, month_year, count(DISTINCT listing_id) AS present, count(DISTINCT listing_id) FILTER (active) AS active
    FROM seen JOIN first USING (listing_id) GROUP BY 1, 2)
SELECT cohort_month, month_year, date_diff('month', cohort_month, month_year)::INT AS months_since, cohort_listings,
    coalesce(present, 0) AS present_listings, coalesce(active, 0) AS active_listings,
    coalesce(active, 0) * 100 / cohort_listings::DOUBLE AS retention_percent
FROM months LEFT JOIN counts USING (cohort_month, month_year)
"""


def arrived_late() -> Column:
    """True for rows that arrived after the last incremental run that reads their scrape date."""
    return F.col("ingestion_timestamp") > F.col("scraped_date").cast("timestamp_ntz") + F.expr(LOOK_BACK_CLOSES)


def listings_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the late rows as a batch for replay, and count them per scrape date."""
    listings = read_table(spark, data_dir, "listings")
    batch = f"{run_dir(spark, 'late-listings')}/listings"
    write_table(listings.where(arrived_late()), batch)
    late = spark.read.parquet(batch).groupBy("scraped_date").agg(
        F.count("*").alias("late_rows"), F.countDistinct("listing_id").alias("late_listings"),
        F.min("ingestion_timestamp").alias("first_arrival"), F.max("ingestion_timestamp").alias("last_arrival"))
    totals = listings.groupBy("scraped_date").agg(F.count("*").alias("total_rows"))
    return late.join(totals, "scraped_date").select(
        "scraped_date", "total_rows", "late_rows", "late_listings", "first_arrival", "last_arrival")


def listing_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the listings first seen in a month that are active in each later month."""
    month = F.trunc("scraped_date", "month")
    seen = (read_table(spark, data_dir, "listings").groupBy("listing_id", month.alias("month_year"))
            .agg(F.max(F.coalesce(F.col("has_availability") == "t", F.lit(False)).cast("int")).alias("active")))
    first = seen.groupBy("listing_id").agg(F.min("month_year").alias("cohort_month"))
    counts = (seen.join(first, "listing_id").groupBy("cohort_month", "month_year")
              .agg(F.count("*").alias("present_listings"), F.sum("active").alias("active_listings")))
    # A cohort is complete in its first month, so the counts hold its size, and the last month of all.
    sizes = counts.where("cohort_month = month_year").select("cohort_month", F.col("present_listings").alias("cohort_listings"))
    last = F.broadcast(counts.agg(F.max("month_year").alias("last_month")))
    months = sizes.join(last).withColumn("month_year", F.explode(F.expr("sequence(cohort_month, last_month, INTERVAL 1 MONTH)")))
    active = F.coalesce("active_listings", F.lit(0))
    return months.join(counts, ["cohort_month", "month_year"], "left").select(
        "cohort_month", "month_year", F.months_between("month_year", "cohort_month").cast("int").alias("months_since"),
        "cohort_listings", F.coalesce("present_listings", F.lit(0)).alias("present_listings"),
        active.alias("active_listings"), (active * 100 / F.col("cohort_listings")).alias("retention_percent"))
