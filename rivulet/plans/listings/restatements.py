"""How published monthly figures changed as late listing rows arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.aggregates import combine_on_keys, ratio_percent, safe_divide
from rivulet.plans.listings.marts import activity
from rivulet.plans.listings.model import stage_listings
from rivulet.sources.tables import read_table

GROUP = ("area", "month_year")
#: A day's report takes in what arrived up to this long after its midnight.
REPORT_TIME = "INTERVAL '20:30' HOUR TO MINUTE"


def restated_reports(listings: DataFrame) -> DataFrame:
    """One row per area, month and daily report that took in new rows, with the figures it then showed.

    Figures are running totals over the reports of a group.  A listing or host counts from the first report
    that shows it, so distinct counts need no earlier rows; medians are taken over counts per price.
    """
    rows = activity(stage_listings(listings, ("listing_neighbourhood", "ingestion_timestamp"))
                    .withColumn("host_is_superhost", F.lit(None).cast("string")), ["listing_neighbourhood", "ingestion_timestamp"])
    due = F.to_date(F.col("ingestion_timestamp") - F.expr(REPORT_TIME) - F.expr("INTERVAL '0.000001' SECOND"))
    rows = rows.withColumns({"area": F.upper("listing_neighbourhood"), "published_on": F.date_add(due, 1)})
    g = [*GROUP, "published_on"]

    sums = rows.groupBy(*g).agg(F.count("*").alias("new_rows"), F.sum("stays").alias("stays"),
                                F.sum(F.col("stays") * F.col("price")).alias("revenue"))
    shown = rows.groupBy(*GROUP, "listing_id").agg(F.min("published_on").alias("seen"),
                                                   F.min(F.when(F.col("active"), F.col("published_on"))).alias("active"))
    hosts = rows.where("host_id IS NOT NULL").groupBy(*GROUP, "host_id").agg(F.min("published_on").alias("seen"))
    parts = [sums, _first_shown(shown, "seen", "listings"), _first_shown(shown, "active", "active_listings"),
             _first_shown(hosts, "seen", "hosts")]
    so_far = Window.partitionBy(*GROUP).orderBy("published_on")
    reports = combine_on_keys(parts, g)
    reports = reports.select(*g, "new_rows", *[F.sum(c).over(so_far).alias(c) for c in reports.columns if c not in (*g, "new_rows")])

    # Every report of a group covers the prices of the reports before it.
    prices = (rows.where("active_price IS NOT NULL").groupBy(*g, "active_price").agg(F.count("*").alias("n"))
              .select(F.col("area").alias("_area"), F.col("month_year").alias("_month"), F.col("published_on").alias("_from"),
                      "active_price", "n"))
    covered = sums.select(*g).join(prices, F.col("area").eqNullSafe(F.col("_area")) & (F.col("month_year") == F.col("_month"))
                                   & (F.col("_from") <= F.col("published_on")))
    medians = (covered.groupBy(*g, "active_price").agg(F.sum("n").alias("n"))
               .groupBy(*g).agg(F.percentile("active_price", 0.5, F.col("n")).alias("median_active_listing_price")))
    return combine_on_keys([reports, medians], g).select(
        *g, "new_rows", ratio_percent(F.coalesce("active_listings", F.lit(0)), "listings").alias("active_listing_rate"),
        F.col("median_active_listing_price").cast("double"), F.coalesce("hosts", F.lit(0)).alias("distinct_host_count"),
        F.col("stays").cast("double").alias("total_number_of_stays"),
        safe_divide("revenue", "active_listings").alias("avg_estimated_revenue_per_active_listing"))


def _first_shown(first: DataFrame, report: str, name: str) -> DataFrame:
    """Number of ids per group whose column ``report`` names that report."""
    return (first.where(F.col(report).isNotNull()).groupBy(*GROUP, F.col(report).alias("published_on"))
            .agg(F.count("*").alias(name)))


def area_report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly figures per listing area as each daily report at 20:30 gave them, where new rows had arrived."""
    return restated_reports(read_table(spark, data_dir, "listings"))
