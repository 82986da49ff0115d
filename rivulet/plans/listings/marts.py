"""Monthly KPI marts over the listings fact.

Activity: a row is active when ``has_availability = 't'`` exactly; its stays
are ``30 - availability_30``; the month is the first day of the scrape
month; repeated rows count.

Five distinct counts per group would make Spark expand every fact row
five-fold before the shuffle.  Instead the distinct entities are first
reduced to one row per (group, month, listing) and per (group, month, host)
with their activity flags, then counted; the price statistics, including
the exact median, come from one row per (group, month, price).
The three small results are merged on the group keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions import month_start
from rivulet.operators.aggregates import (
    combine_on_keys,
    percent_change_from_previous,
    ratio_percent,
    safe_divide,
)
from rivulet.operators.medians import exact_medians

MART_METRICS = (
    "active_listing_rate", "min_active_listing_price", "max_active_listing_price",
    "median_active_listing_price", "avg_active_listing_price", "distinct_host_count",
    "super_host_rate", "active_listing_avg_review_scores_rating",
    "active_listings_percentage_change", "inactive_listings_percentage_change",
    "total_number_of_stays", "avg_estimated_revenue_per_active_listing",
)

LISTING_AREA_KEYS = ("listing_neighbourhood_lga",)
PROPERTY_KEYS = ("property_type", "room_type", "accommodates")
HOST_AREA_KEYS = ("host_neighbourhood_lga",)


def activity(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fact rows reduced to what the marts need, with activity measures."""
    active = F.coalesce(F.col("has_availability") == F.lit("t"), F.lit(False))
    return fact.select(
        *keys,
        month_start("scraped_date").alias("month_year"),
        "listing_id", "host_id",
        active.alias("active"),
        F.when(active, F.col("price")).alias("active_price"),
        F.when(active, 30 - F.col("availability_30")).alias("stays"),
        F.when(active, F.col("review_scores_rating")).alias("active_rating"),
        (F.col("host_is_superhost") == F.lit("t")).alias("superhost"),
        "price",
    )


def kpi_mart(fact: DataFrame, keys: Sequence[str], global_median: bool = False) -> DataFrame:
    """The twelve monthly KPIs per group of ``keys`` and month."""
    g = [*keys, "month_year"]
    a = activity(fact, keys)
    listings = (listing_flags(a, g).groupBy(*g)
                .agg(F.count("listing_id").alias("n_listings"),
                     F.sum(F.when(F.col("listing_id").isNotNull(), F.col("_a"))).alias("n_active"),
                     F.sum(F.when(F.col("listing_id").isNotNull(), F.col("_i"))).alias("n_inactive")))
    hosts = (host_flags(a, g).groupBy(*g)
             .agg(F.count("host_id").alias("distinct_host_count"),
                  F.sum(F.when(F.col("host_id").isNotNull(), F.col("_s"))).alias("n_super")))
    m = combine_on_keys([listings, hosts, price_figures(price_counts(a, g), g)], g)
    overall = None
    if global_median:
        # One row even if no listing has a price.
        overall = exact_medians(a, [], "active_price").agg(F.max("median").alias("_overall_median"))
    return kpis(m, keys, overall)


def listing_flags(a: DataFrame, g: Sequence[str]) -> DataFrame:
    """One row per group and listing: ``_a`` if it has an active row, ``_i`` if it has an inactive one."""
    return a.groupBy(*g, "listing_id").agg(F.max(F.col("active").cast("int")).alias("_a"),
                                           F.max((~F.col("active")).cast("int")).alias("_i"))


def host_flags(a: DataFrame, g: Sequence[str]) -> DataFrame:
    """One row per group and host: ``_s`` if a row shows it as superhost."""
    return a.groupBy(*g, "host_id").agg(F.max(F.col("superhost").cast("int")).alias("_s"))


#: Sums of :func:`price_counts`, which may be added up over any set of rows.
PRICE_SUMS = ("_rows", "_rated", "_ratings", "_stays", "_revenue")


def price_counts(a: DataFrame, g: Sequence[str]) -> DataFrame:
    """Rows per group and price with their sums, so that medians are taken over few rows."""
    return a.groupBy(*g, "active_price").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("active_rating").alias("_rated"),
        F.sum("active_rating").alias("_ratings"), F.sum("stays").alias("_stays"),
        F.sum(F.col("stays") * F.col("price")).alias("_revenue"))


def price_figures(by_price: DataFrame, g: Sequence[str]) -> DataFrame:
    """Price, rating and revenue figures per group from the rows of :func:`price_counts`."""
    priced = F.when(F.col("active_price").isNotNull(), F.col("_rows"))
    return by_price.groupBy(*g).agg(
        F.min("active_price").alias("min_active_listing_price"),
        F.max("active_price").alias("max_active_listing_price"),
        F.percentile("active_price", 0.5, F.col("_rows")).alias("median_active_listing_price"),
        safe_divide(F.sum(F.col("active_price") * F.col("_rows")), F.sum(priced)).alias("avg_active_listing_price"),
        safe_divide(F.sum("_ratings"), F.sum("_rated")).alias("active_listing_avg_review_scores_rating"),
        F.sum("_stays").alias("total_number_of_stays"),
        F.sum("_revenue").alias("_revenue"))


def kpis(m: DataFrame, keys: Sequence[str], overall_median: DataFrame | None = None) -> DataFrame:
    """The KPI mart from one row of counts and price figures per group and month."""
    n_active = F.coalesce("n_active", F.lit(0))
    n_inactive = F.coalesce("n_inactive", F.lit(0))
    out = (m.withColumn("n_active", n_active).withColumn("n_inactive", n_inactive)
           .withColumn("active_listings_percentage_change",
                       percent_change_from_previous("n_active", keys, "month_year"))
           .withColumn("inactive_listings_percentage_change",
                       percent_change_from_previous("n_inactive", keys, "month_year")))
    if overall_median is not None:
        out = (out.crossJoin(F.broadcast(overall_median))
               .withColumn("median_active_listing_price", F.col("_overall_median")))
    return out.select(
        *keys, "month_year",
        ratio_percent("n_active", "n_listings").alias("active_listing_rate"),
        F.col("min_active_listing_price").cast("double"),
        F.col("max_active_listing_price").cast("double"),
        F.col("median_active_listing_price").cast("double"),
        F.col("avg_active_listing_price").cast("double"),
        F.coalesce("distinct_host_count", F.lit(0)).cast("bigint").alias("distinct_host_count"),
        ratio_percent(F.coalesce("n_super", F.lit(0)), "distinct_host_count").alias("super_host_rate"),
        F.col("active_listing_avg_review_scores_rating").cast("double"),
        "active_listings_percentage_change",
        "inactive_listings_percentage_change",
        F.col("total_number_of_stays").cast("double"),
        safe_divide("_revenue", "n_active").alias("avg_estimated_revenue_per_active_listing"),
    )


def mart_listing_neighbourhood(fact: DataFrame) -> DataFrame:
    return kpi_mart(fact, LISTING_AREA_KEYS)


def mart_property_type(fact: DataFrame, global_median: bool = False) -> DataFrame:
    return kpi_mart(fact, PROPERTY_KEYS, global_median=global_median)


def mart_host_neighbourhood(fact: DataFrame) -> DataFrame:
    """Distinct hosts (active or not), estimated revenue and revenue per host per host area."""
    a = activity(fact, HOST_AREA_KEYS)
    g = [*HOST_AREA_KEYS, "month_year"]
    per_host = a.groupBy(*g, "host_id").agg(F.sum(F.col("stays") * F.col("price")).alias("_rev"))
    return host_revenue(per_host.groupBy(*g).agg(F.count("host_id").alias("distinct_host_count"),
                                                 F.sum("_rev").alias("estimated_revenue")))


def host_revenue(m: DataFrame) -> DataFrame:
    """The host-area mart from one row of host count and revenue per area and month."""
    return m.select(*HOST_AREA_KEYS, "month_year", F.col("distinct_host_count").cast("bigint"),
                    F.col("estimated_revenue").cast("double"),
                    safe_divide("estimated_revenue", "distinct_host_count").alias("avg_estimated_revenue_per_host"))


def approx_listing_mart(fact: DataFrame, lg_config_k: int = 14, accuracy: int = 10000) -> DataFrame:
    """Sketch-based monthly figures per listing area for dashboards over huge facts.

    HyperLogLog distinct counts (mergeable, a few kilobytes per group, exact
    coupon mode for small groups, about 1.6% standard error beyond) and a
    Greenwald-Khanna median with rank error 1/accuracy; no exact distinct or
    sort state is kept.
    """
    a = activity(fact, LISTING_AREA_KEYS)
    g = [*LISTING_AREA_KEYS, "month_year"]

    def hll(c):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)).cast("bigint")

    return a.groupBy(*g).agg(
        hll("listing_id").alias("approx_distinct_listings"),
        hll(F.when(F.col("active"), F.col("listing_id"))).alias("approx_distinct_active_listings"),
        hll("host_id").alias("approx_distinct_hosts"),
        F.percentile_approx("active_price", 0.5, accuracy).cast("double").alias("approx_median_active_price"),
    )


def publish_order(mart: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Marts are published sorted by their keys and month, ascending with NULLs last."""
    return mart.orderBy(*[F.col(k).asc_nulls_last() for k in (*keys, "month_year")])
