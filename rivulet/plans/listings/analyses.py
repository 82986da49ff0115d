"""Ad-hoc analyses over the listings fact and the current dimension rows.

All of them aggregate the fact first and join only aggregated rows, so the
joins and rank windows run on a few hundred rows whatever the fact size;
the global rank window (no partition) is applied to per-area aggregates only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.aggregates import ratio_percent, safe_divide
from rivulet.operators.medians import exact_medians
from rivulet.functions import month_start, nan_to_null
from rivulet.plans.listings.marts import activity
from rivulet.plans.listings.model import AGE_BANDS, current

AREA = "listing_neighbourhood_lga"
LISTING_TYPE = ("property_type", "room_type", "accommodates")


def revenue_per_active_listing(fact: DataFrame) -> DataFrame:
    """Per listing area: sum(stays x price) over active rows / distinct active listings."""
    a = activity(fact, [AREA])
    per_listing = (a.groupBy(AREA, "listing_id")
                   .agg(F.sum(F.col("stays") * F.col("price")).alias("_rev"),
                        F.max(F.col("active").cast("int")).alias("_act")))
    per_area = per_listing.groupBy(AREA).agg(
        F.sum("_rev").alias("_rev"),
        F.sum(F.when(F.col("listing_id").isNotNull(), F.col("_act"))).alias("_n_active"))
    return per_area.select(AREA, safe_divide(F.nullif("_rev", F.lit(0)), "_n_active")
                           .alias("estimated_revenue_per_active_listings"))


def best_worst_area(fact: DataFrame, dim_lga: DataFrame, dim_census_age: DataFrame,
                    dim_census_medians: DataFrame, ranks: Sequence[int] = (1, 29)) -> DataFrame:
    """Areas ranked by revenue per active listing (NULL first), with demographics, at chosen ranks."""
    rev = revenue_per_active_listing(fact)
    ranked = rev.withColumn("ranking", F.rank().over(
        Window.orderBy(F.col("estimated_revenue_per_active_listings").desc_nulls_first())))
    lga = current(dim_lga).select(F.col("lga_name").alias("_lga_name"), "lga_code")
    young = sum((F.col(c) for c in AGE_BANDS[:5]), F.lit(0))
    everyone = sum((F.col(c) for c in AGE_BANDS), F.lit(0))
    age = current(dim_census_age).select(
        F.col("lga_code").alias("_age_code"),
        ratio_percent(young, everyone).alias("age_under_34_percent"))
    med = current(dim_census_medians).select(F.col("lga_code").alias("_med_code"), "median_age_persons")
    out = (ranked.filter(F.col("ranking").isin(list(ranks)))
           .join(lga, F.col(AREA) == F.col("_lga_name"), "left")
           .join(age, F.col("lga_code") == F.col("_age_code"), "left")
           .join(med, F.col("lga_code") == F.col("_med_code"), "left"))
    return out.select(AREA, F.col("estimated_revenue_per_active_listings").cast("double"),
                      F.col("age_under_34_percent").cast("double"),
                      F.col("median_age_persons").cast("double"),
                      F.col("ranking").cast("int"))


def best_listing_type(fact: DataFrame, top: int = 5) -> DataFrame:
    """In each of the top areas by revenue per active listing, the listing type with most stays."""
    rev = revenue_per_active_listing(fact)
    top_areas = (rev.orderBy(F.col("estimated_revenue_per_active_listings").desc_nulls_first(),
                             F.col(AREA).asc_nulls_first())
                 .limit(top).filter(F.col(AREA).isNotNull()).select(AREA))
    a = activity(fact, [AREA, *LISTING_TYPE])
    stays = (a.join(F.broadcast(top_areas), AREA, "left_semi")
             .groupBy(AREA, *LISTING_TYPE).agg(F.sum("stays").alias("number_of_stays")))
    ranked = stays.withColumn("number_of_stays_ranking", F.rank().over(
        Window.partitionBy(AREA).orderBy(F.col("number_of_stays").desc_nulls_first())))
    return (ranked.filter(F.col("number_of_stays_ranking") == 1)
            .select(AREA, *LISTING_TYPE, F.col("number_of_stays").cast("double"),
                    F.col("number_of_stays_ranking").cast("int")))


def host_locality(fact: DataFrame, dim_host: DataFrame, dim_suburb: DataFrame) -> DataFrame:
    """Share of one- and multi-listing hosts with a listing in the area where they live now.

    The fact is first reduced to distinct (host, area) pairs and to a
    listing count per host, so the busiest host is a handful of rows before
    it meets the per-host home area.
    """
    home = (current(dim_host).select("host_id", "host_neighbourhood")
            .join(current(dim_suburb).select(F.col("suburb_name").alias("_suburb"), "lga_name"),
                  F.col("host_neighbourhood") == F.col("_suburb"), "left")
            .select("host_id", F.col("lga_name").alias("_home")))
    listings_per_host = fact.groupBy("host_id").agg(F.count_distinct("listing_id").alias("_n"))
    areas = fact.select("host_id", AREA).distinct()
    matched = (areas.join(home, "host_id", "left")
               .groupBy("host_id")
               .agg(F.max(F.when(F.col(AREA) == F.coalesce("_home", F.lit("OUTSIDE_NSW")), 1)
                          .otherwise(0)).alias("_match")))
    per_host = listings_per_host.join(matched, "host_id", "inner")
    classed = per_host.select(
        F.when(F.col("_n") > 1, "multiple").otherwise("one").alias("number_of_listings_of_host"),
        F.when(F.col("_match") == 1, "yes").otherwise("no").alias("has_listing_in_neighbourhood"))
    counts = classed.groupBy("number_of_listings_of_host", "has_listing_in_neighbourhood").count()
    share = F.col("count") * 100.0 / F.sum("count").over(Window.partitionBy("number_of_listings_of_host"))
    return counts.select("number_of_listings_of_host", "has_listing_in_neighbourhood",
                         share.cast("double").alias("percentage_of_host"))


def mortgage_cover(fact: DataFrame, dim_lga: DataFrame, dim_census_medians: DataFrame) -> DataFrame:
    """Share of single-listing (host, area) units whose revenue covers 12 median repayments."""
    single = (fact.groupBy("host_id").agg(F.count_distinct("listing_id").alias("_n"))
              .filter(F.col("_n") == 1).select("host_id"))
    a = activity(fact, [AREA]).join(single, "host_id", "left_semi")
    lga = current(dim_lga).select(F.col("lga_name").alias("_lga_name"), "lga_code")
    units = (a.join(lga, F.col(AREA) == F.col("_lga_name"), "left")
             .groupBy("host_id", "lga_code")
             .agg(F.sum(F.col("stays") * F.col("price")).alias("_rev")))
    med = current(dim_census_medians).select(F.col("lga_code").alias("_code"),
                                             "median_mortgage_repay_monthly")
    covered = (units.join(med, F.col("lga_code") == F.col("_code"), "left")
               .select((F.col("_rev") >= F.col("median_mortgage_repay_monthly") * 12).alias("_covered")))
    counts = covered.groupBy("_covered").count()
    return counts.select(
        F.when(F.col("_covered"), "yes").otherwise("no").alias("has_median_mortgage_repay_annualised_covered"),
        (F.col("count") * 100.0 / F.sum("count").over(Window.partitionBy())).cast("double").alias("percent"))


def host_portfolio(listings: DataFrame) -> DataFrame:
    """Per host: distinct listings and class, distinct areas, first/last scrape date, rows."""
    per_listing = (listings.groupBy("host_id", "listing_id")
                   .agg(F.count("*").alias("_rows"), F.min("scraped_date").alias("_first"),
                        F.max("scraped_date").alias("_last")))
    per_host = per_listing.groupBy("host_id").agg(
        F.count("listing_id").alias("listing_count"),
        F.min("_first").alias("first_scraped_date"), F.max("_last").alias("last_scraped_date"),
        F.sum("_rows").alias("row_count"))
    areas = (listings.select("host_id", F.upper("listing_neighbourhood").alias("_area"))
             .where(F.col("_area").isNotNull()).distinct()
             .groupBy(F.col("host_id").alias("_host")).agg(F.count("*").alias("area_count")))
    out = per_host.join(areas, F.col("host_id").eqNullSafe(F.col("_host")), "left")
    return out.select("host_id", F.col("listing_count").cast("bigint"),
                      F.when(F.col("listing_count") > 1, "multiple").otherwise("one")
                      .alias("number_of_listings_of_host"),
                      F.coalesce("area_count", F.lit(0)).cast("bigint").alias("area_count"),
                      "first_scraped_date", "last_scraped_date",
                      F.col("row_count").cast("bigint"))


def price_outliers(listings: DataFrame, factor: float = 10.0) -> DataFrame:
    """Listing rows whose price is missing, not positive, or ``factor`` times the area-month median.

    The median is exact per (area, month) over positive prices; the per-group
    medians, a table of areas x months in which a missing area is a group of
    its own, are joined back to the rows.
    """
    month = month_start("scraped_date")
    price = nan_to_null("price")
    rows = listings.select("listing_id", "scraped_date", "listing_neighbourhood", price.alias("price"),
                           month.alias("_month"))
    medians = (exact_medians(rows.where(F.col("price") > 0), ["listing_neighbourhood", "_month"], "price")
               .toDF("_area", "_m", "area_month_median"))
    same_group = (F.col("listing_neighbourhood").eqNullSafe(F.col("_area"))) & (F.col("_month") == F.col("_m"))
    keyed = rows.join(medians, same_group, "left")
    ratio = F.try_divide(F.col("price"), F.col("area_month_median"))
    reason = (F.when(F.col("price").isNull(), "missing")
              .when(F.col("price") <= 0, "not_positive")
              .when(ratio >= factor, "too_high"))
    return (keyed.select("listing_id", "scraped_date", "listing_neighbourhood", "price", "area_month_median",
                         ratio.alias("ratio_to_median"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
