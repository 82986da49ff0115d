"""Staging, histories, dimensions and the point-in-time fact of the listings warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions import as_midnight, nan_to_null, parse_dmy_date, strip_text, upper_trim
from rivulet.operators.asof import attach_as_of, lookup_as_of, range_join_as_of
from rivulet.operators.history import backdate_first_versions, history_backfill
from rivulet.session import work_root

LISTING_COLUMNS = (
    "listing_id", "scrape_id", "scraped_date", "host_id", "host_name", "host_since",
    "host_is_superhost", "host_neighbourhood", "listing_neighbourhood", "property_type",
    "room_type", "accommodates", "price", "has_availability", "availability_30",
    "number_of_reviews", "review_scores_rating", "review_scores_accuracy",
    "review_scores_cleanliness", "review_scores_checkin", "review_scores_communication",
    "review_scores_value", "ingestion_timestamp",
)

HOST_ATTRS = ("host_name", "host_since", "host_is_superhost", "host_neighbourhood")
PROPERTY_ATTRS = ("listing_neighbourhood", "property_type", "room_type", "accommodates")
CENSUS_G02_ATTRS = (
    "median_age_persons", "median_mortgage_repay_monthly", "median_tot_prsnl_inc_weekly",
    "median_rent_weekly", "median_tot_fam_inc_weekly", "average_num_psns_per_bedroom",
    "median_tot_hhd_inc_weekly", "average_household_size",
)
# Persons counts of the eleven census age bands, youngest first.
AGE_BANDS = (
    "age_0_4_yr_p", "age_5_14_yr_p", "age_15_19_yr_p", "age_20_24_yr_p", "age_25_34_yr_p",
    "age_35_44_yr_p", "age_45_54_yr_p", "age_55_64_yr_p", "age_65_74_yr_p", "age_75_84_yr_p",
    "age_85ov_p",
)

STAGING_COLUMNS = (
    "scraped_date", "listing_id", "host_id", "price", "has_availability", "availability_30",
    "number_of_reviews", "review_scores_rating", "review_scores_accuracy",
    "review_scores_cleanliness", "review_scores_checkin", "review_scores_communication",
    "review_scores_value",
)
FACT_ATTRS = (
    "host_is_superhost", "host_neighbourhood", "room_type", "property_type", "accommodates",
    "listing_neighbourhood_lga", "host_neighbourhood_lga",
)
FACT_COLUMNS = (*STAGING_COLUMNS, *FACT_ATTRS)
HISTORY_TAIL = ("scd_id", "updated_at", "valid_from", "valid_to")

_FLOAT_STAGING = {
    "price", "availability_30", "number_of_reviews", "review_scores_rating",
    "review_scores_accuracy", "review_scores_cleanliness", "review_scores_checkin",
    "review_scores_communication", "review_scores_value",
}


def restrict_to_run(listings: DataFrame, run_time: str | None) -> DataFrame:
    """Only the rows that had arrived by the run time exist for a run."""
    if run_time is None:
        return listings
    return listings.filter(F.col("ingestion_timestamp") <= F.lit(run_time).cast("timestamp_ntz"))


# ---------------------------------------------------------------- staging

def stage_listings(listings: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The thirteen keys and measures of the fact; NaN becomes NULL, repeats stay.

    ``carry`` names extra raw columns kept after the thirteen.
    """
    return listings.select(*[nan_to_null(c).alias(c) if c in _FLOAT_STAGING else F.col(c)
                             for c in STAGING_COLUMNS], *carry)


# ---------------------------------------------------------------- histories

def host_history(listings: DataFrame) -> DataFrame:
    """One host version per host and scrape date (scrape date at midnight)."""
    return history_backfill(listings, ["host_id"], as_midnight("scraped_date"), HOST_ATTRS)


def property_history(listings: DataFrame) -> DataFrame:
    """One property version per listing and scrape date."""
    return history_backfill(listings, ["listing_id"], as_midnight("scraped_date"), PROPERTY_ATTRS)


def lookup_history(df: DataFrame, key: str) -> DataFrame:
    """History of a lookup delivery, versioned by its ingestion timestamp.

    Attributes are every column except the key and the timestamp; the
    timestamp itself is carried unchanged.
    """
    attrs = [c for c in df.columns if c not in (key, "ingestion_timestamp")]
    return history_backfill(df, [key], F.col("ingestion_timestamp"), attrs, carry=["ingestion_timestamp"])


def lga_code_history(nsw_lga_code: DataFrame) -> DataFrame:
    return lookup_history(nsw_lga_code.select("lga_code", "lga_name", "ingestion_timestamp"), "lga_code")


def lga_suburb_history(nsw_lga_suburb: DataFrame) -> DataFrame:
    return lookup_history(nsw_lga_suburb.select("suburb_name", "lga_name", "ingestion_timestamp"),
                          "suburb_name")


def census_g01_history(census_lga_g01: DataFrame) -> DataFrame:
    return lookup_history(census_lga_g01, "lga_code_2016")


def census_g02_history(census_lga_g02: DataFrame) -> DataFrame:
    return lookup_history(census_lga_g02.select("lga_code_2016", *CENSUS_G02_ATTRS, "ingestion_timestamp"),
                          "lga_code_2016")


# ---------------------------------------------------------------- dimensions

def dim_host(history: DataFrame) -> DataFrame:
    """Host dimension: parsed start date, trimmed upper-case neighbourhood, backdated."""
    dim = history.select(
        "host_id", "host_name", parse_dmy_date("host_since").alias("host_since"),
        "host_is_superhost", upper_trim("host_neighbourhood").alias("host_neighbourhood"),
        *HISTORY_TAIL)
    return backdate_first_versions(dim, ["host_id"])


def dim_property(history: DataFrame) -> DataFrame:
    """Property dimension: upper-cased area name (spaces kept), backdated."""
    dim = history.select(
        "listing_id", F.upper("listing_neighbourhood").alias("listing_neighbourhood_lga"),
        "property_type", "room_type", "accommodates", *HISTORY_TAIL)
    return backdate_first_versions(dim, ["listing_id"])


def dim_lga(history: DataFrame) -> DataFrame:
    dim = history.select("lga_code", F.upper("lga_name").alias("lga_name"), *HISTORY_TAIL)
    return backdate_first_versions(dim, ["lga_code"])


def dim_suburb(history: DataFrame) -> DataFrame:
    """Suburb to area name, exactly as delivered (no case or space change)."""
    dim = history.select("suburb_name", "lga_name", *HISTORY_TAIL)
    return backdate_first_versions(dim, ["suburb_name"])


def dim_census_age(history: DataFrame) -> DataFrame:
    dim = history.select(strip_text("lga_code_2016", "LGA").alias("lga_code"), *AGE_BANDS, *HISTORY_TAIL)
    return backdate_first_versions(dim, ["lga_code"])


def dim_census_medians(history: DataFrame) -> DataFrame:
    dim = history.select(strip_text("lga_code_2016", "LGA").alias("lga_code"),
                         "median_age_persons", "median_mortgage_repay_monthly", *HISTORY_TAIL)
    return backdate_first_versions(dim, ["lga_code"])


def current(dim: DataFrame) -> DataFrame:
    """The open version of every key."""
    return dim.filter(F.col("valid_to").isNull())


# ---------------------------------------------------------------- fact

def build_fact(staged: DataFrame, host: DataFrame, prop: DataFrame, suburb: DataFrame,
               carry: tuple[str, ...] = ()) -> DataFrame:
    """Every staged row with the host, property and host-area attributes valid at its scrape date.

    Host attributes and the host's area are resolved on the distinct
    ``(host, day)`` pairs, a table of hosts x scrape days: the busiest host
    becomes one row per day there, and the table is checkpointed so the
    facts are scanned for it once.  Property attributes join the facts
    directly with a month-bucketed range join, since listing ids carry no
    skew.  The facts are then shuffled twice (by listing, by host); the
    second join is broadcast by adaptive execution when the host-day table
    is small and otherwise has its skewed partitions split.  Unmatched facts
    keep NULL attributes; none is dropped.
    """
    work_root(staged.sparkSession)
    facts = staged.withColumn("_t", as_midnight("scraped_date"))
    # Materialised once: the host matching reads it three times (probes, time bounds, join back).
    host_days = facts.select("host_id", "_t").where(F.col("host_id").isNotNull()).distinct().checkpoint()
    h = attach_as_of(host_days, host, ["host_id"], ["host_id"], "_t",
                     {"host_is_superhost": "host_is_superhost", "host_neighbourhood": "host_neighbourhood"})
    h = lookup_as_of(h, suburb, ["host_neighbourhood"], ["suburb_name"], "_t",
                     {"lga_name": "host_neighbourhood_lga"})
    h = h.select(F.col("host_id").alias("_h"), F.col("_t").alias("_ht"), "host_is_superhost",
                 "host_neighbourhood", "host_neighbourhood_lga")
    f = range_join_as_of(facts, prop, ["listing_id"], ["listing_id"], "_t",
                         {"room_type": "room_type", "property_type": "property_type",
                          "accommodates": "accommodates", "listing_neighbourhood_lga": "listing_neighbourhood_lga"})
    joined = f.join(h, (F.col("host_id") == F.col("_h")) & (F.col("_t") == F.col("_ht")), "left")
    return joined.select(*FACT_COLUMNS, *carry)
