"""Listings warehouse jobs, each a function of ``(spark, data_dir)``.

``data_dir`` holds the raw inputs as ``<name>.parquet``.  Every job writes
its tables under a fresh folder of the session's shared work root and
returns the written result read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import as_midnight
from rivulet.operators import quality
from rivulet.plans.listings import analyses, loads, marts, model
from rivulet.plans.listings.warehouse import RAW_TABLES, ListingsWarehouse, look_back_dates
from rivulet.session import concurrently, run_dir
from rivulet.sinks.history_store import HistoryStore
from rivulet.sinks.tables import insert_overwrite_partitions, write_table
from rivulet.sources import read_table

# Default run time of a full warehouse run.
DEFAULT_RUN_TIME = "2022-02-13 20:30:00"


def _warehouse(spark: SparkSession, data_dir: str, label: str) -> ListingsWarehouse:
    sources = {name: read_table(spark, data_dir, name) for name in RAW_TABLES}
    return ListingsWarehouse(spark, run_dir(spark, label), sources)


def warehouse_with_dimensions(spark: SparkSession, data_dir: str, label: str,
                              names: tuple[str, ...] = ListingsWarehouse.FACT_DIMENSIONS) -> ListingsWarehouse:
    wh = _warehouse(spark, data_dir, label)
    wh.build_dimensions(None, names)
    return wh


def warehouse_with_fact(spark: SparkSession, data_dir: str, label: str,
               extra: tuple[str, ...] = ()) -> ListingsWarehouse:
    wh = warehouse_with_dimensions(spark, data_dir, label, (*ListingsWarehouse.FACT_DIMENSIONS, *extra))
    wh.build_fact_full()
    return wh


# ---------------------------------------------------------------- histories

def host_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 host history: one version per host and scrape date."""
    wh = _warehouse(spark, data_dir, "host_snapshot")
    return wh.write(model.host_history(wh.listings()), "snapshots", "host_snapshot")


def property_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 listing property history: one version per listing and scrape date."""
    wh = _warehouse(spark, data_dir, "property_snapshot")
    return wh.write(model.property_history(wh.listings()), "snapshots", "property_snapshot")


def lga_code_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of the area code lookup, versioned by ingestion time."""
    wh = _warehouse(spark, data_dir, "lga_code_snapshot")
    return wh.write(model.lga_code_history(wh.read("raw", "nsw_lga_code")), "snapshots", "lga_snapshot")


def lga_suburb_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of the suburb-to-area lookup; moved suburbs keep both versions."""
    wh = _warehouse(spark, data_dir, "lga_suburb_snapshot")
    return wh.write(model.lga_suburb_history(wh.read("raw", "nsw_lga_suburb")), "snapshots", "suburb_snapshot")


def census_g02_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of census medians; revised deliveries become new versions."""
    wh = _warehouse(spark, data_dir, "census_g02_snapshot")
    return wh.write(model.census_g02_history(wh.read("raw", "census_lga_g02")), "snapshots", "census_2_snapshot")


def census_g01_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of census age-band counts per area, versioned by ingestion time."""
    wh = _warehouse(spark, data_dir, "census_g01_snapshot")
    return wh.write(model.census_g01_history(wh.read("raw", "census_lga_g01")), "snapshots", "census_1_snapshot")


def lookup_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histories of the four lookups written together; per history its versions, keys and open rows."""
    wh = _warehouse(spark, data_dir, "lookup_snapshots")
    names = ("lga_snapshot", "suburb_snapshot", "census_1_snapshot", "census_2_snapshot")
    wh.build_histories(None, names)
    report = None
    for name in names:
        h = wh.read("snapshots", name)
        row = h.agg(F.count(F.lit(1)).alias("versions"),
                    F.count(F.when(F.col("valid_to").isNull(), 1)).alias("open_versions"))
        row = row.select(F.lit(name).alias("history"), "versions", "open_versions")
        report = row if report is None else report.unionByName(row)
    return report


def _replay_dates(listings: DataFrame) -> list[str]:
    """Every scrape date ascending, then September 2021 again, then the first date again.

    The distinct dates are a one-column aggregate bounded by the calendar.
    """
    dates = [r[0].isoformat() for r in
             listings.select("scraped_date").distinct().orderBy("scraped_date").collect() if r[0]]
    september = [(dt.date(2021, 9, 1) + dt.timedelta(days=i)).isoformat() for i in range(30)]
    return dates + september + dates[:1]


def replay_history(spark: SparkSession, listings: DataFrame, store: HistoryStore, run_dates: list[str]) -> DataFrame:
    """Daily snapshot runs: each reads the stored history and folds the scrape rows of its date."""
    known = {r[0].isoformat() for r in listings.select("scraped_date").distinct().collect() if r[0]}
    for d in run_dates:
        if d not in known:
            continue  # no scrape rows for this date: the run leaves the history unchanged
        batch = listings.filter(F.col("scraped_date") == F.lit(d).cast("date"))
        store.fold(batch, as_midnight("scraped_date"))
    return store.read()


def host_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host history built run by run, with reruns and an out-of-order run."""
    listings = read_table(spark, data_dir, "listings")
    store = HistoryStore(spark, f"{run_dir(spark, 'host_history_replay')}/snapshots/host_snapshot",
                         ["host_id"], model.HOST_ATTRS)
    return replay_history(spark, listings, store, _replay_dates(listings))


def property_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing property history built run by run, with reruns and an out-of-order run."""
    listings = read_table(spark, data_dir, "listings")
    store = HistoryStore(spark, f"{run_dir(spark, 'property_history_replay')}/snapshots/property_snapshot",
                         ["listing_id"], model.PROPERTY_ATTRS)
    return replay_history(spark, listings, store, _replay_dates(listings))


# ---------------------------------------------------------------- dimensions

def _dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    wh = warehouse_with_dimensions(spark, data_dir, name, (name,))
    return wh.read("warehouse", name)


def dim_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host dimension with parsed start date, normalised neighbourhood, backdated first versions."""
    return _dimension(spark, data_dir, "dim_host")


def dim_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property dimension with upper-cased area name and backdated first versions."""
    return _dimension(spark, data_dir, "dim_property")


def dim_lga(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area dimension: code and upper-cased name per version."""
    return _dimension(spark, data_dir, "dim_lga")


def dim_suburb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suburb dimension: suburb to area name exactly as delivered."""
    return _dimension(spark, data_dir, "dim_suburb")


def dim_census_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census age bands per area code (prefix removed)."""
    return _dimension(spark, data_dir, "dim_census_1")


def dim_census_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census median age and monthly mortgage per area code (prefix removed)."""
    return _dimension(spark, data_dir, "dim_census_2")


# ---------------------------------------------------------------- staging and fact

def listings_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen fact keys and measures, repeats kept, NaN as NULL."""
    return model.stage_listings(read_table(spark, data_dir, "listings"))


def fact_listings_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build of the point-in-time listings fact, partitioned by scrape date."""
    return warehouse_with_fact(spark, data_dir, "fact_listings_full").fact()


# Incremental scenario: the target was built from rows ingested before the
# cut, then one run refreshes its look-back dates.
INCREMENTAL_CUT = "2021-09-10 00:00:00"
INCREMENTAL_RUN = "2021-09-11 20:30:00"


def fact_of_rows_before(spark: SparkSession, data_dir: str, label: str, cut: str) -> ListingsWarehouse:
    """A warehouse whose fact holds the rows ingested before ``cut``."""
    wh = warehouse_with_dimensions(spark, data_dir, label)
    wh.write_fact(wh.listings().filter(F.col("ingestion_timestamp") < F.lit(cut).cast("timestamp_ntz")))
    return wh


def fact_listings_insert_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh by replacing the run's look-back partitions (empty ones dropped)."""
    wh = fact_of_rows_before(spark, data_dir, "fact_listings_insert_overwrite", INCREMENTAL_CUT)
    return wh.refresh_fact_insert_overwrite(INCREMENTAL_RUN, 3, batch_listings=wh.listings())


def fact_listings_delete_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh by deleting the batch's dates from the target and inserting the batch."""
    wh = fact_of_rows_before(spark, data_dir, "fact_listings_delete_insert", INCREMENTAL_CUT)
    return wh.refresh_fact_delete_insert(INCREMENTAL_RUN, 3, batch_listings=wh.listings())


def daily_replay_fact(wh: ListingsWarehouse, first_run: str, last_run: str, look_back: int = 3) -> DataFrame:
    """Run the incremental fact once per day at the time of day of ``first_run``.

    The first run builds the fact from every row ingested by then; each
    later run at time R replaces the partitions R - look_back .. R with the
    facts of the rows of those dates ingested by R.  The dimensions do not
    change between runs, so the facts of all rows are computed once, with
    their ingestion time, and each run selects its batch from that table.
    A run whose listed dates hold rows neither in that table nor in the
    target leaves the target as it is and writes nothing.
    """
    spark = wh.spark
    src_path = wh.path("work", "facts_with_ingestion")
    write_table(wh.facts_of(wh.listings(), ("ingestion_timestamp",)), src_path, ["scraped_date"])
    enriched = spark.read.parquet(src_path)
    source_dates = {r[0].isoformat() for r in enriched.select("scraped_date").distinct().collect()}
    target = wh.path("warehouse", "facts_listings")
    stamp = dt.datetime.fromisoformat(first_run)
    end = dt.datetime.fromisoformat(last_run)

    def ingested_by(t: dt.datetime):
        return F.col("ingestion_timestamp") <= F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")

    write_table(enriched.filter(ingested_by(stamp)).drop("ingestion_timestamp"), target, ["scraped_date"])
    stamp += dt.timedelta(days=1)
    while stamp <= end:
        dates = look_back_dates(stamp.isoformat(sep=" "), look_back)
        existing = set(wh.fact_dates())
        if any(d in source_dates or d in existing for d in dates):
            batch = enriched.filter(ingested_by(stamp)).drop("ingestion_timestamp")
            insert_overwrite_partitions(spark, batch, target, "scraped_date", dates, isolate=False)
        stamp += dt.timedelta(days=1)
    return wh.fact()


def fact_listings_daily_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact after daily incremental runs over the scrape period; late rows miss their window."""
    wh = warehouse_with_dimensions(spark, data_dir, "fact_listings_daily_replay")
    return daily_replay_fact(wh, "2021-03-08 20:30:00", "2022-02-13 20:30:00", 3)


# ---------------------------------------------------------------- marts

def mart_listing_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs per listing area, published in the datamart layer."""
    wh = warehouse_with_fact(spark, data_dir, "mart_listing_neighbourhood")
    mart = marts.publish_order(marts.mart_listing_neighbourhood(wh.fact()), marts.LISTING_AREA_KEYS)
    return wh.write(mart, "datamart", "dm_listing_neighbourhood")


def mart_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs per property type, room type and capacity."""
    wh = warehouse_with_fact(spark, data_dir, "mart_property_type")
    mart = marts.publish_order(marts.mart_property_type(wh.fact()), marts.PROPERTY_KEYS)
    return wh.write(mart, "datamart", "dm_property_type")


def mart_property_type_global_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """The property-type mart with one median over the whole fact on every row."""
    wh = warehouse_with_fact(spark, data_dir, "mart_property_type_global_median")
    mart = marts.publish_order(marts.mart_property_type(wh.fact(), global_median=True), marts.PROPERTY_KEYS)
    return wh.write(mart, "datamart", "dm_property_type_global_median")


def mart_host_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly distinct hosts and estimated revenue per host area."""
    wh = warehouse_with_fact(spark, data_dir, "mart_host_neighbourhood")
    mart = marts.publish_order(marts.mart_host_neighbourhood(wh.fact()), marts.HOST_AREA_KEYS)
    return wh.write(mart, "datamart", "dm_host_neighbourhood")


def mart_listing_neighbourhood_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based monthly distinct counts and median price per listing area."""
    wh = warehouse_with_fact(spark, data_dir, "mart_listing_neighbourhood_approx")
    return marts.approx_listing_mart(wh.fact())


# ---------------------------------------------------------------- analyses

def analysis_best_worst_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and rank-29 area by revenue per active listing, with demographics."""
    wh = warehouse_with_fact(spark, data_dir, "analysis_best_worst_area", ("dim_lga", "dim_census_1", "dim_census_2"))
    return analyses.best_worst_area(wh.fact(), wh.read("warehouse", "dim_lga"),
                                    wh.read("warehouse", "dim_census_1"), wh.read("warehouse", "dim_census_2"))


def analysis_best_listing_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing type with most stays in each of the five best areas."""
    wh = warehouse_with_fact(spark, data_dir, "analysis_best_listing_type")
    return analyses.best_listing_type(wh.fact())


def analysis_host_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of one- and multi-listing hosts listing in their home area."""
    wh = warehouse_with_fact(spark, data_dir, "analysis_host_locality")
    return analyses.host_locality(wh.fact(), wh.read("warehouse", "dim_host"), wh.read("warehouse", "dim_suburb"))


def analysis_mortgage_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of single-listing hosts whose revenue covers a year of median mortgage."""
    wh = warehouse_with_fact(spark, data_dir, "analysis_mortgage_cover", ("dim_lga", "dim_census_2"))
    return analyses.mortgage_cover(wh.fact(), wh.read("warehouse", "dim_lga"), wh.read("warehouse", "dim_census_2"))


def listing_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows with a missing, non-positive or tenfold-median price, for cleaning before the fact."""
    return analyses.price_outliers(read_table(spark, data_dir, "listings"))


def host_listing_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: listings, class, areas, first and last scrape date, rows."""
    return analyses.host_portfolio(read_table(spark, data_dir, "listings"))


# ---------------------------------------------------------------- data tests

def warehouse_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven data tests after a full build, one row each."""
    wh = warehouse_with_fact(spark, data_dir, "warehouse_data_tests", ("dim_lga",))
    return wh.write(wh.data_tests(), "datamart", "data_tests")


def check_host_stg_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host versions repeating a (host, update time) pair."""
    wh = warehouse_with_dimensions(spark, data_dir, "check_host_stg_unique", ("dim_host",))
    return quality.repeated_combinations(wh.read("warehouse", "dim_host"), ["host_id", "updated_at"])


def check_property_stg_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property versions repeating a (listing, update time) pair."""
    wh = warehouse_with_dimensions(spark, data_dir, "check_property_stg_unique", ("dim_property",))
    return quality.repeated_combinations(wh.read("warehouse", "dim_property"), ["listing_id", "updated_at"])


def check_dim_suburb_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suburb names repeated among current suburb versions."""
    wh = warehouse_with_dimensions(spark, data_dir, "check_dim_suburb_unique", ("dim_suburb",))
    return quality.repeated_values(model.current(wh.read("warehouse", "dim_suburb")), "suburb_name")


def check_dim_lga_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area codes repeated among current area versions."""
    wh = warehouse_with_dimensions(spark, data_dir, "check_dim_lga_unique", ("dim_lga",))
    return quality.repeated_values(model.current(wh.read("warehouse", "dim_lga")), "lga_code")


def check_fact_rowcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row with both counts when the fact and staging row counts differ."""
    wh = warehouse_with_fact(spark, data_dir, "check_fact_rowcount")
    return quality.rowcount_mismatch(wh.fact(), model.stage_listings(wh.listings()),
                                     "fact_count", "staging_count")


def check_fact_price_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row with both price sums when the fact and raw totals differ."""
    wh = warehouse_with_fact(spark, data_dir, "check_fact_price_sum")
    return quality.sum_mismatch(wh.fact(), wh.listings(), "price", "price", "fact_sum", "raw_sum", rel_tol=1e-9)


def check_listing_price_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose total price over all rows is negative."""
    return quality.negative_totals(read_table(spark, data_dir, "listings"), "listing_id", "price", "total_price")


# ---------------------------------------------------------------- whole runs

def run_warehouse(spark: SparkSession, data_dir: str, root: str, run_time: str) -> DataFrame:
    """Load the five raw inputs into ``root`` and run every layer for ``run_time``."""
    raw = {name: read_table(spark, data_dir, name) for name in RAW_TABLES}
    return ListingsWarehouse(spark, root).run(raw, run_time)


def listings_warehouse_daily_run(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """A whole warehouse run on an empty root; returns the listing-area mart."""
    return run_warehouse(spark, data_dir, run_dir(spark, "listings_warehouse"), run_time)


# ---------------------------------------------------------------- loads

# Run time stamped on refined listing records.
REFINE_RUN_TIME = "2022-02-15 00:00:00"


def listings_refine_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing records with NaN as NULL and the run's ingestion time, written as the landing dataset."""
    refined = loads.refine_and_stamp(read_table(spark, data_dir, "listings"), REFINE_RUN_TIME)
    path = f"{run_dir(spark, 'listings_refine_stamp')}/landing/listings"
    write_table(refined, path)
    return spark.read.parquet(path)


def upsert_by_ingestion_day(spark: SparkSession, listings: DataFrame, target: str) -> DataFrame:
    """Merge the rows of each ingestion day into the deduplicated target, later days after earlier ones.

    The rows are first dealt out by day, so that a merge reads its own delivery and not all of them.  Scrape
    months share no key and no partition of the target, so they are merged side by side, each day by day.
    """
    rows = listings.select(*model.LISTING_COLUMNS)
    path = f"{run_dir(spark, 'listing_deliveries')}/by_day"
    write_table(rows.withColumn("day", F.to_date("ingestion_timestamp")).where("day IS NOT NULL")
                .hint("rebalance", F.col("day")), path, ["day"])
    month = F.trunc("scraped_date", "month")
    # Bounded by the calendar: ingestion days x scrape dates.
    found = spark.read.parquet(path).select(month.alias("month"), "day", "scraped_date").distinct().collect()
    deliveries: dict = {}
    for r in found:
        deliveries.setdefault(r.month, {}).setdefault(r.day, []).append(r.scraped_date)

    def merge_month(scraped: dt.date | None) -> None:
        for day, dates in sorted(deliveries[scraped].items()):
            batch = spark.read.schema(rows.schema).parquet(f"{path}/day={day}").where(month.eqNullSafe(F.lit(scraped)))
            loads.merge_batch(spark, target, batch, touched=dates)

    concurrently([lambda m=m: merge_month(m) for m in deliveries])
    return spark.read.parquet(target).select(*model.LISTING_COLUMNS)


def listings_upsert_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listing and scrape date after merging daily deliveries, latest winning."""
    target = f"{run_dir(spark, 'listings_upsert_dedup')}/raw/listings_dedup"
    return upsert_by_ingestion_day(spark, read_table(spark, data_dir, "listings"), target)
