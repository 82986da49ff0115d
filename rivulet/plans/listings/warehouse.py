"""The listings warehouse as a sequence of written layers.

``raw`` holds the loaded inputs, ``snapshots`` the type-2 histories,
``warehouse`` the dimensions and the fact (partitioned by ``scraped_date``),
``datamart`` the marts and the data-test report.  Every table is written
with overwrite semantics, so a run stopped midway is repaired by running it
again: nothing is appended, partial partitions are replaced.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import quality
from rivulet.functions import as_midnight
from rivulet.plans.listings import marts, model
from rivulet.plans.listings.daily_summaries import MART_KEYS, DailySummaries
from rivulet.session import concurrently
from rivulet.sinks.history_store import HistoryStore
from rivulet.sinks.partitions import KeyPartitions, delete_insert_keys, finish_replacement
from rivulet.sinks.tables import (
    delete_insert_partitions,
    insert_overwrite_partitions,
    partition_values,
    path_exists,
    write_table,
)

log = logging.getLogger(__name__)

RAW_TABLES = ("listings", "census_lga_g01", "census_lga_g02", "nsw_lga_code", "nsw_lga_suburb")
FACT_TABLE = "facts_listings"
FACT_PARTITION = "scraped_date"


def look_back_days(run_time: str, days: int = 3, evening_days: int = 40, evening_hour: int = 20) -> int:
    """Days a run looks back: many in the evening hour, to catch late rows, few at any other."""
    return evening_days if dt.datetime.fromisoformat(run_time).hour == evening_hour else days


def look_back_dates(run_time: str, days: int = 3) -> list[str]:
    """Dates from ``run_time - days`` to the run date inclusive (``days + 1`` dates)."""
    d = dt.datetime.fromisoformat(run_time).date()
    return [(d - dt.timedelta(days=i)).isoformat() for i in range(days, -1, -1)]


def _by_date(facts: DataFrame) -> DataFrame:
    """Facts dealt out by scrape date before a write: about one file per date and target file size."""
    return facts.hint("rebalance", F.col(FACT_PARTITION))


class ListingsWarehouse:
    """Builds and refreshes the layered listings warehouse under ``root``."""

    def __init__(self, spark: SparkSession, root: str, sources: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        # Inputs read in place instead of a written raw copy (see load_raw).
        self.sources = dict(sources or {})
        self.listing_dates = KeyPartitions(spark, self.path("warehouse", FACT_TABLE), "listing_id", FACT_PARTITION,
                                           self.path("warehouse", "listing_dates"))
        self.stores = {
            "host_snapshot": HistoryStore(spark, self.path("snapshots", "host_snapshot"), ["host_id"], model.HOST_ATTRS),
            "property_snapshot": HistoryStore(spark, self.path("snapshots", "property_snapshot"), ["listing_id"],
                                              model.PROPERTY_ATTRS),
        }

    # ------------------------------------------------------------ plumbing
    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def read(self, layer: str, name: str) -> DataFrame:
        if layer == "raw" and name in self.sources:
            return self.sources[name]
        if layer == "snapshots" and name in self.stores:
            return self.stores[name].read()
        return self.spark.read.parquet(self.path(layer, name))

    def write(self, df: DataFrame, layer: str, name: str, partition_by: Iterable[str] = ()) -> DataFrame:
        """Replace a table of a layer and publish it as the session view ``<layer>_<name>``."""
        if layer == "snapshots" and name in self.stores:
            self.stores[name].replace(df)
        else:
            write_table(df, self.path(layer, name), tuple(partition_by))
        table = self.read(layer, name)
        table.createOrReplaceTempView(f"{layer}_{name}")
        return table

    # ------------------------------------------------------------ layers
    def load_raw(self, tables: dict[str, DataFrame]) -> None:
        """Replace each raw table with the given rows."""
        for name in tables:
            self.sources.pop(name, None)
        concurrently([lambda n=n, df=df: self.write(df, "raw", n) for n, df in tables.items()])

    def listings(self, run_time: str | None = None) -> DataFrame:
        return model.restrict_to_run(self.read("raw", "listings"), run_time)

    # Each history: (raw input, history builder); each dimension: (history, builder).
    HISTORIES = {
        "host_snapshot": ("listings", model.host_history),
        "property_snapshot": ("listings", model.property_history),
        "lga_snapshot": ("nsw_lga_code", model.lga_code_history),
        "suburb_snapshot": ("nsw_lga_suburb", model.lga_suburb_history),
        "census_1_snapshot": ("census_lga_g01", model.census_g01_history),
        "census_2_snapshot": ("census_lga_g02", model.census_g02_history),
    }
    DIMENSIONS = {
        "dim_host": ("host_snapshot", model.dim_host),
        "dim_property": ("property_snapshot", model.dim_property),
        "dim_lga": ("lga_snapshot", model.dim_lga),
        "dim_suburb": ("suburb_snapshot", model.dim_suburb),
        "dim_census_1": ("census_1_snapshot", model.dim_census_age),
        "dim_census_2": ("census_2_snapshot", model.dim_census_medians),
    }
    FACT_DIMENSIONS = ("dim_host", "dim_property", "dim_suburb")

    def build_history(self, name: str, run_time: str | None = None) -> None:
        """One history in one pass (equal to replaying the daily runs in date order)."""
        source, builder = self.HISTORIES[name]
        raw = self.listings(run_time) if source == "listings" else self.read("raw", source)
        self.write(builder(raw), "snapshots", name)

    def build_histories(self, run_time: str | None = None, names: Iterable[str] | None = None) -> None:
        """The named histories (default all), as concurrent Spark jobs."""
        concurrently([lambda n=n: self.build_history(n, run_time) for n in (names or self.HISTORIES)])

    def build_dimension(self, name: str, run_time: str | None = None) -> None:
        """One dimension, after writing the history it is built from."""
        history, builder = self.DIMENSIONS[name]
        self.build_history(history, run_time)
        self.write(builder(self.read("snapshots", history)), "warehouse", name)

    def build_dimensions(self, run_time: str | None = None, names: Iterable[str] | None = None) -> None:
        """The named dimensions (default all); independent chains run as concurrent Spark jobs."""
        concurrently([lambda n=n: self.build_dimension(n, run_time) for n in (names or self.DIMENSIONS)])

    def facts_of(self, listings: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
        """Facts of the given listings rows against the stored dimensions."""
        return model.build_fact(model.stage_listings(listings, carry), self.read("warehouse", "dim_host"),
                                self.read("warehouse", "dim_property"), self.read("warehouse", "dim_suburb"),
                                carry)

    def build_fact_full(self, run_time: str | None = None) -> DataFrame:
        """First run: every listings row of the run, whole table replaced."""
        self.write_fact(self.listings(run_time))
        return self.fact()

    def write_fact(self, listings: DataFrame) -> None:
        """Replace the fact by the facts of the given listings rows."""
        self.write(_by_date(self.facts_of(listings)), "warehouse", FACT_TABLE, [FACT_PARTITION])

    def refresh_fact_insert_overwrite(self, run_time: str, look_back: int = 3,
                                      batch_listings: DataFrame | None = None) -> DataFrame:
        """Replace the look-back partitions; listed dates without new rows end empty."""
        dates = look_back_dates(run_time, look_back)
        src = self.listings(run_time) if batch_listings is None else batch_listings
        batch = _by_date(self.facts_of(src.filter(F.col(FACT_PARTITION).isin([dt.date.fromisoformat(d) for d in dates]))))
        insert_overwrite_partitions(self.spark, batch, self.path("warehouse", FACT_TABLE), FACT_PARTITION, dates)
        return self.fact()

    def refresh_fact_delete_insert(self, run_time: str, look_back: int = 3,
                                   batch_listings: DataFrame | None = None) -> DataFrame:
        """Delete target rows whose date occurs in the batch, then insert the batch."""
        dates = look_back_dates(run_time, look_back)
        src = self.listings(run_time) if batch_listings is None else batch_listings
        batch = _by_date(self.facts_of(src.filter(F.col(FACT_PARTITION).isin([dt.date.fromisoformat(d) for d in dates]))))
        delete_insert_partitions(self.spark, batch, self.path("warehouse", FACT_TABLE), FACT_PARTITION)
        return self.fact()

    def repair_late_facts(self, late: DataFrame) -> DataFrame:
        """Replace all facts, of any date, of the listings that occur in ``late``."""
        ids = late.select(F.col("listing_id").alias("_late")).distinct()
        rows = self.listings().join(ids, F.col("listing_id").eqNullSafe(F.col("_late")), "left_semi")
        delete_insert_keys(self.spark, self.facts_of(rows), self.path("warehouse", FACT_TABLE), "listing_id", FACT_PARTITION,
                           index=self.listing_dates)
        return self.fact()

    def erase_hosts(self, hosts: DataFrame) -> DataFrame:
        """Remove from every layer what stems from listings rows of the given hosts (column host_id).

        Rows of other hosts stay, also of the same listings, whose property history and facts become those
        that the remaining rows give alone.  Marts that were built are brought up to date.  The raw listings
        must be the warehouse's own copy (see :meth:`load_raw`).  Erasing the same hosts again, or hosts that
        don't occur, changes nothing.  Returns the rows removed per table.

        Replaced files are removed where this process wrote the table.  Copies of tables from earlier
        processes stay beside them as ``_replaced-...`` or ``_replacing-...`` for the operator to delete.
        """
        if "listings" in self.sources:
            raise ValueError("the listings are read in place; erase the rows there, or load them first")
        finish_replacement(self.spark, self.path("warehouse", FACT_TABLE))
        gone = hosts.select(F.col("host_id").alias("_host")).where("_host IS NOT NULL").distinct().checkpoint()
        theirs = F.col("host_id") == F.col("_host")
        touched = self.read("raw", "listings").join(gone, theirs, "left_semi").select(F.col("listing_id").alias("_listing")).distinct()
        touched = touched.checkpoint()
        shared = F.col("listing_id").eqNullSafe(F.col("_listing"))
        tables = [("raw", "listings"), ("warehouse", "late_listings"), ("snapshots", "host_snapshot"), ("snapshots", "property_snapshot"),
                  ("warehouse", "dim_host"), ("warehouse", "dim_property"), ("warehouse", FACT_TABLE)]
        tables = [t for t in tables if path_exists(self.spark, self.path(*t))]
        before = [self.read(*t).count() for t in tables]
        if not touched.isEmpty():
            for table in [t for t in tables if t in (("raw", "listings"), ("warehouse", "late_listings"))]:
                self.write(self.read(*table).join(gone, theirs, "left_anti"), *table)
            left = self.read("raw", "listings").join(touched, shared, "left_semi")
            properties = self.read("snapshots", "property_snapshot")
            properties = properties.join(touched, shared, "left_anti").unionByName(model.property_history(left).select(*properties.columns))
            self.write(self.read("snapshots", "host_snapshot").join(gone, theirs, "left_anti").checkpoint(), "snapshots", "host_snapshot")
            self.write(properties.checkpoint(), "snapshots", "property_snapshot")
            for name in ("dim_host", "dim_property"):
                history, builder = self.DIMENSIONS[name]
                self.write(builder(self.read("snapshots", history)), "warehouse", name)
            self._erase_facts(gone, touched)
        removed = [(f"{layer}.{name}", n - self.read(layer, name).count()) for (layer, name), n in zip(tables, before)]
        log.info("rows removed: %s", dict(removed))
        return self.spark.createDataFrame(removed, "table_name string, removed_rows long")

    def _erase_facts(self, hosts: DataFrame, listings: DataFrame) -> None:
        """Drop the facts of ``hosts`` and derive those left of ``listings`` again, with all that is built from facts."""
        dates = self.listing_dates.holding(listings.select(F.col("_listing").alias("_key")))
        facts = self.fact().where(F.col(FACT_PARTITION).isin(dates))
        facts = (facts.join(listings, F.col("listing_id").eqNullSafe(F.col("_listing")), "left_semi")
                 .join(hosts, F.col("host_id") == F.col("_host"), "left_anti"))
        again = model.build_fact(facts.select(*model.STAGING_COLUMNS), *(self.read("warehouse", d) for d in self.FACT_DIMENSIONS))
        delete_insert_keys(self.spark, again, self.path("warehouse", FACT_TABLE), "listing_id", FACT_PARTITION,
                           keys=listings.withColumnRenamed("_listing", "listing_id"), index=self.listing_dates)
        self.listing_dates.refresh()
        numbers = self.path("warehouse", "summaries/host_numbers")
        if path_exists(self.spark, numbers):
            known = self.spark.read.parquet(numbers)
            write_table(known.join(hosts, F.col("id") == F.col("_host"), "left_anti"), numbers)
        if path_exists(self.spark, self.path("datamart", "dm_listing_neighbourhood")):
            self.refresh_marts()

    def fact(self) -> DataFrame:
        """The stored fact, columns in fact order (the partition column reads back last)."""
        return self.read("warehouse", FACT_TABLE).select(*model.FACT_COLUMNS)

    def fact_dates(self) -> list[str]:
        return partition_values(self.spark, self.path("warehouse", FACT_TABLE), FACT_PARTITION)

    def build_marts(self) -> None:
        """The three marts, written concurrently from the stored fact."""
        fact = self.fact()
        concurrently([
            lambda: self.write(marts.publish_order(marts.mart_listing_neighbourhood(fact), marts.LISTING_AREA_KEYS),
                               "datamart", "dm_listing_neighbourhood"),
            lambda: self.write(marts.publish_order(marts.mart_property_type(fact), marts.PROPERTY_KEYS),
                               "datamart", "dm_property_type"),
            lambda: self.write(marts.publish_order(marts.mart_host_neighbourhood(fact), marts.HOST_AREA_KEYS),
                               "datamart", "dm_host_neighbourhood"),
        ])

    def refresh_marts(self) -> list[str]:
        """The three marts from summaries per scrape date; only changed fact partitions are read.

        The first refresh summarises all dates.  Returns the dates that had changed.
        """
        summaries = DailySummaries(self.spark, self.path("warehouse", FACT_TABLE), self.path("warehouse", "summaries"))
        dates = summaries.refresh()
        concurrently([lambda n=n, k=keys: self.write(marts.publish_order(summaries.mart(n), k), "datamart", n)
                       for n, keys in MART_KEYS.items()])
        return dates

    # ------------------------------------------------------------ tests
    def data_tests(self, run_time: str | None = None) -> DataFrame:
        """The seven warehouse tests as one report: every test runs, none stops the others."""
        def dim(name: str) -> DataFrame:
            return self.read("warehouse", name)

        listings = self.listings(run_time)
        fact = self.fact()
        checks = {
            "host_unique": quality.repeated_combinations(dim("dim_host"), ["host_id", "updated_at"]),
            "property_unique": quality.repeated_combinations(dim("dim_property"), ["listing_id", "updated_at"]),
            "suburb_unique": quality.repeated_values(model.current(dim("dim_suburb")), "suburb_name"),
            "lga_unique": quality.repeated_values(model.current(dim("dim_lga")), "lga_code"),
            "fact_rowcount": quality.rowcount_mismatch(fact, model.stage_listings(listings)),
            "fact_price_sum": quality.sum_mismatch(fact, listings, "price", "price"),
            "price_non_negative": quality.negative_totals(listings, "listing_id", "price"),
        }
        report = None
        for name, violations in checks.items():
            row = violations.agg(F.count("*").alias("violations")).select(
                F.lit(name).alias("test_name"), F.col("violations").cast("bigint"))
            report = row if report is None else report.unionByName(row)
        return report.withColumn("passed", F.col("violations") == 0)

    # ------------------------------------------------------------ whole runs
    LOOKUP_HISTORIES = ("lga_snapshot", "suburb_snapshot", "census_1_snapshot", "census_2_snapshot")

    def extend_lookup_history(self, name: str, delivery: DataFrame) -> None:
        """Add a lookup delivery to its stored history; versions of earlier deliveries stay."""
        _, builder = self.HISTORIES[name]
        stored = self.read("snapshots", name)
        columns = [c for c in stored.columns if c not in model.HISTORY_TAIL]
        self.write(builder(stored.select(*columns).unionByName(delivery.select(*columns))), "snapshots", name)

    def run_daily(self, raw: dict[str, DataFrame], run_time: str, look_back: int = 3,
                  scrape_date: str | None = None, previous_run: str | None = None) -> DataFrame:
        """A later daily run on a warehouse that :meth:`run` built; returns the area mart.

        ``raw`` holds the landed listings, which are read in place, and the
        day's lookup deliveries, if any.  Only listings rows ingested by
        ``run_time`` take part.  The rows of ``scrape_date`` (default: the
        run date) are folded into the host and property histories, lookup
        deliveries are added to theirs, the dimensions are rebuilt, the
        fact's look-back partitions are replaced, the marts take up the dates
        that changed, and the data tests run again.  Rows that arrived since ``previous_run``
        (default: a day earlier) for older dates are left out of the fact
        and listed in ``warehouse/late_listings``.  Running the same day
        again leaves every table as it was.
        """
        if not run_time:
            raise ValueError("run_time is required")
        if "listings" in raw:
            self.sources["listings"] = raw["listings"]
        listings = self.listings(run_time)
        scraped = listings.where(F.col("scraped_date") == F.lit(scrape_date or run_time[:10]).cast("date"))
        deliveries = {n: raw[self.HISTORIES[n][0]] for n in self.LOOKUP_HISTORIES if self.HISTORIES[n][0] in raw}
        concurrently([lambda s=s: s.fold(scraped, as_midnight("scraped_date")) for s in self.stores.values()]
                      + [lambda n=n, d=d: self.extend_lookup_history(n, d) for n, d in deliveries.items()])

        def rebuild(name: str) -> None:
            history, builder = self.DIMENSIONS[name]
            self.write(builder(self.read("snapshots", history)), "warehouse", name)

        concurrently([lambda n=n: rebuild(n) for n in self.DIMENSIONS])
        self.refresh_fact_insert_overwrite(run_time, look_back)
        since = previous_run or (dt.datetime.fromisoformat(run_time) - dt.timedelta(days=1)).isoformat(sep=" ")
        oldest = F.lit(look_back_dates(run_time, look_back)[0]).cast("date")
        late = listings.where((F.col("ingestion_timestamp") > F.lit(since).cast("timestamp_ntz")) & (F.col("scraped_date") < oldest))
        concurrently([self.refresh_marts,
                       lambda: self.write(late, "warehouse", "late_listings"),
                       lambda: self.write(self.data_tests(run_time), "datamart", "data_tests")])
        return self.read("datamart", "dm_listing_neighbourhood")

    def run(self, raw: dict[str, DataFrame], run_time: str) -> DataFrame:
        """One warehouse run for ``run_time`` on this root; returns the area mart.

        Only listings rows ingested by ``run_time`` take part.  Rerunning
        the same run after a stop rewrites every layer and gives the same
        tables as one uninterrupted run.
        """
        if not run_time:
            raise ValueError("run_time is required")
        self.load_raw(raw)
        self.build_dimensions(run_time)
        self.build_fact_full(run_time)
        tests: list[DataFrame] = []
        concurrently([self.build_marts,
                       lambda: tests.append(self.write(self.data_tests(run_time), "datamart", "data_tests"))])
        report = tests[0]
        for r in report.where(~F.col("passed")).collect():
            log.warning("data test %s failed with %d violations", r.test_name, r.violations)
        return self.read("datamart", "dm_listing_neighbourhood")
