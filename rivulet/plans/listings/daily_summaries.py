"""Monthly marts kept up to date from summaries per scrape date.

A refresh reads only the fact partitions whose files have changed since they were last summarised.  Each
date is reduced to bitmaps of the listings and hosts seen and to price counts per group, all of which add
up over days.  Months with a changed date are put together again from their summaries, other months keep
their figures, and the marts equal those built from the whole fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import month_start
from rivulet.operators.aggregates import combine_on_keys
from rivulet.operators.distinct import bitmaps, count_distinct, number_ids
from rivulet.plans.listings import marts
from rivulet.session import concurrently
from rivulet.sinks.partitions import PartitionLog
from rivulet.sinks.tables import insert_overwrite_partitions

DAY = "scraped_date"
#: Group keys of each mart.
MART_KEYS = {
    "dm_listing_neighbourhood": marts.LISTING_AREA_KEYS,
    "dm_property_type": marts.PROPERTY_KEYS,
    "dm_host_neighbourhood": marts.HOST_AREA_KEYS,
}
#: Counted sets of listings and hosts, with the condition on their flags within a group.
LISTING_SETS = {"n_listings": "true", "n_active": "_a = 1", "n_inactive": "_i = 1"}
HOST_SETS = {"distinct_host_count": "true", "n_super": "_s = 1"}


class DailySummaries:
    """Summaries under ``root`` of the fact at ``fact_path``, which is partitioned by scrape date.

    Every fact must have a scrape date.
    """

    def __init__(self, spark: SparkSession, fact_path: str, root: str):
        self.spark, self.fact_path, self.root = spark, fact_path, root.rstrip("/")
        self.log = PartitionLog(spark, fact_path, DAY, f"{self.root}/summarised")

    def refresh(self) -> list[str]:
        """Bring the summaries and monthly figures up to date; returns the dates that had changed.

        The files of a date are noted only after all its figures are stored, so a run that stops midway is
        repaired by the next one.
        """
        files = self.log.files()
        dates = self.log.changed(files)
        if dates:
            days = [dt.date.fromisoformat(d) for d in dates]
            facts = self.spark.read.parquet(self.fact_path).where(F.col(DAY).isin(days))
            listings = number_ids(facts.select(F.col("listing_id").alias("id"), *marts.LISTING_AREA_KEYS),
                                  f"{self.root}/listing_numbers", marts.LISTING_AREA_KEYS)
            hosts = number_ids(facts.select(F.col("host_id").alias("id"), *marts.HOST_AREA_KEYS),
                               f"{self.root}/host_numbers", marts.HOST_AREA_KEYS)
            concurrently([lambda m=m: self._summarise(m, facts, dates, listings, hosts) for m in MART_KEYS])
            self.log.note(files)
        return dates

    def mart(self, name: str) -> DataFrame:
        """A mart from the stored monthly figures."""
        figures = self._read(name, "months")
        if name == "dm_host_neighbourhood":
            hosts = F.coalesce("distinct_host_count", F.lit(0))
            return marts.host_revenue(figures.withColumns({"distinct_host_count": hosts, "estimated_revenue": F.col("_revenue")}))
        return marts.kpis(figures, MART_KEYS[name])

    def _summarise(self, mart: str, facts: DataFrame, dates: list[str], listings: DataFrame, hosts: DataFrame) -> None:
        """Replace the summaries of ``dates``, whose rows ``facts`` holds, and the figures of their months."""
        g = [*MART_KEYS[mart], DAY]
        rows = marts.activity(facts, g)
        listed = marts.listing_flags(rows, g).join(listings, F.col("listing_id") == F.col("id"))
        hosted = marts.host_flags(rows, g).join(hosts, F.col("host_id") == F.col("id"))
        parts = {"listings": bitmaps(listed, g, LISTING_SETS), "hosts": bitmaps(hosted, g, HOST_SETS),
                 "prices": marts.price_counts(rows, g)}
        concurrently([lambda p=p, df=df: self._replace(mart, p, df, DAY, dates) for p, df in parts.items()])
        months = sorted({d[:8] + "01" for d in dates})
        self._replace(mart, "months", self._figures(mart, months), "month_year", months)

    def _figures(self, mart: str, months: list[str]) -> DataFrame:
        """Counts and price figures of whole months, from the summaries of their days."""
        g = [*MART_KEYS[mart], "month_year"]

        def days(part: str) -> DataFrame:
            spans = [F.col(DAY).between(F.lit(m).cast("date"), F.last_day(F.lit(m).cast("date"))) for m in months]
            within = spans[0]
            for span in spans[1:]:
                within |= span
            return self._read(mart, part).where(within).withColumn("month_year", month_start(DAY))

        prices = days("prices").groupBy(*g, "active_price").agg(*[F.sum(c).alias(c) for c in marts.PRICE_SUMS])
        return combine_on_keys([count_distinct(days("listings"), g, list(LISTING_SETS)),
                                count_distinct(days("hosts"), g, list(HOST_SETS)), marts.price_figures(prices, g)], g)

    def _read(self, mart: str, part: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{mart}/{part}")

    def _replace(self, mart: str, part: str, rows: DataFrame, column: str, values: list[str]) -> None:
        insert_overwrite_partitions(self.spark, rows.checkpoint(), f"{self.root}/{mart}/{part}", column, values, isolate=False)
