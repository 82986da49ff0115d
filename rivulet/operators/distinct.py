"""Exact distinct counts that can be added up: bitmaps over dense numbers.

Ids are numbered once and keep their number, so the set of ids seen in a day is a bitmap.  Days merge by
a bitwise or, and counting the bits gives the exact number of different ids over any span of days,
without going back to the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.sinks.tables import path_exists, write_table

NUMBERS_SCHEMA = "id long, number long"


def number_ids(ids: DataFrame, path: str, near: Sequence[str] = ()) -> DataFrame:
    """The table of numbers at ``path`` after every id of ``ids`` that it lacks was given the next numbers.

    ``ids`` has a column ``id`` of type long; NULL gets no number.  Ids that share the columns ``near`` are
    numbered one after another, which keeps the bitmaps of such groups short.  Numbers never change, and a
    run that stops after numbering does no harm.  Only one run at a time may number ids of one table.
    """
    spark = ids.sparkSession
    new, last = ids.where("id IS NOT NULL"), 0
    if path_exists(spark, path):
        known = spark.read.schema(NUMBERS_SCHEMA).parquet(path)
        new, last = new.join(known, "id", "left_anti"), known.agg(F.max("number")).first()[0] or 0
    first = new.groupBy("id").agg(*[F.min(c).alias(c) for c in near])
    order = [*near, "id"]
    # Row numbers of a task are consecutive; gaps between tasks cost no space in the bitmaps.
    numbered = (first.repartitionByRange(*order).sortWithinPartitions(*order)
                .select("id", (F.monotonically_increasing_id() + F.lit(last + 1)).alias("number")))
    write_table(numbered, path, mode="append")
    return spark.read.schema(NUMBERS_SCHEMA).parquet(path)


def bitmaps(rows: DataFrame, keys: Sequence[str], flags: Mapping[str, str]) -> DataFrame:
    """Per group and ``bucket`` of numbers, one bitmap per flag with the numbers whose rows meet its condition."""
    bit = F.bitmap_bit_position("number")
    return rows.groupBy(*keys, F.bitmap_bucket_number("number").alias("bucket")).agg(
        *[F.bitmap_construct_agg(F.when(F.expr(flag), bit)).alias(name) for name, flag in flags.items()])


def count_distinct(maps: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Exact number of different ids per group and flag over all bitmaps of the group."""
    merged = maps.groupBy(*keys, "bucket").agg(*[F.bitmap_or_agg(n).alias(n) for n in names])
    return merged.groupBy(*keys).agg(*[F.sum(F.bitmap_count(n)).alias(n) for n in names])
