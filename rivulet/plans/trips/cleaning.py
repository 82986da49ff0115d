"""Trip measures and the six plausibility rules.

The job is a scan, a projection and a filter: no shuffle.  The year bounds
are stated on the raw pick-up and drop-off columns, so the Parquet scan
receives them as pushed filters and skips row groups of other years; one
pass cleans every requested year because a row can only belong to the
year of its own pick-up.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.sinks.tables import empty_partitions, partition_values

log = logging.getLogger(__name__)

MILES_TO_KM = 1.60934
ADDED_COLUMNS = ("duration_minute", "duration_hour", "trip_distance_km", "year", "speed_kph")
RULES = ("order", "year", "speed", "duration", "distance", "passengers")
DEFAULT_YEARS = (2021, 2022)


def time_columns(colour: str) -> tuple[str, str]:
    """Pick-up and drop-off columns: green cabs use ``lpep_*``, every other colour ``tpep_*``."""
    prefix = "lpep" if colour == "green" else "tpep"
    return f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime"


def _ts(value: str) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def epoch_seconds(c: str) -> Column:
    """Whole seconds since 1970-01-01 of a wall-clock timestamp, independent of the session time zone."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(c))
    return F.floor(micros / 1_000_000)


def with_measures(df: DataFrame, pickup: str, dropoff: str, year: Column | int) -> DataFrame:
    """Duration (whole epoch seconds of each end), distance in km, the year and speed."""
    seconds = epoch_seconds(dropoff) - epoch_seconds(pickup)
    hours = seconds / 3600.0
    km = F.col("trip_distance") * MILES_TO_KM
    return df.withColumns({
        "duration_minute": seconds / 60.0,
        "duration_hour": hours,
        "trip_distance_km": km,
        "year": (year if isinstance(year, Column) else F.lit(year)).cast("int"),
        "speed_kph": F.try_divide(km, F.nullif(hours, F.lit(0.0))),
    })


def rule_conditions(pickup: str, dropoff: str) -> dict[str, Column]:
    """Each rule as a condition on a row carrying its measures; NULL means rejected."""
    p, d, y = F.col(pickup), F.col(dropoff), F.col("year")
    next_jan_1 = F.make_date(y + 1, F.lit(1), F.lit(1))
    return {
        "order": d > p,
        "year": (F.year(d) >= y) & (F.to_date(d) <= next_jan_1),
        "speed": (F.col("speed_kph") > 0) & (F.col("speed_kph") <= 100),
        "duration": F.col("duration_minute").between(2, 180),
        "distance": F.col("trip_distance_km").between(0.3, 100),
        "passengers": F.col("passenger_count").isNull() | F.col("passenger_count").between(0, 6),
    }


def _year_runs(years: Sequence[int]) -> list[tuple[int, int]]:
    """Contiguous runs of years, e.g. 2021, 2022, 2024 -> (2021, 2022), (2024, 2024)."""
    runs: list[tuple[int, int]] = []
    for y in sorted(set(years)):
        if runs and y == runs[-1][1] + 1:
            runs[-1] = (runs[-1][0], y)
        else:
            runs.append((y, y))
    return runs


def _bounds(column: str, years: Sequence[int], end_day: int) -> Column:
    cond = None
    for first, last in _year_runs(years):
        c = ((F.col(column) >= _ts(f"{first}-01-01 00:00:00"))
             & (F.col(column) < _ts(f"{last + 1}-01-{end_day:02d} 00:00:00")))
        cond = c if cond is None else cond | c
    return cond


def pickup_year_bounds(pickup: str, years: Sequence[int]) -> Column:
    """Pick-up within the requested years, as plain range bounds the Parquet scan can use."""
    return _bounds(pickup, years, 1)


def clean(df: DataFrame, colour: str, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Kept trips of the given years with all input columns plus the five measures."""
    pickup, dropoff = time_columns(colour)
    scoped = df.filter(pickup_year_bounds(pickup, years) & _bounds(dropoff, years, 2))
    measured = with_measures(scoped, pickup, dropoff, F.year(pickup))
    keep = None
    for cond in rule_conditions(pickup, dropoff).values():
        keep = cond if keep is None else keep & cond
    return measured.filter(keep)


@dataclass
class CleaningRun:
    colour: str
    input_rows: int
    output_path: str


def clean_and_write(df: DataFrame, colour: str, output_root: str,
                    years: Sequence[int] = DEFAULT_YEARS) -> CleaningRun:
    """Clean and overwrite one dataset per colour and year under ``output_root``.

    The datasets are ``<colour>_taxi/year=<Y>`` folders written with dynamic
    partition overwrite, so each year is replaced on its own and other
    years stay.  On a rerun, a requested year without kept rows ends empty.
    The input row count comes from a separate count, which Parquet answers
    from file footers, so the cleaning scan keeps its pushed-down year bounds.
    """
    rows = df.count()
    path = f"{output_root.rstrip('/')}/{colour}_taxi"
    spark, cleaned = df.sparkSession, clean(df, colour, years)
    old = {str(y) for y in years} & set(partition_values(spark, path, "year"))
    if old:
        found = {str(r["year"]) for r in cleaned.select("year").distinct().collect()}
        empty_partitions(cleaned, path, "year", old - found)
    (cleaned.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path))
    log.info("cleaned %s trips: %d input rows", colour, rows)
    return CleaningRun(colour, rows, path)


def read_cleaned(spark, run: CleaningRun, columns: Sequence[str]) -> DataFrame:
    """The written datasets read back with the original column order."""
    return spark.read.parquet(run.output_path).select(*columns)
