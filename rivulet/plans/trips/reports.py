"""Reports over raw and cleaned trips: input profile, rule rejections, zone demand, quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.recent import microseconds, with_recent_sums
from rivulet.plans.trips.cleaning import (
    DEFAULT_YEARS,
    RULES,
    clean,
    pickup_year_bounds,
    rule_conditions,
    time_columns,
    with_measures,
)

#: An hour in microseconds.
HOUR = 3_600_000_000


def input_profile(trips: dict[str, DataFrame]) -> DataFrame:
    """Per colour: rows (repeats counted), pick-up range and total miles."""
    out = None
    for colour, df in trips.items():
        pickup, _ = time_columns(colour)
        row = df.agg(F.count(F.lit(1)).alias("input_rows"), F.min(pickup).alias("min_pickup"),
                      F.max(pickup).alias("max_pickup"),
                      F.sum("trip_distance").cast("double").alias("total_distance_miles"))
        row = row.select(F.lit(colour).alias("colour"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def rule_rejections(spark: SparkSession, trips: dict[str, DataFrame],
                    years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Rows each rule rejects per colour and pick-up year, plus rows failing any rule.

    One aggregate per colour counts every rule at once; a fixed grid of
    (colour, year, rule) keeps rows whose count is zero.
    """
    counts = None
    for colour, df in trips.items():
        pickup, dropoff = time_columns(colour)
        measured = with_measures(df.filter(pickup_year_bounds(pickup, years)), pickup, dropoff, F.year(pickup))
        conds = rule_conditions(pickup, dropoff)
        fails = {r: ~F.coalesce(c, F.lit(False)) for r, c in conds.items()}
        any_fail = None
        for f in fails.values():
            any_fail = f if any_fail is None else any_fail | f
        agg = measured.groupBy("year").agg(
            *[F.sum(f.cast("long")).alias(f"n_{r}") for r, f in fails.items()],
            F.sum(any_fail.cast("long")).alias("n_all"))
        names = [*RULES, "all"]
        stack = ", ".join(f"'{r}', n_{r}" for r in names)
        long_form = agg.select(F.lit(colour).alias("colour"), "year",
                               F.expr(f"stack({len(names)}, {stack}) AS (rule, rejected_rows)"))
        counts = long_form if counts is None else counts.unionByName(long_form)
    grid = spark.createDataFrame(
        [(c, y, r, i) for c in trips for y in years for i, r in enumerate([*RULES, "all"])],
        "colour string, year int, rule string, rule_order int")
    return (grid.join(counts, ["colour", "year", "rule"], "left")
            .select("colour", "year", "rule",
                    F.coalesce("rejected_rows", F.lit(0)).cast("bigint").alias("rejected_rows")))


def cleaned_union(trips: dict[str, DataFrame], years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Cleaned trips of every colour on a common set of columns."""
    out = None
    for colour, df in trips.items():
        pickup, _ = time_columns(colour)
        c = clean(df, colour, years).select(
            F.lit(colour).alias("colour"), F.col(pickup).alias("pickup"), "PULocationID",
            "trip_distance_km", "duration_minute", "speed_kph", "fare_amount")
        out = c if out is None else out.unionByName(c)
    return out


def zone_daily_summary(trips: dict[str, DataFrame], years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Daily demand per pick-up zone: partial aggregation absorbs the busiest zone."""
    c = cleaned_union(trips, years)
    return (c.groupBy("colour", F.to_date("pickup").alias("pickup_date"), "PULocationID")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("trip_distance_km").alias("total_distance_km"),
                 F.avg("duration_minute").alias("avg_duration_minute"),
                 F.avg("speed_kph").alias("avg_speed_kph"),
                 F.sum("fare_amount").cast("double").alias("total_fare")))


def duration_quantiles(cleaned: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile duration per pick-up zone (mergeable sketches)."""
    return (cleaned.groupBy("PULocationID")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.percentile_approx("duration_minute", [0.5, 0.9], accuracy).alias("_q"))
            .select("PULocationID", "trips", F.col("_q")[0].cast("double").alias("p50_duration_minute"),
                    F.col("_q")[1].cast("double").alias("p90_duration_minute")))


def payment_mix(trips: dict[str, DataFrame], years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Per colour, pick-up month and payment type: trips, fares and the share of the month's trips."""
    out = None
    for colour, df in trips.items():
        pickup, _ = time_columns(colour)
        c = clean(df, colour, years).select(
            F.lit(colour).alias("colour"), F.trunc(F.to_date(pickup), "month").alias("month"),
            F.col("payment_type").cast("bigint").alias("payment_type"), "fare_amount", "total_amount")
        out = c if out is None else out.unionByName(c)
    g = (out.groupBy("colour", "month", "payment_type")
         .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").cast("double").alias("total_fare"),
              F.sum("total_amount").cast("double").alias("total_amount")))
    share = F.col("trips") * 100.0 / F.sum("trips").over(Window.partitionBy("colour", "month"))
    return g.withColumn("share_of_trips", share.cast("double"))


def route_times(trips: dict[str, DataFrame], years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Exact travel time quantiles per route and pick-up hour, over cleaned trips of every colour.

    Equal trips are counted first, so a busy route's quantiles are taken
    over its distinct durations.
    """
    out = None
    for colour, df in trips.items():
        pickup, _ = time_columns(colour)
        c = clean(df, colour, years).select("PULocationID", "DOLocationID", F.hour(pickup).alias("pickup_hour"),
                                            "duration_minute", "trip_distance_km")
        out = c if out is None else out.unionByName(c)
    route = ["PULocationID", "DOLocationID", "pickup_hour"]
    counted = out.groupBy(*route, "duration_minute", "trip_distance_km").agg(F.count(F.lit(1)).alias("n"))

    def quantile(c: str, q: float) -> Column:
        return F.percentile(c, q, F.col("n"))

    return counted.groupBy(*route).agg(
        F.sum("n").alias("trips"), quantile("duration_minute", 0.5).alias("median_duration_minute"),
        quantile("duration_minute", 0.9).alias("p90_duration_minute"),
        quantile("trip_distance_km", 0.5).alias("median_distance_km"))


def fleet_peak(trips: dict[str, DataFrame], years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Per colour and clock hour: the most cleaned trips under way at one instant, and their minutes.

    A trip is under way from its pick-up until just before its drop-off.  Trips are cut at full hours, so
    every hour is counted on its own; trips that begin or end at one instant are added up before the hour's
    instants are put in order.  Hours without trips between a colour's first and last are listed with 0.
    """
    slices = None
    for colour, df in trips.items():
        pickup, dropoff = (F.col(c) for c in time_columns(colour))
        c = clean(df, colour, years).select(
            F.lit(colour).alias("colour"), pickup.alias("begin"), dropoff.alias("end"),
            F.explode(F.sequence(_hours(pickup, 0), _hours(dropoff, -1))).alias("hour"))
        slices = c if slices is None else slices.unionByName(c)
    start, next_start = _at_hour(F.col("hour")), _at_hour(F.col("hour") + 1)
    slices = slices.withColumns({"begin": F.greatest("begin", start), "end": F.least("end", next_start)})
    busy = F.timestamp_diff("MICROSECOND", F.col("begin"), F.col("end"))
    changes = (slices.select("colour", "hour", busy.alias("busy"), F.explode(F.array(
        F.struct(F.col("begin").alias("instant"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("instant"), F.lit(-1).alias("change")))).alias("e"))
        .groupBy("colour", "hour", "e.instant")
        .agg(F.sum("e.change").alias("change"), F.sum(F.when(F.col("e.change") > 0, F.col("busy"))).alias("busy")))
    hour = Window.partitionBy("colour", "hour")
    under_way = changes.withColumn("trips", F.sum("change").over(hour.orderBy("instant")))
    peaks = (under_way.withColumn("most", F.max("trips").over(hour)).groupBy("colour", "hour")
             .agg(F.max("trips").alias("peak_trips"), F.min(F.when(F.col("trips") == F.col("most"), F.col("instant"))).alias("peak_from"),
                  (F.sum("busy") / 60_000_000).alias("busy_minutes")))
    hours = slices.groupBy("colour").agg(F.explode(F.sequence(F.min("hour"), F.max("hour"))).alias("hour"))
    return hours.join(peaks, ["colour", "hour"], "left").select(
        "colour", start.alias("hour_start"), F.coalesce("peak_trips", F.lit(0)).cast("bigint").alias("peak_trips"),
        F.coalesce("peak_from", start).alias("peak_from"), F.coalesce("busy_minutes", F.lit(0.0)).alias("busy_minutes"))


def _hours(time: Column, moved: int) -> Column:
    """Full hours from 1970 to a wall-clock time that is moved by some microseconds."""
    return F.floor((microseconds(time) + moved) / HOUR).cast("int")


def _at_hour(hours: Column) -> Column:
    return F.timestamp_add("HOUR", hours, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def training_features(trips: dict[str, DataFrame], years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Every cleaned trip with its duration and what was known at its pick-up about its route and zone.

    Only trips of any colour that had ended by then count: those of the same route within seven
    days, and those that reached the pick-up zone within an hour.
    """
    out = None
    for colour, df in trips.items():
        pickup, dropoff = time_columns(colour)
        c = clean(df, colour, years).select(
            F.lit(colour).alias("colour"), F.col(pickup).alias("pickup_datetime"), F.col("PULocationID").cast("bigint").alias("PULocationID"),
            F.col("DOLocationID").cast("bigint").alias("DOLocationID"), "trip_distance_km", "duration_minute",
            microseconds(pickup).alias("at"), microseconds(dropoff).alias("ended"))
        out = c if out is None else out.unionByName(c)
    ended = out.select("PULocationID", "DOLocationID", F.col("ended").alias("at"), F.lit(1).cast("bigint").alias("route_trips_7d"),
                       F.round(F.col("duration_minute") * 60).cast("bigint").alias("seconds"))
    arrived = ended.select(F.col("DOLocationID").alias("PULocationID"), "at", F.col("route_trips_7d").alias("zone_arrivals_1h"))
    known = with_recent_sums(out.drop("ended"), ended, ["PULocationID", "DOLocationID"], "at", 7 * 24 * HOUR, ["route_trips_7d", "seconds"])
    known = with_recent_sums(known, arrived, ["PULocationID"], "at", HOUR, ["zone_arrivals_1h"])
    mean = F.try_divide(F.col("seconds") / 60.0, F.col("route_trips_7d"))
    return known.select("colour", "pickup_datetime", "PULocationID", "DOLocationID", "trip_distance_km", "duration_minute",
                        "route_trips_7d", mean.alias("route_avg_minute_7d"), "zone_arrivals_1h")
