"""Trip jobs, each a function of ``(spark, data_dir)``; inputs are ``yellow_trips`` and ``green_trips``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.plans.trips import cleaning, model, reports
from rivulet.session import run_dir
from rivulet.sinks.tables import write_table
from rivulet.sources import read_table

COLOURS = ("yellow", "green")


def _trips(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {"yellow": read_table(spark, data_dir, "yellow_trips"),
            "green": read_table(spark, data_dir, "green_trips")}


def clean_trips(spark: SparkSession, data_dir: str, colour: str) -> DataFrame:
    raw = read_table(spark, data_dir, f"{colour}_trips")
    run = cleaning.clean_and_write(raw, colour, run_dir(spark, f"clean_trips_{colour}"))
    return cleaning.read_cleaned(spark, run, [*raw.columns, *cleaning.ADDED_COLUMNS])


def clean_trips_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green trips of 2021 and 2022 with measures, after the six plausibility rules."""
    return clean_trips(spark, data_dir, "green")


def clean_trips_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips of 2021 and 2022 with measures, after the six plausibility rules."""
    return clean_trips(spark, data_dir, "yellow")


def trip_input_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per colour: raw rows, pick-up time range and total distance."""
    return reports.input_profile(_trips(spark, data_dir))


def trip_rule_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each rule rejects per colour and year."""
    return reports.rule_rejections(spark, _trips(spark, data_dir))


def trip_zone_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand per pick-up zone from cleaned trips of both colours."""
    return reports.zone_daily_summary(_trips(spark, data_dir))


def trip_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips, fares and trip share per payment type and colour, from cleaned trips."""
    return reports.payment_mix(_trips(spark, data_dir))


def trip_route_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel times between taxi zones by hour of day, from cleaned trips of both colours."""
    return reports.route_times(_trips(spark, data_dir))


def trip_fleet_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most trips under way at once in every hour, per colour, to size the fleet."""
    return reports.fleet_peak(_trips(spark, data_dir))


def trip_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training table for travel-time models, written and read back: nothing in it was unknown at the pick-up."""
    path = f"{run_dir(spark, 'trip_training_features')}/features"
    write_table(reports.training_features(_trips(spark, data_dir)), path)
    return spark.read.parquet(path)


def trip_duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile duration per pick-up zone (yellow)."""
    cleaned = cleaning.clean(read_table(spark, data_dir, "yellow_trips"), "yellow")
    return reports.duration_quantiles(cleaned)


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration model trained on cleaned 2021 yellow trips, evaluated on 2022."""
    cleaned = cleaning.clean(read_table(spark, data_dir, "yellow_trips"), "yellow")
    pickup, _ = cleaning.time_columns("yellow")
    return model.train_and_evaluate(cleaned, pickup, f"{run_dir(spark, 'trip_duration_model')}/model")


def trip_metrics(spark: SparkSession, data_dir: str, colours: Sequence[str] = COLOURS) -> DataFrame:
    """Every trip with its colour and the five derived measures, before any rule."""
    return _measured(spark, data_dir, colours)


def passing_rule(spark: SparkSession, data_dir: str, rule: str, colours: Sequence[str] = COLOURS,
                 years: Sequence[int] = cleaning.DEFAULT_YEARS) -> DataFrame:
    """Trips that pass one plausibility rule (NULL fails); only the rule ``year`` looks at ``years``."""
    return _measured(spark, data_dir, colours, rule, years)


def _measured(spark: SparkSession, data_dir: str, colours: Sequence[str], rule: str | None = None,
              years: Sequence[int] = ()) -> DataFrame:
    """Trips of all colours with their measures; columns that a colour lacks are NULL."""
    out = None
    for colour in colours:
        pickup, dropoff = cleaning.time_columns(colour)
        raw = read_table(spark, data_dir, f"{colour}_trips").select(F.lit(colour).alias("colour"), "*")
        trips = cleaning.with_measures(raw, pickup, dropoff, F.year(pickup))
        if rule:
            trips = trips.filter(cleaning.rule_conditions(pickup, dropoff)[rule])
        if rule == "year":
            trips = trips.filter(cleaning.pickup_year_bounds(pickup, years))
        out = trips if out is None else out.unionByName(trips, allowMissingColumns=True)
    return out


def filter_trip_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose drop-off is strictly after the pick-up."""
    return passing_rule(spark, data_dir, "order")


def filter_trip_year(spark: SparkSession, data_dir: str,
                     years: Sequence[int] = cleaning.DEFAULT_YEARS) -> DataFrame:
    """Trips picked up in ``years`` whose drop-off lies from the pick-up year through 1 January of the next."""
    return passing_rule(spark, data_dir, "year", years=years)


def filter_trip_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with 0 < km/h <= 100."""
    return passing_rule(spark, data_dir, "speed")


def filter_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of 2 to 180 minutes."""
    return passing_rule(spark, data_dir, "duration")


def filter_trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of 0.3 to 100 km."""
    return passing_rule(spark, data_dir, "distance")


def filter_trip_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with no passenger count or 0 to 6 passengers."""
    return passing_rule(spark, data_dir, "passengers")
