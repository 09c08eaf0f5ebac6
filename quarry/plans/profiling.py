"""Profiling jobs that span the flights, crashes and traffic tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import epoch_days, ntz_epoch_seconds, parse_crash_date, parse_day_first_date
from quarry.functions.hierarchies import (
    day_name,
    day_period,
    is_weekend,
    month_part,
    quarter_of_month,
    rush_class,
    semester_of_month,
    week_of_month,
)
from quarry.functions.tokens import binary_flag
from quarry.operators import profile
from quarry.sources import load_table


def dimensionality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record and variable counts of the raw flights, crashes and traffic tables."""
    names = ["flights", "crashes", "traffic_counts"]
    return profile.dimensionality({n: load_table(spark, data_dir, n) for n in names})


def variable_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semantic type of every crash and flight column."""
    return profile.union_all(
        [profile.variable_types(load_table(spark, data_dir, n), n) for n in ("crashes", "flights")]
    )


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per column of crashes and flights (null, NaN or UNKNOWN)."""
    return profile.union_all(
        [profile.missing_values(load_table(spark, data_dir, n), n) for n in ("crashes", "flights")]
    )


def candidate_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of crashes and flights with 2 to 20 distinct values."""
    return profile.union_all(
        [profile.candidate_targets(load_table(spark, data_dir, n), n) for n in ("crashes", "flights")]
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts of the crash type and of the cancelled flag."""
    crashes = load_table(spark, data_dir, "crashes")
    flights = load_table(spark, data_dir, "flights")
    return profile.class_balance(
        {"crashes": (crashes, F.col("crash_type")), "flights": (flights, binary_flag(F.col("Cancelled")))}
    )


def calendar_hierarchies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar group labels of every flight (quarter, semester, week of month,
    month part, weekend, day name) and crash (day period, rush class)."""
    none = F.lit(None).cast("string")
    flights = load_table(spark, data_dir, "flights").select(
        F.lit("flights").alias("source"),
        quarter_of_month(F.col("Month")).alias("quarter"),
        semester_of_month(F.col("Month")).alias("semester"),
        week_of_month(F.col("DayofMonth")).alias("week_of_month"),
        month_part(F.col("DayofMonth")).alias("month_part"),
        is_weekend(F.col("DayOfWeek")).alias("weekend"),
        day_name(F.col("DayOfWeek")).alias("day_name"),
        none.alias("day_period"),
        none.alias("rush_class"),
    )
    crashes = load_table(spark, data_dir, "crashes").select(
        F.lit("crashes").alias("source"),
        none.alias("quarter"),
        none.alias("semester"),
        none.alias("week_of_month"),
        none.alias("month_part"),
        F.lit(None).cast("boolean").alias("weekend"),
        none.alias("day_name"),
        day_period(F.col("crash_hour")).alias("day_period"),
        rush_class(F.col("crash_hour")).alias("rush_class"),
    )
    return flights.unionByName(crashes)


def date_to_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash times as epoch seconds and flight dates as epoch days; invalid text gives null."""
    crashes = load_table(spark, data_dir, "crashes").select(
        F.lit("crashes").alias("source"),
        F.col("crash_date").alias("date_text"),
        ntz_epoch_seconds(parse_crash_date(F.col("crash_date"))).alias("crash_epoch"),
        F.lit(None).cast("int").alias("flight_day"),
    )
    flights = load_table(spark, data_dir, "flights").select(
        F.lit("flights").alias("source"),
        F.col("FlightDate").alias("date_text"),
        F.lit(None).cast("long").alias("crash_epoch"),
        epoch_days(parse_day_first_date(F.col("FlightDate"))).alias("flight_day"),
    )
    return crashes.unionByName(flights)
