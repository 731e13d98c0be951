"""Weekly patient demand forecasts for each pharmacy."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    stddev_pop,
)

from careledger.cohorts.forms import PATIENT_FACILITY_KEY
from careledger.cohorts.pickups import build_pickup_schedule, get_pickups
from careledger.functions.dates import DateLike, as_date, day
from careledger.functions.logic import holds, sum_if
from careledger.operators.grouping import count_by
from careledger.sources.database import Database, Source, open_database
from careledger.sources.parallel import run_concurrently
from careledger.sources.scratch import materialize

# The model trains on rolling-origin backtests from earlier Mondays. These set their number and spacing.
_N_BACKTESTS = 8
_WEEKS_BETWEEN_BACKTESTS = 3

# Lookback windows for mean weekly demand before the forecast origin.
_LEVEL_WINDOW_WEEKS = {"recent_level": 12, "half_year_level": 26}
# Counts of appointments open at the origin, as name: (is projected, weeks from due date to target week). A projected
# due date is one that would be assigned at a future visit if the patient receives the same days' supply.
_BOOKING_FEATURES = {
    "due_that_week": (False, 0),
    "due_week_before": (False, 1),
    "due_week_after": (False, -1),
    "due_again_that_week": (True, 0),
    "due_again_week_before": (True, 1),
    "due_again_week_after": (True, -1),
}
_REFILLS_AHEAD = 4
_FORECAST_KEYS = ["location_id", "origin", "week"]


def forecast_pharmacy_demand(
    spark: SparkSession,
    source: Source,
    first_week: DateLike = "2018-06-18",
    weeks: int = 12,
) -> DataFrame:
    """Forecast each facility's weekly number of patients collecting drugs, starting from ``first_week`` (a Monday).

    The baseline is the facility's recent mean demand, adjusted for open next-pickup appointments and their projected
    refills. The adjustment comes from a single regression fitted on earlier weeks across all facilities. Data from
    ``first_week`` onwards is used only to report ``actual`` demand.
    """
    db = open_database(spark, source, "encounter", "obs")
    start_date = as_date(first_week)
    if start_date.weekday():
        raise ValueError(f"weeks start on Monday, and {start_date} is not one")
    # Weeks are indexed from first_week. An origin is a forecast's first week: 0, or negative for a backtest.
    origins = [0, *(-weeks - _WEEKS_BETWEEN_BACKTESTS * i for i in range(_N_BACKTESTS))]
    demand, bookings = run_concurrently(
        spark,
        lambda: materialize(_weekly_demand(db, start_date, weeks)),
        lambda: materialize(_bookings(db, start_date, origins, weeks)),
    )
    features_df = materialize(
        _levels(demand, origins)
        .withColumn("week", explode(sequence("origin", col("origin") + weeks - 1)))
        .join(demand, ["location_id", "week"], "left")
        .join(bookings, _FORECAST_KEYS, "left")
        .fillna(0)
    )
    forecast = greatest(
        col("recent_level") + _fit_correction(features_df.filter(col("origin") < 0)),
        lit(0.0),
    )
    return features_df.filter(col("origin") == 0).select(
        "location_id",
        date_add(day(start_date), col("week") * 7).alias("week_start"),
        "actual",
        forecast.alias("forecast"),
    )


def _week_index(column: Column | str, start_date: date) -> Column:
    return floor(datediff(column, day(start_date)) / 7).cast("int")


def _weekly_demand(db: Database, start_date: date, weeks: int) -> DataFrame:
    """Count distinct patients per facility and week as ``actual``."""
    pickups = get_pickups(db, start_date + timedelta(weeks=weeks, days=-1)).filter(
        col("location_id").isNotNull()
    )
    by_week = pickups.groupBy(
        "location_id", _week_index("pickup_day", start_date).alias("week")
    )
    return by_week.agg(count_distinct("patient_id").alias("actual"))


def _levels(demand: DataFrame, origins: list[int]) -> DataFrame:
    """Compute trailing mean weekly demand at each origin, for facilities with any prior demand."""
    weeks_ago = col("origin") - col("week")
    history = demand.withColumn("origin", explode(lit(origins))).filter(weeks_ago > 0)
    return history.groupBy("location_id", "origin").agg(
        *(
            (sum_if(weeks_ago <= lookback, "actual") / lookback).alias(name)
            for name, lookback in _LEVEL_WINDOW_WEEKS.items()
        )
    )


def _bookings(
    db: Database, start_date: date, origins: list[int], weeks: int
) -> DataFrame:
    """Count open appointments and projected refills as of each origin, per facility and target week."""
    origin_day = date_add(day(start_date), col("origin") * 7)
    days_supply = datediff("due_day", "pickup_day")
    is_open = (col("pickup_day") < origin_day) & ~holds(
        col("next_pickup_day") < origin_day
    )
    expected_pickups = (
        build_pickup_schedule(db, start_date - timedelta(days=1), PATIENT_FACILITY_KEY)
        .filter(col("location_id").isNotNull() & (days_supply > 0))
        .withColumn("origin", explode(lit(origins)))
        .filter(is_open & (col("due_day") >= date_sub(origin_day, 14)))
        .withColumn("refill", explode(sequence(lit(0), lit(_REFILLS_AHEAD))))
        .select(
            "location_id",
            "origin",
            (col("refill") > 0).alias("is_later"),
            _week_index(
                date_add("due_day", col("refill") * days_supply), start_date
            ).alias("due_week"),
        )
    )
    weeks_after_due = col("week") - col("due_week")
    return (
        count_by(
            expected_pickups.filter(col("due_week") <= col("origin") + weeks),
            expected_pickups.columns,
            "n",
        )
        .withColumn("week", explode(sequence(col("due_week") - 1, col("due_week") + 1)))
        .groupBy(*_FORECAST_KEYS)
        .agg(
            *(
                sum_if(
                    (col("is_later") == is_projected) & (weeks_after_due == offset), "n"
                ).alias(name)
                for name, (is_projected, offset) in _BOOKING_FEATURES.items()
            )
        )
    )


def _fit_correction(backtest_df: DataFrame) -> Column:
    """Fit an additive correction to ``recent_level``. Regularization shrinks it towards 0 when data is scarce."""
    feature_cols = [*_LEVEL_WINDOW_WEEKS, *_BOOKING_FEATURES]
    train_df = backtest_df.withColumn("label", col("actual") - col("recent_level"))
    n_pickups, label_stddev = train_df.agg(F.sum("actual"), stddev_pop("label")).first()
    if not n_pickups or not label_stddev:
        return lit(0.0)
    # A count's variance is roughly its mean. Inverse-variance weights keep the largest facility from dominating.
    weighted_df = train_df.withColumn("weight", 1 / (col("half_year_level") + 1))
    regression = LinearRegression(
        weightCol="weight", fitIntercept=False, regParam=10 / n_pickups, solver="normal"
    )
    model = regression.fit(
        VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
            weighted_df
        )
    )
    return sum(
        float(coef) * col(name)
        for coef, name in zip(model.coefficients, feature_cols, strict=True)
    )
