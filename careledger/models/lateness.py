"""Late drug pickup prediction and risk factor analysis."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    count_if,
    datediff,
    least,
    lit,
    log,
    log1p,
    row_number,
)

from careledger.cohorts.appointments import MIN_DAYS_LATE
from careledger.cohorts.demographics import get_live_patients
from careledger.cohorts.pickups import (
    LOST_AFTER_DAYS,
    pickup_window,
    build_pickup_schedule,
)
from careledger.functions.dates import DateLike, age_years, as_date, day
from careledger.functions.logic import holds
from careledger.functions.text import sex
from careledger.operators.sequences import preceding_frame
from careledger.scope import CALL_LIST_END, REGISTER_END
from careledger.sources.database import Database, Source, open_database
from careledger.sources.delivery import deliver
from careledger.sources.scratch import materialize

_TABLES = ("patient", "encounter", "obs")


def predict_late_pickup(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    trained_on: DateLike = CALL_LIST_END,
    end: DateLike = REGISTER_END,
) -> DataFrame:
    """Predict each pickup's ``risk`` of a return four or more days late, so that reminders can be prioritized.

    Trains a logistic regression on cases whose outcome was known as of ``trained_on`` and saves it under ``model``.
    The saved model then scores pickups after that date, through ``end``. Features use only data available at pickup
    time. ``was_late`` is the observed outcome.
    """
    db = open_database(spark, source, *_TABLES)
    features = _features()
    cases = materialize(
        pickup_cases(db)
        .select(
            "patient_id",
            "pickup_day",
            "due_day",
            "was_late",
            array(*features).alias("features"),
        )
        .filter(col("pickup_day") <= day(end))
    )
    labelled_df = cases.filter(
        col("due_day") <= day(as_date(trained_on) - timedelta(days=MIN_DAYS_LATE - 1))
    )
    # One all-zero example per class acts as a weak prior, keeping the fit finite for clinics with very little history.
    prior_df = spark.range(0, 2, 1, 1).select(
        col("id").alias("label"), array_repeat(lit(0.0), len(features))
    )
    train_df = labelled_df.select(
        col("was_late").cast("long").alias("label"), "features"
    ).union(prior_df)

    with deliver(db, _TABLES, output, "predict_late_pickup", trained_on) as delivery:
        model_path = str(delivery.folder / "model")
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(_with_vectors(train_df))
        model.write().overwrite().save(model_path)
    return _score(cases.filter(col("pickup_day") > day(trained_on)), model_path)


def score_late_pickups(
    spark: SparkSession, source: Source, model_path: str, start: DateLike, end: DateLike
) -> DataFrame:
    """Score pickups from ``start`` through ``end`` with a model saved by :func:`predict_late_pickup`."""
    cases = pickup_cases(open_database(spark, source, *_TABLES)).withColumn(
        "features", array(*_features())
    )
    return _score(
        cases.filter(col("pickup_day").between(day(start), day(end))), model_path
    )


def lateness_risk_factors(
    spark: SparkSession, source: Source, end: DateLike = REGISTER_END
) -> DataFrame:
    """Estimate mutually adjusted odds ratios of a late return for male sex, ages 15 to 24 and first pickups.

    Fits an unregularized logistic regression on all cases due by ``end``. With three binary terms, the total and late
    counts for the eight combinations are sufficient statistics, so the fit needs only one pass over the data.
    """
    db = open_database(spark, source, *_TABLES)
    terms = {"intercept": lit(True), **_risk_factors()}
    cases = pickup_cases(db).filter(col("due_day") <= day(end))
    group_counts = (
        cases.groupBy(
            array(*(term.cast("int") for term in terms.values())).alias("terms")
        )
        .agg(count("*").alias("n_cases"), count_if("was_late").alias("n_late"))
        .collect()
    )
    design_matrix = np.array(
        [row.terms for row in group_counts], dtype=np.int64
    ).reshape(-1, len(terms))
    n_cases, n_late = (
        np.array([row[name] for row in group_counts], dtype=np.int64)
        for name in ("n_cases", "n_late")
    )
    odds_ratios = np.exp(_fit_logistic(design_matrix, n_cases, n_late))
    summary = pa.table(
        {
            "term": list(terms),
            "n_cases": n_cases @ design_matrix,
            "odds_ratio": odds_ratios,
        }
    )
    return spark.createDataFrame(summary)


def pickup_cases(db: Database) -> DataFrame:
    """Return live patients' pickup days that have a later due date. ``was_late`` flags a late or missing return."""
    schedule = build_pickup_schedule(db).withColumn(
        "pickup_number", row_number().over(pickup_window())
    )
    days_late = datediff("next_pickup_day", "due_day")
    return (
        schedule.filter(col("due_day") > col("pickup_day"))
        .withColumns(
            {"days_late": days_late, "was_late": ~holds(days_late < MIN_DAYS_LATE)}
        )
        .join(get_live_patients(db), "patient_id")
    )


def _risk_factors() -> dict[str, Column]:
    return {
        "male": sex("gender") == "M",
        "age_15_24": holds(age_years("birthdate", "pickup_day").between(15, 24)),
        "first_pickup": col("pickup_number") == 1,
    }


def _features() -> list[Column]:
    """Build point-in-time features for a pickup. All earlier outcomes are known, since the patient has returned."""
    history_window = preceding_frame(pickup_window())
    recent_window = pickup_window().rowsBetween(-3, -1)
    n_previous = count("*").over(history_window)
    n_late = count_if("was_late").over(history_window)
    log_odds = log((n_late + 1) / (n_previous - n_late + 3))
    features = [
        *_risk_factors().values(),
        log_odds,
        log_odds * n_previous / (n_previous + 10),
        count_if("was_late").over(recent_window),
        count_if(col("days_late") > LOST_AFTER_DAYS).over(history_window)
        / (n_previous + 3),
        log1p(n_previous),
        log(least(datediff("due_day", "pickup_day"), lit(365))),
        datediff("due_day", "pickup_day") > 365,
    ]
    return [feature.cast("double") for feature in features]


def _with_vectors(cases: DataFrame) -> DataFrame:
    return cases.withColumn("features", array_to_vector(col("features")))


def _score(cases: DataFrame, model_path: str) -> DataFrame:
    predictions = LogisticRegressionModel.load(model_path).transform(
        _with_vectors(cases)
    )
    return predictions.select(
        "patient_id",
        "pickup_day",
        "was_late",
        vector_to_array(col("probability"))[1].alias("risk"),
    )


def _fit_logistic(
    design_matrix: np.ndarray, n_cases: np.ndarray, n_events: np.ndarray
) -> np.ndarray:
    """Fit maximum-likelihood coefficients to grouped data using Newton's method. A term with no variation gets 0."""
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probs = (1 + np.tanh(design_matrix @ coefficients / 2)) / 2
        fisher_information = design_matrix.T @ (
            design_matrix * (n_cases * probs * (1 - probs))[:, None]
        )
        step = (
            np.linalg.pinv(fisher_information)
            @ design_matrix.T
            @ (n_events - n_cases * probs)
        )
        coefficients += step
        if np.abs(step).max() < 1e-12:
            break
    return coefficients
