"""Test models against held-out data, ground truth or optimality conditions."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from careledger import Database
from careledger.definitions import sql_definition
from careledger.identity.linkage import learned_record_linkage
from careledger.models.demand import forecast_pharmacy_demand
from careledger.models.lateness import (
    lateness_risk_factors,
    predict_late_pickup,
    score_late_pickups,
)
from careledger.models.segments import PICKUP_GAP_FEATURES, attendance_segments
from tests.support import (
    ClinicBuilder,
    assert_matches_definition,
    assert_same_rows,
    run_sql,
    write_tables,
)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_positives = labels.sum()
    return (scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (~labels).sum()
    )


def pickup_cases(folder: str) -> pd.DataFrame:
    return (
        run_sql(folder, sql_definition("pickup_cases"))
        .to_pandas()
        .sort_values(["patient_id", "pickup_day"])
    )


def test_risk_model_beats_patient_history_baseline_without_leakage(
    spark, sample, tmp_path
):
    scored_df = predict_late_pickup(spark, sample, str(tmp_path))
    cases = pickup_cases(sample)
    was_late = cases.was_late.astype(int)
    prior_late_count = was_late.groupby(cases.patient_id).cumsum() - was_late
    cases["baseline"] = (
        prior_late_count / cases.groupby("patient_id").cumcount()
    ).fillna(0)
    held_out = cases[cases.pickup_day.between(date(2018, 6, 21), date(2018, 12, 20))]
    merged = held_out.merge(
        scored_df.toArrow().to_pandas(),
        on=["patient_id", "pickup_day", "was_late"],
        how="outer",
    )
    assert len(merged) == len(held_out) > 1000
    assert merged.risk.between(0, 1).all()
    assert area_under_curve(merged.risk, merged.was_late) > area_under_curve(
        merged.baseline, merged.was_late
    )
    assert merged.risk.mean() == pytest.approx(merged.was_late.mean(), abs=0.05)

    db = Database(spark, sample)
    truncated_db = db.replace(
        encounter=db.table("encounter").where("encounter_datetime < '2018-09-01'")
    )
    rescored_df = score_late_pickups(
        spark, truncated_db, str(tmp_path / "model"), "2018-06-21", "2018-08-31"
    )
    assert_same_rows(
        rescored_df.drop("was_late"),
        scored_df.where("pickup_day < '2018-09-01'").drop("was_late"),
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_odds_ratios_maximise_the_likelihood(request, spark, tables):
    folder = request.getfixturevalue(tables)
    fit = lateness_risk_factors(spark, folder).toArrow().to_pandas()
    cases = pickup_cases(folder).assign(intercept=True)
    cases = cases[cases.due_day <= date(2018, 12, 20)]
    design_matrix = cases[fit.term].to_numpy(dtype=float)
    assert list(fit.n_cases) == list(design_matrix.sum(axis=0))
    probabilities = 1 / (1 + np.exp(-design_matrix @ np.log(fit.odds_ratio)))
    assert design_matrix.T @ (cases.was_late - probabilities) == pytest.approx(
        np.zeros(4), abs=1e-6
    )


def test_forecast_beats_recent_mean_baseline_without_leakage(spark, sample):
    forecast_df = forecast_pharmacy_demand(spark, sample)
    assert_matches_definition(forecast_df.drop("forecast"), sample, "weekly_demand")
    baseline_sql = """SELECT location_id,
                       count(DISTINCT (patient_id, date_trunc('week', encounter_datetime))) / 12 AS baseline
                FROM encounter WHERE voided = 0 AND encounter_type = 18
                AND encounter_datetime >= '2018-03-26' AND encounter_datetime < '2018-06-18' GROUP BY 1"""
    merged = (
        forecast_df.toArrow()
        .to_pandas()
        .merge(run_sql(sample, baseline_sql).to_pandas(), how="left")
        .fillna({"baseline": 0})
    )
    assert (merged.forecast >= 0).all()
    assert (merged.forecast - merged.actual).abs().sum() < (
        merged.baseline - merged.actual
    ).abs().sum()

    db = Database(spark, sample)
    truncated_db = db.replace(
        encounter=db.table("encounter").where("encounter_datetime < '2018-06-18'")
    )
    assert_same_rows(
        forecast_pharmacy_demand(spark, truncated_db).drop("actual"),
        forecast_df.drop("actual"),
    )


def test_segmentation_converges_to_compact_clusters(spark, sample):
    segments_df = attendance_segments(spark, sample)
    assert_matches_definition(segments_df.drop("segment"), sample, "pickup_rhythms")
    pdf = segments_df.toArrow().to_pandas()
    points = (
        (pdf[list(PICKUP_GAP_FEATURES)] - pdf[list(PICKUP_GAP_FEATURES)].mean())
        / pdf[list(PICKUP_GAP_FEATURES)].std(ddof=0)
    ).to_numpy()
    centroids = np.array(
        [points[pdf.segment == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((points[:, None, :] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(pdf)), pdf.segment].sum()
        <= (points**2).sum() / 2
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


def test_risk_model_scores_every_pickup_in_edge_case_data(spark, awkward):
    scored_df = predict_late_pickup(spark, awkward)
    cases_sql = f"FROM ({sql_definition('pickup_cases')}) WHERE pickup_day BETWEEN '2018-06-21' AND '2018-12-20'"
    assert_same_rows(
        scored_df.drop("risk"),
        run_sql(awkward, f"SELECT patient_id, pickup_day, was_late {cases_sql}"),
    )
    assert all(0 <= row.risk <= 1 for row in scored_df.collect())


def test_forecast_and_segments_are_valid_on_edge_case_data(spark, awkward):
    forecast_df = forecast_pharmacy_demand(spark, awkward)
    segments_df = attendance_segments(spark, awkward)
    assert_matches_definition(forecast_df.drop("forecast"), awkward, "weekly_demand")
    assert all(0 <= row.forecast < np.inf for row in forecast_df.collect())
    assert_matches_definition(segments_df.drop("segment"), awkward, "pickup_rhythms")
    assert {row.segment for row in segments_df.collect()} <= set(range(4))


@pytest.mark.parametrize(
    "job",
    [
        predict_late_pickup,
        forecast_pharmacy_demand,
        attendance_segments,
        learned_record_linkage,
    ],
)
def test_empty_tables_give_empty_results(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).isEmpty()


def test_models_handle_new_clinic_with_single_patient(spark, tmp_path):
    clinic = ClinicBuilder(418)
    patient_id = clinic.patient()
    for week in range(4):
        pickup_date = date(2018, 6, 14) + timedelta(weeks=week)
        clinic.pickup(
            patient_id, str(pickup_date), str(pickup_date + timedelta(weeks=1))
        )
    folder = clinic.write(tmp_path)
    assert [tuple(row) for row in attendance_segments(spark, folder).collect()] == [
        (patient_id, 7, 0, 0, 0)
    ]
    assert [row.risk for row in predict_late_pickup(spark, folder).collect()] == [
        0.5
    ] * 3
    assert {
        row.forecast for row in forecast_pharmacy_demand(spark, folder).collect()
    } == {1 / 12}
