"""Test approximate aggregations and sampling against exact results."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    desc,
    least,
    lit,
    make_dt_interval,
    pmod,
    when,
    xxhash64,
)

from careledger import Database
from careledger.analytics.estimates import (
    approx_facility_overlap,
    approx_heavy_records,
    approx_lateness_quantiles,
    approx_patients_seen,
)
from careledger.analytics.sampling import chart_review_sample
from careledger.definitions import sql_definition
from careledger.sources.schemas import SCHEMAS
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory) -> str:
    """Write synthetic pickups with patient cardinality far above the sketch size and a few heavy hitters."""
    folder = tmp_path_factory.mktemp("large")
    row_id = col("id")
    heavy_hitter_id = (
        when(row_id % 100 < 2, row_id % 100)
        .when(row_id % 250 == 7, 2)
        .when(row_id % 3 == 0, 3)
    )
    patient_id = coalesce(heavy_hitter_id, pmod(xxhash64("id"), lit(90_000)))
    pickup_time = date_add(lit("2018-01-01"), pmod(F.hash("id"), lit(90))).cast(
        "timestamp_ntz"
    )
    pickups_df = spark.range(300_000).withColumns(
        {
            "encounter_id": row_id,
            "patient_id": patient_id,
            "person_id": patient_id,
            "encounter_type": lit(18),
            "concept_id": lit(5096),
            "encounter_datetime": pickup_time,
            "value_datetime": pickup_time
            + make_dt_interval(pmod(F.hash(-row_id), lit(700))),
            "location_id": least(pmod(F.hash(row_id + 1), lit(12)), lit(6)),
            "voided": lit(0),
        }
    )
    for name in ("encounter", "obs"):
        pickups_df.to(SCHEMAS[name]).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(params=["sample", "awkward", "large"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_results(folder: str, sql: str, n_keys: int) -> dict:
    rows = [tuple(row.values()) for row in run_sql(folder, sql).to_pylist()]
    return {row[:n_keys]: row[n_keys:] for row in rows}


def test_patients_seen_estimates_are_within_tolerance(spark, folder):
    exact = query_exact_results(
        folder,
        """SELECT location_id, date_trunc('month', encounter_datetime)::DATE AS month,
                  count(*), count(DISTINCT patient_id)
           FROM encounter WHERE voided = 0 AND location_id IS NOT NULL AND encounter_datetime IS NOT NULL
           GROUP BY CUBE (location_id, month)""",
        n_keys=2,
    )
    actual = {row[:2]: row[2:] for row in approx_patients_seen(spark, folder).collect()}
    assert {key: counts[0] for key, counts in actual.items()} == {
        key: counts[0] for key, counts in exact.items()
    }
    errors = [
        (abs(actual[key][1] - n_patients), n_patients)
        for key, (_, n_patients) in exact.items()
    ]
    assert (
        np.mean([error <= max(1, 0.05 * n_patients) for error, n_patients in errors])
        >= 0.95
    )
    assert all(error <= max(3, 0.15 * n_patients) for error, n_patients in errors)


def test_facility_overlap_estimates_are_within_tolerance(spark, folder):
    sql = "SELECT location_id, list(patient_id) FROM encounter WHERE voided = 0 AND location_id IS NOT NULL GROUP BY 1"
    patients = {
        facility: set(ids)
        for (facility,), (ids,) in query_exact_results(folder, sql, n_keys=1).items()
    }
    rows = approx_facility_overlap(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(patients), 2))
    within_tolerance = []
    for left, right, n_either, n_both in rows:
        exact_union = len(patients[left] | patients[right])
        exact_intersection = len(patients[left] & patients[right])
        assert 0 <= n_both <= n_either
        within_tolerance.append(
            abs(n_either - exact_union) <= max(1, 0.05 * exact_union)
            and abs(n_both - exact_intersection)
            <= exact_union / 1000 + 0.05 * math.sqrt(exact_intersection * exact_union)
        )
    assert np.mean(within_tolerance) >= 0.95


@pytest.mark.parametrize("job", [approx_patients_seen, approx_facility_overlap])
def test_estimates_are_invariant_to_duplicates_and_row_order(spark, large, job):
    encounters_df = Database(spark, large).table("encounter")
    duplicated_db = Database(
        spark,
        overrides={"encounter": encounters_df.union(encounters_df).repartition(5)},
    )
    assert_same_rows(
        job(spark, duplicated_db).drop("n_encounters"),
        job(spark, large).drop("n_encounters"),
    )


def test_heavy_hitters_are_detected_within_error_bounds(spark, folder):
    exact = query_exact_results(
        folder,
        """SELECT location_id, person_id, count(*), (sum(count(*)) OVER (PARTITION BY location_id))::BIGINT
           FROM obs WHERE voided = 0 AND location_id IS NOT NULL GROUP BY location_id, person_id""",
        n_keys=2,
    )
    actual = {row[:2]: row[2:] for row in approx_heavy_records(spark, folder).collect()}
    assert actual.keys() >= {
        key
        for key, (n_patient_rows, total) in exact.items()
        if n_patient_rows >= total / 100
    }
    for key, (estimate, n_facility_rows) in actual.items():
        n_patient_rows, total = exact[key]
        assert n_facility_rows == total
        assert n_patient_rows >= total / 200 >= abs(estimate - n_patient_rows)


def test_lateness_quantiles_are_within_rank_error_bounds(spark, folder):
    exact = query_exact_results(
        folder,
        f"""SELECT location_id, list(days_late) FROM (
                SELECT location_id, lead(pickup_day) OVER (PARTITION BY patient_id, location_id ORDER BY pickup_day)
                       - max(due_at)::DATE AS days_late
                FROM ({sql_definition("dated_pickups")}) WHERE location_id IS NOT NULL
                GROUP BY patient_id, location_id, pickup_day
            ) WHERE days_late IS NOT NULL GROUP BY ROLLUP (location_id)""",
        n_keys=1,
    )
    rows = approx_lateness_quantiles(spark, folder).collect()
    assert {row[:1] for row in rows} == exact.keys()
    for row in rows:
        days_late = np.array(exact[row[:1]][0])
        assert row.n_returns == len(days_late)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in days_late
            assert (
                (days_late < estimate).mean() - 0.005
                <= quantile
                <= (days_late <= estimate).mean() + 0.005
            )


@pytest.mark.parametrize("folder", ["sample", "awkward"], indirect=True)
def test_sample_is_complete_weighted_and_reproducible(spark, crowded_spark, folder):
    eligible = query_exact_results(
        folder,
        f"""SELECT location_id, list(DISTINCT patient_id) FROM ({sql_definition("live_forms")})
            WHERE encounter_type = 18 AND encounter_datetime BETWEEN '2017-07-21' AND '2018-06-20'
              AND location_id IS NOT NULL GROUP BY 1""",
        n_keys=1,
    )
    sample_table = chart_review_sample(spark, folder, seed=5, sample_size=10).toArrow()
    rows = sample_table.to_pylist()
    expected_sizes = {
        facility: min(10, len(ids)) for (facility,), (ids,) in eligible.items()
    }
    assert Counter(row["location_id"] for row in rows) == expected_sizes
    for (facility,), (ids,) in eligible.items():
        stratum = [row for row in rows if row["location_id"] == facility]
        assert sorted(row["draw"] for row in stratum) == list(
            range(1, len(stratum) + 1)
        )
        assert len({row["patient_id"] for row in stratum} & set(ids)) == len(stratum)
        assert {(row["n_eligible"], row["weight"]) for row in stratum} == {
            (len(ids), len(ids) / len(stratum))
        }

    db = Database(crowded_spark, folder)
    reordered_db = db.replace(
        encounter=db.table("encounter").orderBy(desc("encounter_id"))
    )
    assert_same_rows(
        chart_review_sample(crowded_spark, reordered_db, seed=5, sample_size=10),
        sample_table,
    )
    other_seed_rows = chart_review_sample(
        spark, folder, seed=6, sample_size=10
    ).collect()
    assert {row.patient_id for row in other_seed_rows} != {
        row["patient_id"] for row in rows
    }


def test_sample_is_not_biased_by_patient_id_or_visit_frequency(spark, large):
    patients_df = spark.range(90_000).select(
        col("id").alias("patient_id"), lit(0).alias("voided")
    )
    db = Database(spark, large, {"patient": patients_df.to(SCHEMAS["patient"])})
    ids = np.array(
        [
            row.patient_id
            for row in chart_review_sample(spark, db, sample_size=1500).collect()
        ]
    )
    assert np.histogram(ids, bins=5, range=(0, 90_000))[0] / len(ids) == pytest.approx(
        [0.2] * 5, abs=0.02
    )
    assert (ids < 4).sum() < 10
