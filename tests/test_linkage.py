"""Test record linkage and the threshold join against ground truth and brute-force pair scoring."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import combinations

import pyarrow as pa

from careledger import Database
from careledger.identity.comparison import CLOSE, SAME
from careledger.identity.linkage import Linker, learned_record_linkage
from careledger.operators.threshold_join import ThresholdJoin
from tests.support import (
    ClinicBuilder,
    assert_same_rows,
    count_total_shuffled_rows,
    run_sql,
    collect_sorted_tuples,
)


class PopulationBuilder:
    """Generate synthetic patients with phone numbers and identifiers."""

    def __init__(self, n_words: int) -> None:
        self.draw = random.Random(0)
        self.clinic = ClinicBuilder(418)
        self._words = [
            "".join(self.draw.choices("abcdefghijklmnop", k=7)) for _ in range(n_words)
        ]

    def stranger(self) -> dict:
        rng = self.draw
        sampled_words = rng.choices(
            self._words, [1 / (rank + 5) for rank in range(len(self._words))], k=4
        )
        text_fields = dict(zip(("given", "family", "district", "area"), sampled_words))
        birthdate = date(1950, 1, 1) + timedelta(rng.randrange(20_000))
        birthdate = (
            birthdate.replace(month=1, day=1) if rng.random() < 0.15 else birthdate
        )
        return {
            **text_fields,
            "born": birthdate,
            "sex": rng.choice("FM"),
            "phone": rng.random(),
            "number": rng.random(),
        }

    def record(self, person: dict) -> int:
        clinic = self.clinic
        patient_id = clinic.patient(gender=person["sex"], birthdate=person["born"])
        clinic.add(
            "person_name",
            person_id=patient_id,
            given_name=person["given"],
            family_name=person["family"],
        )
        clinic.add(
            "person_address",
            person_id=patient_id,
            county_district=person["district"],
            address5=person["area"],
        )
        clinic.add(
            "person_attribute",
            person_id=patient_id,
            person_attribute_type_id=9,
            value=str(person["phone"]),
        )
        clinic.add(
            "patient_identifier",
            patient_id=patient_id,
            identifier_type=2,
            identifier=str(person["number"]),
        )
        return patient_id


def collect_joined_pairs(
    spark, records: list[tuple], gains: list[float], threshold: float, small_block: int
) -> set[tuple]:
    """Return the threshold join's pairs for records with one nullable value per field. A mismatch scores -2."""
    tokens = [
        {
            "id": record_id,
            "slot": field,
            "key": value,
            "gain": gains[field],
            "present": presence_mask,
        }
        for record_id, values in enumerate(records)
        if (
            presence_mask := sum(
                1 << field for field, value in enumerate(values) if value is not None
            )
        )
        for field, value in enumerate(values)
        if value is not None
    ]
    df = spark.createDataFrame(
        pa.Table.from_pylist(tokens),
        "id long, slot int, key long, gain double, present int",
    )
    join = ThresholdJoin(range(len(gains)), [-2.0] * len(gains), small_block)
    return set(collect_sorted_tuples(join.pairs(df, threshold), "id", "other_id"))


def test_threshold_join_finds_all_pairs_meeting_threshold(spark):
    rng = random.Random(0)
    gains = [6.0, 4.0, 3.0, 1.0]
    records = [
        tuple(rng.choice([None, 0, rng.randrange(size)]) for size in (30, 9, 4, 2))
        for _ in range(250)
    ]

    def score_pair(left: tuple, right: tuple) -> float:
        return sum(
            gain if a == b else -2
            for a, b, gain in zip(left, right, gains)
            if None not in (a, b)
        )

    expected = {
        pair
        for pair in combinations(range(250), 2)
        if score_pair(records[pair[0]], records[pair[1]]) >= 7
    }
    actual = collect_joined_pairs(spark, records, gains, threshold=7, small_block=3)
    assert expected <= actual
    assert len(actual) < 1.2 * len(expected)


def test_threshold_join_prunes_large_block_pairs_that_mismatch_puts_below_threshold(
    spark,
):
    # All records share the first two values. The third is unique, and null in one record.
    records = [(0, 0, None), *((0, 0, i) for i in range(4000))]
    assert collect_joined_pairs(spark, records, [5.0, 5.0, 5.0], 9, 8) == {
        (0, other_id) for other_id in range(1, 4001)
    }


def test_large_block_is_not_reshuffled_per_shared_value(crowded_spark, written):
    records = [(0, 0, 0, i // 2) for i in range(2000)]
    assert collect_joined_pairs(crowded_spark, records, [5.0] * 4, 19, 8) == {
        (i, i + 1) for i in range(0, 2000, 2)
    }
    assert 0 < count_total_shuffled_rows(written.values(), "block") < 2.5 * len(records)


def test_links_match_brute_force_scoring(spark, tmp_path):
    population = PopulationBuilder(n_words=14)
    for index in range(170):
        person = population.stranger() | (
            {"phone": "the clinic's own, 123"} if index % 3 == 0 else {}
        )
        for _ in range(12 if index == 3 else population.draw.choice([1, 1, 2])):
            typos = {"given": person["given"][1:], "family": f"x{person['family']}"}
            variants = [
                typos,
                {"born": person["born"] + timedelta(9)},
                population.stranger(),
                dict.fromkeys(person),
            ]
            overrides = {
                k: v
                for variant in variants
                for k, v in variant.items()
                if population.draw.random() < 0.1
            }
            population.record(person | overrides | {"number": population.draw.random()})

    linker = Linker.untrained(
        Database(spark, population.clinic.write(tmp_path))
    ).trained()
    all_pairs = pa.table(
        [*zip(*combinations(range(1, linker.records.size + 1), 2))], ["id", "other_id"]
    )
    expected_df = linker.links_among(
        linker.records.compare(spark.createDataFrame(all_pairs)), 0.2
    )
    candidates_df = linker.records.compare(
        linker.search.pairs(linker.model, 0.2, small_block=2)
    )
    assert expected_df.count() > 60
    assert candidates_df.count() < len(all_pairs) / 10
    assert_same_rows(linker.links_among(candidates_df, 0.2), expected_df)


def test_common_name_and_phone_yield_few_candidates_without_missing_duplicates(
    spark, tmp_path
):
    population = PopulationBuilder(n_words=2000)
    for _ in range(2000):
        population.record(population.stranger())
    birthdates = (
        date(1980, 1, 1) + timedelta(population.draw.randrange(3650))
        for _ in range(4000)
    )
    shared_fields = {"given": "Maria", "sex": "F", "phone": "the clinic's own, 123"}
    similar_people = [
        population.stranger() | shared_fields | {"born": birthdate}
        for birthdate in birthdates
    ]
    ids = [*map(population.record, similar_people)]
    misspelt_id = population.record(
        similar_people[0] | {"number": 1, "family": similar_people[0]["family"][1:]}
    )
    renumbered_id = population.record(similar_people[1] | {"number": 2})

    pairs = collect_sorted_tuples(
        Linker.untrained(Database(spark, population.clinic.write(tmp_path))).candidates(
            0.5
        ),
        "id",
        "other_id",
    )
    assert {(ids[0], misspelt_id), (ids[1], renumbered_id)} <= set(pairs)
    assert len(pairs) < 10 * len(population.clinic.tables["patient"])


def test_edge_case_links_are_distinct_pairs_of_non_voided_patients(
    crowded_spark, awkward
):
    links = learned_record_linkage(
        crowded_spark, awkward, min_probability=0.0
    ).collect()
    non_voided_ids = set(
        run_sql(awkward, "FROM patient WHERE voided = 0")["patient_id"].to_pylist()
    )
    assert len({row[:2] for row in links}) == len(links) > 0
    assert all(
        {row.patient_id, row.other_patient_id, row.person_id} <= non_voided_ids
        for row in links
    )
    assert all(0 <= row.probability <= 1 for row in links)


def test_comparison_levels_are_independent_of_name_and_phone_frequency(spark, tmp_path):
    # All patients and phone numbers are synthetic.
    clinic, pairs = ClinicBuilder(418), {}
    for frequency, name in ((20, "Sitoe"), (21, "Macamo"), (5000, "Cossa")):
        birthdates = [
            date(1980, 12, 31),
            date(1981, 1, 1),
            *(date(year, 6, 1) for year in range(2000, 1998 + frequency)),
        ]
        patient_ids = [
            clinic.patient(gender="F", birthdate=birthdate) for birthdate in birthdates
        ]
        for patient_id in patient_ids:
            clinic.add(
                "person_name", person_id=patient_id, given_name="Ana", family_name=name
            )
            clinic.add(
                "person_attribute",
                person_id=patient_id,
                person_attribute_type_id=9,
                value=f"82{frequency}",
            )
        pairs[frequency] = tuple(patient_ids[:2])

    linker = Linker.untrained(Database(spark, clinic.write(tmp_path)))
    candidates_df = linker.candidates(0.1).withColumn("rarity", linker.model.rarity())
    actual = collect_sorted_tuples(
        candidates_df,
        "id",
        "other_id",
        "given_name",
        "family_name",
        "phone",
        "birthdate",
        "rarity",
    )
    # Compare all same-name pairs when a few patients share a phone number, but not when thousands do.
    assert {row[:2] for row in actual} >= set(combinations(range(1, 21), 2))
    assert sum(row[0] >= pairs[5000][0] for row in actual) < len(
        clinic.tables["patient"]
    )
    assert len(actual) < 1.2 * len(clinic.tables["patient"])
    actual = [row for row in actual if row[:2] in pairs.values()]
    assert [row[:-1] for row in actual] == [
        (*pair, SAME, SAME, SAME, CLOSE) for pair in pairs.values()
    ]
    assert actual[0][-1] >= actual[1][-1] > actual[2][-1] + 10


def test_shared_phone_or_identifier_yields_candidates_despite_name_and_birthdate_errors(
    spark, tmp_path
):
    # All patients, misspellings, phone numbers and identifiers are synthetic.
    clinic, expected = ClinicBuilder(418), {}
    true_birthdate = date(1980, 12, 31)
    next_day = date(1981, 1, 1)

    def add_patient(
        shared_fields: tuple[str, ...],
        given: str | None,
        family: str | None,
        birthdate: date | None,
    ) -> int:
        patient_id = clinic.patient(gender=None, birthdate=birthdate)
        value = f"82{len(expected)}"
        clinic.add(
            "person_name", person_id=patient_id, given_name=given, family_name=family
        )
        if "number" in shared_fields:
            clinic.add(
                "patient_identifier",
                patient_id=patient_id,
                identifier_type=2,
                identifier=value,
            )
        if "phone" in shared_fields:
            clinic.add(
                "person_attribute",
                person_id=patient_id,
                person_attribute_type_id=9,
                value=value,
            )
        return patient_id

    variants = [
        ("Amelja", "Sitoe", next_day),
        ("Amelja", "Sitoe", date(1908, 12, 31)),
        ("Amelia", "Sitoe", date(1990, 12, 31)),
        ("Amelja", "Sitoe", None),
        ("Amelia", "Sitoi", None),
        ("Amelja", "Sitoi", None),
        ("Amelia", "Sitoe", None),
        ("Amelia", None, None),
        ("Amelja", None, next_day),
        (None, "Sitoi", next_day),
        (None, "Sitoe", next_day),
        (None, None, true_birthdate),
    ]
    cases = [
        ((field,), *variant) for field in ("number", "phone") for variant in variants
    ]
    for case in (*cases, (("number", "phone"), "Rosa", "Macamo", None)):
        expected[case] = (
            add_patient(case[0], "Amelia", "Sitoe", true_birthdate),
            add_patient(*case),
        )

    candidates_df = Linker.untrained(
        Database(spark, clinic.write(tmp_path))
    ).candidates(0.9)
    actual = set(collect_sorted_tuples(candidates_df, "id", "other_id"))
    assert [case for case, pair in expected.items() if pair not in actual] == []


def test_linkage_matches_duplicates_but_not_relatives_or_identifier_collisions(
    spark, tmp_path
):
    population = PopulationBuilder(n_words=400)
    rng = population.draw
    clinic = population.clinic
    make_person = population.stranger
    add_patient = population.record
    true_pairs, misdated_pairs = set(), set()
    for index in range(3000):
        person, other = make_person(), make_person()
        original_id = add_patient(
            person | ({"phone": "the clinic's own, 123"} if index % 20 == 5 else {})
        )
        if index % 10 == 0:
            overrides = {
                field: other[field]
                for field in ("phone", "number", "district", "area")
                if rng.random() < 0.5
            }
            given_typo = {"given": person["given"][1:]}
            family_typo = {"family": "é" + person["family"]}
            errors = rng.choice(
                [{}, given_typo, family_typo, given_typo | family_typo, {"sex": None}]
            )
            true_pairs.add((original_id, add_patient(person | overrides | errors)))
        elif index % 10 == 1:
            add_patient(
                other
                | {
                    field: person[field]
                    for field in ("phone", "family", "district", "area")
                }
            )
        elif index % 10 == 2:
            add_patient(other | {"number": person["number"]})
        elif index % 50 == 3:
            case_index = index // 50
            name_field = ("given", "family")[case_index % 2]
            changed_field = ("phone", "number", "area")[case_index % 3]
            errors = {
                name_field: person[name_field][1:],
                "born": person["born"] + timedelta(1) if case_index % 4 < 2 else None,
            }
            misdated_pairs.add(
                (
                    original_id,
                    add_patient(
                        person | errors | {changed_field: other[changed_field]}
                    ),
                )
            )

    links = learned_record_linkage(spark, clinic.write(tmp_path)).collect()
    predicted_pairs = {(row.patient_id, row.other_patient_id) for row in links}
    assert len(predicted_pairs & misdated_pairs) >= 0.97 * len(misdated_pairs)
    predicted_pairs -= misdated_pairs
    assert len(predicted_pairs & true_pairs) >= 0.97 * len(true_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.97 * len(predicted_pairs)
    assert all(row.person_id <= row.patient_id < row.other_patient_id for row in links)
