"""Random test tables with a high rate of edge cases. All names, numbers and records are synthetic.

Values are drawn from small pools so that ties, duplicates and exact boundary values are frequent. The data is skewed:
one patient has about a third of the encounters.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

STATE_DICTIONARY = [
    dict(
        program_workflow_state_id=state,
        program_workflow_id=program,
        program_id=program,
        concept_id=concept,
    )
    | {"concept_names": names}
    for state, program, concept, names in (
        (1, 1, 6269, ["ACTIVO NO PROGRAMA", "attending"]),
        (2, 1, 1707, ["ABANDONO", "Abandono "]),
        (3, 1, 1706, ["TRANSFERIDO PARA "]),
        (4, 1, 1256, ["INICIAR", "INICIAR"]),
        (5, 1, 1366, ["OBITOU", "ÓBITOU"]),
        (28, 1, 1369, ["Transferido de"]),
        (31, 1, 9001, [" ABANDONO", None]),
        (32, 1, 9002, ["abandono", "obitou"]),
        (33, 1, 6269, []),
        (6, 2, 6269, None),
        (7, 2, 1706, ["TRANSFERIDO PARA"]),
        (8, 2, 9003, ["OBITOU"]),
        (9, 2, 1707, ["ABANDONO"]),
        (10, 2, 1366, None),
        (29, 2, 1369, ["TRANSFERIDO DE"]),
    )
]

VISIT_LOOKUP = (
    "form:visit\n 6:5, a: b:first --\n6:3,a:later\n9 : 3 ,child:later\r\n9:1,child:other\n\n18:41, drugs:refill\n"
    "18:41, drugs:refill\n21:44,field\n21:43, field:\n32:?, book:book\n1234567890:1,long:long\n5:040,,:,\n\t7:1,a:b"
)

_MISSING_ID = -99
_BOUNDARIES = (
    "2010-09-21",
    "2017-06-20",
    "2017-07-21",
    "2017-07-26",
    "2018-05-31",
    "2018-06-20",
    "2018-12-20",
)
_OUTLIER_DATES = (
    "1969-12-31 23:00",
    "1970-01-01",
    "1990-01-01",
    "2016-02-29",
    "2017-10-15",
    "2019-07-01",
    "2091-01-01",
)
_TICK = timedelta(microseconds=1)
_TIME_OFFSETS = (
    *[timedelta(0)] * 6,
    _TICK,
    -_TICK,
    timedelta(hours=4),
    timedelta(hours=8) + _TICK,
    timedelta(days=-1),
)
_ENTRY_DELAYS = (
    *map(timedelta, (-2, 0, 0, 1, 7, 30, 31, 400)),
    timedelta(7) + _TICK,
    timedelta(30) + _TICK,
)
_QUESTIONS = {
    18: (5096, 5096, 5096, 5096, 1255, 1190),
    6: (1410, 1410, 1255, 1190, 1982, 1279, 1600),
    9: (1410, 1255),
}
_QUESTIONS |= {
    5: (5573, 5573, 1982, 1600),
    7: (5573,),
    32: (6263,),
    34: (6309,),
    35: (6309,),
    21: (9001, 5096),
}
_CODED = {1255: 1256, 1982: 44, 6263: 6259, 6309: 6307}
_EDGE_CASE_NAMES = (
    "Ana",
    "ANA ",
    "Ána",
    "Ánna",
    "Joana",
    "Joãna",
    "Sitoe",
    "Sito",
    "O'Sitøe",
    "Li",
    "",
    None,
)


def generate_edge_case_records(
    seed: int, n_patients: int = 150
) -> dict[str, list[dict]]:
    """Generate rows for all twelve tables, keyed by table name."""
    return _RecordGenerator(seed, n_patients).all_tables()


class _RecordGenerator:
    def __init__(self, seed: int, n_patients: int) -> None:
        self.random = random.Random(seed)
        self.tables: dict[str, list[dict]] = {}
        self.ids = [
            *range(-50, 100 * n_patients),
            *range(2**40, 2**40 + 100 * n_patients),
        ]
        self.random.shuffle(self.ids)
        self.patients = [self.ids.pop() for _ in range(n_patients)]

    def all_tables(self) -> dict[str, list[dict]]:
        for index, patient in enumerate(self.patients):
            home = self.pick(212, 418, 418, 410)
            n_encounters = (
                5 * len(self.patients) if index == 0 else self.random.randrange(20)
            )
            timestamps = [self.time() for _ in range(1 + n_encounters // 4)]
            self.person(
                patient, is_missing=index % 25 == 24, is_voided=index % 12 == 11
            )
            for _ in range(n_encounters):
                self.form(patient, home, self.pick(*timestamps))
            for _ in range(n_encounters // 3):
                self.visit(patient, home, self.pick(*timestamps))
            for _ in range(self.random.randrange(4)):
                self.enrolment(patient, home, timestamps)
        properties = [
            {
                "property": "visits.mapping",
                "property_value": VISIT_LOOKUP,
                "uuid": "u1",
            },
            {
                "property": "metadata.hfc",
                "property_value": None,
                "description": "old",
                "uuid": "u2",
            },
            {"property": "METADATA.DATETOIMPORTTO", "property_value": "", "uuid": "u3"},
        ]
        return {
            **self.tables,
            "program_workflow_state": STATE_DICTIONARY,
            "global_property": properties,
        }

    def pick(self, *values: object) -> object:
        return self.random.choice(values)

    def mostly(self, default: object, *alternatives: object) -> object:
        return default if self.random.random() < 0.85 else self.pick(*alternatives)

    def add(self, table: str, **columns: object) -> dict:
        row = {
            f"{table}_id": self.ids.pop(),
            "voided": self.mostly(0, 1, 1, 2),
            **columns,
        }
        self.tables.setdefault(table, []).append(row)
        return row

    def time(self) -> datetime:
        recent_date = datetime(2018, 6, 20) - timedelta(
            self.pick(3, 4, 11, 12, 40, 90, 91) + 30
        )
        random_date = datetime(2019, 1, 1) - timedelta(self.random.randrange(900))
        edge_case_date = datetime.fromisoformat(
            self.mostly(self.pick(*_BOUNDARIES), *_OUTLIER_DATES)
        )
        return self.pick(recent_date, random_date, edge_case_date) + self.pick(
            *_TIME_OFFSETS
        )

    def place(self, home: int) -> int | None:
        return self.mostly(home, None, 212, 418, 7)

    def person(self, patient: int, is_missing: bool, is_voided: bool) -> None:
        if not is_missing:
            birthdate = self.pick(
                date(1980, 1, 1),
                date(1980, 1, 1),
                date(1993, 12, 1),
                date(2003, 11, 5),
                None,
            )
            gender = self.pick("F", "F", "M", "m", "", "U", None)
            birthdate = self.mostly(birthdate, date(2018, 6, 20), date(2091, 1, 1))
            self.add(
                "patient",
                patient_id=patient,
                gender=gender,
                birthdate=birthdate,
                voided=int(is_voided),
            )
        for _ in range(self.random.randrange(3)):
            fields = {
                field: self.pick(*_EDGE_CASE_NAMES)
                for field in ("given_name", "middle_name", "family_name")
            }
            self.add("person_name", person_id=patient, **fields)
        for _ in range(self.random.randrange(3)):
            fields = (
                "state_province",
                "county_district",
                "address1",
                "address2",
                "address5",
                "address6",
            )
            address = {
                field: self.mostly(
                    f"{field} {self.pick(1, 2, 3)}", None, "", ' a,"b"\n'
                )
                for field in fields
            }
            self.add("person_address", person_id=patient, **address)
        for _ in range(self.random.randrange(3)):
            phone = self.mostly(
                f"8{self.pick('', '-')}{self.random.randrange(60)}",
                None,
                "",
                "  ",
                "\t",
                "000",
                "no",
            )
            self.add(
                "person_attribute",
                person_id=patient,
                person_attribute_type_id=self.mostly(9, 8),
                value=phone,
            )
        for _ in range(self.random.randrange(4)):
            identifier = f"{self.pick('n', 'N', 'N', ' N')}{self.random.randrange(120)}{self.mostly('', ' ', chr(9))}"
            self.add(
                "patient_identifier",
                patient_id=patient,
                identifier=self.mostly(identifier, "PENDING", "pending", "0000", ""),
                identifier_type=self.mostly(2, 3),
                date_created=self.time(),
            )

    def form(self, patient: int, home: int, timestamp: datetime) -> None:
        encounter_type = self.pick(18, 18, 18, 18, 21, *_QUESTIONS)
        timestamp = self.mostly(
            timestamp,
            timestamp + self.pick(*_TIME_OFFSETS),
            timestamp + timedelta(hours=4),
        )
        created_at = timestamp + self.pick(*_ENTRY_DELAYS)
        encounter = self.add(
            "encounter",
            patient_id=patient,
            encounter_type=encounter_type,
            encounter_datetime=self.mostly(timestamp, timestamp, timestamp, None),
            location_id=self.place(home),
            date_created=created_at,
            date_voided=self.mostly(created_at + self.pick(*_ENTRY_DELAYS), None),
        )
        for _ in range(self.mostly(self.pick(1, 2), 0, 9)):
            concept = self.pick(*_QUESTIONS[encounter_type])
            offset_days = (
                self.pick(-400, -31, -30, 0, 0, 31)
                if concept == 1190
                else self.mostly(30, 0, -5, 1, 60, 90, 9000)
            )
            observation = self.add(
                "obs",
                encounter_id=self.mostly(
                    encounter["encounter_id"],
                    encounter["encounter_id"],
                    None,
                    _MISSING_ID,
                ),
                person_id=self.mostly(patient, patient, self.pick(*self.patients)),
                concept_id=concept,
                obs_datetime=self.mostly(
                    timestamp, timestamp + self.pick(*_TIME_OFFSETS), self.time()
                ),
                value_coded=self.mostly(_CODED.get(concept), None, 6260),
                value_datetime=self.mostly(timestamp + timedelta(offset_days), None),
                value_numeric=self.pick(None, None, 0.0, 2.0, 40.5, float("nan")),
                value_text=self.mostly(None, "", "note", "Note\n"),
                location_id=self.mostly(encounter["location_id"], self.place(home)),
                date_created=self.mostly(
                    created_at, created_at + self.pick(*_ENTRY_DELAYS)
                ),
            )
            for _ in range(self.mostly(0, 1, 2)):
                self.tables["obs"].append(
                    {
                        **observation,
                        "date_created": created_at + self.pick(*_ENTRY_DELAYS),
                    }
                )

    def visit(self, patient: int, home: int, timestamp: datetime) -> None:
        started_at = timestamp - self.pick(*_TIME_OFFSETS, timedelta(40))
        stopped_at = self.mostly(
            self.pick(
                timestamp,
                timestamp + self.pick(*_TIME_OFFSETS),
                timestamp + timedelta(self.pick(1, 50)),
            ),
            None,
        )
        self.add(
            "visit",
            patient_id=patient,
            date_started=started_at,
            date_stopped=stopped_at,
            location_id=self.place(home),
        )

    def enrolment(self, patient: int, home: int, timestamps: list[datetime]) -> None:
        program = self.pick(1, 1, 2, 2, 8)
        enrolled_at = self.pick(*timestamps)
        enrolment = self.add(
            "patient_program",
            patient_id=patient,
            program_id=program,
            date_enrolled=self.mostly(enrolled_at, None),
            date_completed=self.pick(None, self.time()),
            location_id=self.place(home),
        )
        enrolment_id = enrolment["patient_program_id"]
        states = (
            (1, 1, 2, 3, 4, 5, 28, 31, 32, 33)
            if program == 1
            else (6, 6, 29, 29, 7, 8, 9, 10)
        )
        for _ in range(self.mostly(self.pick(1, 2), 0, 12)):
            self.add(
                "patient_state",
                patient_program_id=self.mostly(enrolment_id, enrolment_id, _MISSING_ID),
                state=self.mostly(self.pick(*states), 6, 8, 99),
                start_date=self.mostly(
                    self.pick(enrolled_at, self.time(), *timestamps).date(), None
                ),
                end_date=self.pick(None, self.pick(*timestamps).date()),
            )
