"""Aggregation of forms (encounters with their observations) into measures per patient and facility.

A report needs many measures, and ``obs`` is by far the largest table. Each :class:`Measure` is therefore defined as a
conditional aggregate, so that :func:`summarize_forms` can compute any number of them in a single pass over the tables.
An observation inherits its patient and facility from its encounter.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from careledger.functions.logic import any_of, matches_concept, is_live
from careledger.operators.grouping import Aggregate
from careledger.operators.key_filter import KeyFilter
from careledger.scope import Scope
from careledger.sources.database import Database

PATIENT_FACILITY_KEY = ["patient_id", "location_id"]


@dataclass(frozen=True)
class Answer:
    """A column aggregated from an encounter's live observations that match ``condition``.

    The result is the aggregate function ``pick`` applied to ``value``, or true if ``value`` is omitted. It is null if
    no observations match.
    """

    name: str
    condition: Column
    value: Column | str | None = None
    pick: Aggregate = F.max

    def aggregate(self) -> Column:
        """Return the aggregate expression that computes this answer from an encounter's observations."""
        value = col(self.value) if isinstance(self.value, str) else self.value
        return self.pick(when(self.condition, True if value is None else value)).alias(
            self.name
        )


@dataclass(frozen=True)
class Measure:
    """An ``aggregate`` over the encounters matching the ``forms`` predicate and their ``answers``.

    If ``by_time`` is set, the aggregate is first computed per encounter timestamp, and ``rollup`` combines the results.
    """

    name: str
    forms: Column
    answers: Sequence[Answer]
    aggregate: Column
    rollup: Column
    by_time: bool = False


def live_form_measure(
    name: str, agg_func: Aggregate, value: Column, form_filter: Column, *answers: Answer
) -> Measure:
    """Build a measure for the minimum or maximum ``value`` over live encounters matching ``form_filter``."""
    live_form_filter = form_filter & is_live()
    return Measure(
        name,
        live_form_filter,
        answers,
        agg_func(when(live_form_filter, value)),
        agg_func(name),
    )


def form_time_measure(
    name: str, agg_func: Aggregate, form_filter: Column, having: Column | None = None
) -> Measure:
    """Build a measure for the earliest or latest timestamp of live encounters matching ``form_filter``.

    If ``having`` is given, only encounters with an observation matching it are included.
    """
    encounter_time = col("encounter_datetime")
    if having is None:
        return live_form_measure(name, agg_func, encounter_time, form_filter)
    has_match = Answer(f"{name}_found", having)
    return live_form_measure(
        name,
        agg_func,
        when(col(has_match.name), encounter_time),
        form_filter,
        has_match,
    )


def latest_appointment_measure(
    name: str, form_filter: Column, concept_id: int
) -> Measure:
    """Build a struct measure of the latest live form's timestamp (``given_at``) and latest due date (``due_at``).

    The due date may come from any matching form with exactly that timestamp, even a voided duplicate. If none of them
    has an observation for ``concept_id``, the struct is null: there is no fallback to an older appointment.
    """
    has_concept = Answer(f"{name}_asked", matches_concept(concept_id))
    due_date = Answer(f"{name}_due", matches_concept(concept_id), "value_datetime")
    timestamp_agg = struct(
        F.max(form_filter & is_live()).alias("live"),
        F.max(when(form_filter, col(has_concept.name))).alias("asked"),
        F.max(when(form_filter, col(due_date.name))).alias("due_at"),
    )
    partial_agg = col(name)
    encounter_time = col("encounter_datetime")
    given_at = when(partial_agg["live"], encounter_time)
    appointment = struct(
        F.max(given_at).alias("given_at"),
        max_by(partial_agg["due_at"], given_at).alias("due_at"),
    )
    rollup = when(max_by(partial_agg["asked"], given_at), appointment)
    return Measure(
        name, form_filter, (has_concept, due_date), timestamp_agg, rollup, by_time=True
    )


def with_answers(
    db: Database, encounters: DataFrame, *answers: Answer, few: bool = False
) -> DataFrame:
    """Add one column per answer. Observations are pre-aggregated to one row per encounter before the shuffle.

    Set ``few`` when ``encounters`` is a small subset of all encounters. If ``obs`` is large, it is then pre-filtered to
    those encounters. The filter uses ``encounter_id``, since an observation's facility may differ from its encounter's.
    """
    if not answers:
        return encounters
    matching_obs = db.live("obs").filter(any_of(answer.condition for answer in answers))
    if few and not db.is_small("obs"):
        matching_obs = KeyFilter.of(encounters.select("encounter_id")).narrow(
            matching_obs
        )
    encounter_answers = matching_obs.groupBy("encounter_id").agg(
        *(answer.aggregate() for answer in answers)
    )
    return encounters.join(encounter_answers, "encounter_id", "left")


def summarize_forms(db: Database, scope: Scope, *measures: Measure) -> DataFrame:
    """Compute one column per measure for each patient and facility in scope with a form matching any measure."""
    encounters = db.table("encounter").filter(
        scope.at_facility() & any_of(measure.forms for measure in measures)
    )
    answers = (answer for measure in measures for answer in measure.answers)
    forms = with_answers(db, encounters, *answers, few=scope.facility is not None)
    aggregates = [measure.aggregate.alias(measure.name) for measure in measures]
    if not any(measure.by_time for measure in measures):
        return forms.groupBy(*PATIENT_FACILITY_KEY).agg(*aggregates)
    per_timestamp = forms.groupBy(*PATIENT_FACILITY_KEY, "encounter_datetime").agg(
        *aggregates
    )
    return per_timestamp.groupBy(*PATIENT_FACILITY_KEY).agg(
        *(measure.rollup.alias(measure.name) for measure in measures)
    )


def filter_live_patients(db: Database, df: DataFrame) -> DataFrame:
    """Keep rows whose patient has a live record. Apply after aggregating, when ``patient_id`` is no longer skewed."""
    return df.join(db.live("patient").select("patient_id"), "patient_id", "left_semi")
