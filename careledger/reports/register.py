"""Register of patients in pre-treatment care."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, nullif, when

from careledger.cohorts.care import (
    care_state_labels,
    intake_measure,
    get_registrations_with_measures,
)
from careledger.cohorts.demographics import (
    NAME_COLUMNS,
    PROFILE_TABLES,
    get_live_patients,
    filter_to_patients,
    with_profile,
)
from careledger.cohorts.forms import PATIENT_FACILITY_KEY, Measure, filter_live_patients
from careledger.cohorts.programs import STATE_TABLES, get_first_enrolments
from careledger.cohorts.treatment import recorded_start_measure
from careledger.functions.dates import DateLike, age_years, day
from careledger.functions.text import concat_name, label_rank, presence_flag
from careledger.operators.key_filter import KeyFilter
from careledger.operators.lookups import Lookup
from careledger.scope import REGISTER_END, REGISTER_FACILITY, REGISTER_START, Scope
from careledger.sources.database import Database, Source, open_database
from careledger.sources.delivery import OutputWriter, deliver
from careledger.sources.scratch import materialize

_CARE_TABLES = ("patient", "encounter", "obs", "patient_program")
# Input tables for a register, excluding the states, which may come from another database.
REGISTER_TABLES = tuple(sorted({*PROFILE_TABLES, *_CARE_TABLES}))

YES, NO = "SIM", "NAO"


@dataclass(frozen=True)
class Labelling:
    """Assigns each patient the first label in ``priority`` that they have in the ``states`` database.

    The default priority is transferred in, died, transferred out, then active. Abandonment is not reported, so a
    patient who was active and then abandoned care is still listed as active, unless ``exclude_abandoned`` is set.
    """

    states: Database
    priority: Sequence[str] | None = None
    exclude_abandoned: bool = False

    def labels(self) -> DataFrame:
        """Return each labelled ``patient_id`` with its highest-priority label as ``tipo_saida``."""
        codes, priority = self.states.codes, self.priority
        if priority is None:
            priority = (
                codes.transferred_in_label,
                codes.died_label,
                codes.transferred_out_label,
                codes.active_label,
            )
        priority_rank = nullif(label_rank("name", priority), lit(0))
        states_by_patient = care_state_labels(self.states.spark, self.states).groupBy(
            "patient_id"
        )
        labels = states_by_patient.agg(
            min_by("name", priority_rank).alias("tipo_saida"),
            F.max(col("name") == codes.abandoned_label).alias("abandoned"),
        )
        if self.exclude_abandoned:
            labels = labels.filter(~col("abandoned"))
        return labels.drop("abandoned").dropna()

    def only_of(self, patients: Lookup) -> Labelling:
        """Return a copy that reads only the given patients' enrolments and states."""
        filtered_db = filter_to_patients(self.states, patients, "patient_program")
        # Estimate two enrolments per patient, which is close enough to size the filter without a count.
        enrolment_filter = KeyFilter(
            filtered_db.table("patient_program").select("patient_program_id"),
            2 * patients.size,
        )
        candidate_states, _ = enrolment_filter.split(filtered_db.table("patient_state"))
        return replace(self, states=filtered_db.subset(patient_state=candidate_states))

    def version(self) -> tuple:
        """Return the labels' input versions and settings, used on restart to detect stale registers."""
        return (
            [self.states.version(name) for name in STATE_TABLES],
            self.priority,
            self.exclude_abandoned,
        )


def care_register(
    spark: SparkSession,
    source: Source,
    start: DateLike = REGISTER_START,
    end: DateLike = REGISTER_END,
    facility: int = REGISTER_FACILITY,
    state_source: Source | None = None,
    label_priority: Sequence[str] | None = None,
    exclude_abandoned: bool = False,
) -> DataFrame:
    """Return one facility's pre-treatment care register, with each patient's name, age, address, flags and state label.

    Includes patients first entered in the facility's care book during the period who were admitted to care there, have
    not been enrolled in treatment there, and have a state label. ``state_source`` is an optional second database to
    read the states and their enrolments from. See :class:`Labelling` for the last two parameters.
    """
    db = open_database(spark, source, *REGISTER_TABLES)
    state_db = open_database(spark, db.sibling(state_source or db), *STATE_TABLES)
    labelling = Labelling(state_db, label_priority, exclude_abandoned)
    return build_registers(db, Scope(start, end, facility), labelling).drop(
        "location_id"
    )


def care_register_all_facilities(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    start: DateLike = REGISTER_START,
    end: DateLike = REGISTER_END,
    state_source: Source | None = None,
    label_priority: Sequence[str] | None = None,
    exclude_abandoned: bool = False,
) -> DataFrame:
    """Write every :func:`care_register` in one pass, partitioned by facility, and return the written rows.

    A rerun overwrites only that period's registers.
    """
    db = open_database(spark, source, *REGISTER_TABLES)
    state_db = open_database(spark, db.sibling(state_source or db), *STATE_TABLES)
    scope = Scope(start, end)
    labelling = Labelling(state_db, label_priority, exclude_abandoned)
    with deliver(
        db,
        REGISTER_TABLES,
        output,
        "care_register_all_facilities",
        scope,
        labelling.version(),
    ) as writer:
        return write_registers(writer, db, scope, labelling)


def register_reconciliation(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    start: DateLike = REGISTER_START,
    end: DateLike = REGISTER_END,
    state_source: Source | None = None,
    label_priority: Sequence[str] | None = None,
    exclude_abandoned: bool = True,
) -> DataFrame:
    """Reconcile every facility's register against a second source of states and report the entries to correct.

    ``local_label`` comes from the standard register, built from the facilities' own states. ``checked_label`` comes
    from ``state_source``; by default its priority is died, transferred out, active, then transferred in, and patients
    who abandoned care are excluded. Writes the entries partitioned by facility, and returns them with both labels
    and the ``action`` to take: ``add``, ``remove``, ``relabel`` or ``keep``.
    """
    tables = sorted({*_CARE_TABLES, *STATE_TABLES})
    db = open_database(spark, source, *tables)
    codes, scope = db.codes, Scope(start, end)
    if label_priority is None:
        label_priority = (
            codes.died_label,
            codes.transferred_out_label,
            codes.active_label,
            codes.transferred_in_label,
        )
    state_db = open_database(spark, db.sibling(state_source or db), *STATE_TABLES)
    reference_labelling = Labelling(state_db, label_priority, exclude_abandoned)

    local = col("local_label")
    checked = col("checked_label")
    action = (
        when(local.isNull(), "add")
        .when(checked.isNull(), "remove")
        .when(local != checked, "relabel")
    )
    local_labels = Labelling(db).labels().toDF("patient_id", "local_label")
    labels = local_labels.join(
        reference_labelling.labels().toDF("patient_id", "checked_label"),
        "patient_id",
        "full",
    )
    entries = filter_live_patients(db, _patients_in_care(db, scope)).join(
        labels, "patient_id"
    )
    output_cols = (
        col("registered_at").alias("data_inicio"),
        local,
        checked,
        action.otherwise("keep").alias("action"),
    )
    with deliver(
        db,
        tables,
        output,
        "register_reconciliation",
        scope,
        reference_labelling.version(),
    ) as writer:
        corrections = entries.select("location_id", "patient_id", *output_cols)
        return writer.write(f"reconciliation/{scope.label}", corrections, "location_id")


def write_registers(
    writer: OutputWriter, db: Database, scope: Scope, labelling: Labelling
) -> DataFrame:
    """Write the period's registers partitioned by facility and read them back."""
    return writer.write(
        f"care_register/{scope.label}",
        build_registers(db, scope, labelling),
        "location_id",
    )


def build_registers(db: Database, scope: Scope, labelling: Labelling) -> DataFrame:
    """Build the registers for all facilities in scope, identified by ``location_id``."""
    in_care = _patients_in_care(db, scope, recorded_start_measure(db.codes, scope))
    if scope.facility is not None and not (
        db.is_small(*PROFILE_TABLES) and labelling.states.is_small(*STATE_TABLES)
    ):
        in_care = materialize(in_care)
        patients = Lookup.stored(in_care.select("patient_id"), ["patient_id"])
        db = filter_to_patients(db, patients, *PROFILE_TABLES)
        labelling = labelling.only_of(patients)
    in_care = in_care.join(labelling.labels(), "patient_id").join(
        get_live_patients(db), "patient_id"
    )
    return with_profile(db, in_care).select(
        "location_id",
        "patient_id",
        col("identifier").alias("nid"),
        concat_name(*NAME_COLUMNS).alias("nomecompleto"),
        "gender",
        age_years("birthdate", day(scope.end)).alias("idade_actual"),
        col("county_district").alias("distrito"),
        col("address2").alias("padministrativo"),
        col("address6").alias("localidade"),
        col("address5").alias("bairro"),
        col("address1").alias("pontoreferencia"),
        col("registered_at").alias("data_inicio"),
        presence_flag("in_care_since", YES, NO).alias("registado_progr_pre_tarv"),
        presence_flag("treated_since", YES, NO).alias("registado_progr_tarv"),
        presence_flag("recorded_at", YES, NO).alias("iniciou_tarv"),
        "tipo_saida",
    )


def _patients_in_care(
    db: Database, scope: Scope, *extra_measures: Measure
) -> DataFrame:
    """Return patients first registered at a facility in the period and admitted to care, but not treatment, there."""
    codes = db.codes
    registrations = get_registrations_with_measures(
        db, scope, intake_measure(codes, scope), *extra_measures
    )
    enrolments = get_first_enrolments(
        db,
        scope,
        in_care_since=codes.care_program,
        treated_since=codes.treatment_program,
    )
    is_admitted = coalesce("intake_at", "in_care_since").isNotNull()
    return registrations.join(enrolments, PATIENT_FACILITY_KEY, "left").filter(
        is_admitted & col("treated_since").isNull()
    )
