"""Follow-up call list of patients who recently started treatment or are late for a drug pickup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from careledger.cohorts.appointments import (
    latest_pickup_measure,
    next_consultation_measure,
    next_pickup_measure,
    with_missed_date,
)
from careledger.cohorts.circumstances import children_count, pregnancy_measure
from careledger.cohorts.demographics import (
    PROFILE_TABLES,
    get_first_phones,
    get_live_patients,
    filter_to_patients,
    with_profile,
)
from careledger.cohorts.forms import PATIENT_FACILITY_KEY
from careledger.cohorts.programs import summarize_programs
from careledger.cohorts.treatment import get_starts_with_measures
from careledger.functions.dates import DateLike, format_date
from careledger.functions.text import concat_name, or_empty, presence_flag
from careledger.operators.lookups import Lookup
from careledger.scope import CALL_LIST_END, CALL_LIST_FACILITY, CALL_LIST_START, Scope
from careledger.sources.database import Database, Source, open_database
from careledger.sources.delivery import OutputWriter, deliver
from careledger.sources.scratch import materialize

_CONTACT_TABLES = (*PROFILE_TABLES, "person_attribute")
CALL_LIST_TABLES = (
    *_CONTACT_TABLES,
    "encounter",
    "obs",
    "patient_program",
    "patient_state",
)

# Reason codes for the a_faltar column, indicating why a patient is listed.
NEW_START = "0"
LATE = "1"


def followup_list(
    spark: SparkSession,
    source: Source,
    start: DateLike = CALL_LIST_START,
    end: DateLike = CALL_LIST_END,
    facility: int = CALL_LIST_FACILITY,
    align_address: bool = False,
) -> DataFrame:
    """Return one facility's call list with contact details, using the Portuguese column names its staff expect.

    ``a_faltar`` is ``0`` for a patient who started treatment there in the period and was not transferred in, and
    ``1`` for one who is 4 to 11 days late for a pickup as of ``end`` and has not exited. A patient can have both rows.

    New starts show the latest pickup and the next consultation; late patients show the last pickup and the missed
    date. For late patients, ``provincia`` and ``distrito`` hold the district and administrative post, one level below
    what the column names suggest. Set ``align_address`` to use the province and district for all rows.
    """
    db = open_database(spark, source, *CALL_LIST_TABLES)
    return build_call_lists(db, Scope(start, end, facility), align_address).drop(
        "location_id"
    )


def followup_list_all_facilities(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    start: DateLike = CALL_LIST_START,
    end: DateLike = CALL_LIST_END,
    align_address: bool = False,
) -> DataFrame:
    """Write all call lists in one pass, partitioned by facility, and return the written rows.

    Facilities are independent, so a patient can be on several lists. A rerun overwrites only that period's lists.
    """
    db = open_database(spark, source, *CALL_LIST_TABLES)
    scope = Scope(start, end)
    with deliver(
        db,
        CALL_LIST_TABLES,
        output,
        "followup_list_all_facilities",
        scope,
        align_address,
    ) as writer:
        return write_call_lists(writer, db, scope, align_address)


def write_call_lists(
    writer: OutputWriter, db: Database, scope: Scope, align_address: bool = False
) -> DataFrame:
    """Write the period's call lists partitioned by facility and read them back."""
    return writer.write(
        f"call_list/{scope.label}",
        build_call_lists(db, scope, align_address),
        "location_id",
    )


def build_call_lists(
    db: Database, scope: Scope, align_address: bool = False
) -> DataFrame:
    """Build the call lists for all facilities in scope, identified by ``location_id``."""
    calls = _call_candidates(db, scope)
    if scope.facility is not None and not db.is_small(*_CONTACT_TABLES):
        calls = materialize(calls)
        patients = Lookup.stored(calls.select("patient_id"), ["patient_id"])
        db = filter_to_patients(db, patients, *_CONTACT_TABLES)
    children = children_count(db.spark, db, scope.end, scope.facility)
    calls = calls.join(children, PATIENT_FACILITY_KEY, "left").join(
        get_live_patients(db), "patient_id"
    )
    return (
        with_profile(db, calls)
        .join(get_first_phones(db), "patient_id", "left")
        .select(*_output_columns(align_address))
    )


def _call_candidates(db: Database, scope: Scope) -> DataFrame:
    """Return one row per patient, facility and call reason, with measures aggregated in one pass over the forms."""
    codes = db.codes
    patients = get_starts_with_measures(
        db,
        scope,
        latest_pickup_measure(codes, scope),
        # Use an unbounded scope: new starts show their latest pickup even if it falls after the period.
        next_pickup_measure(codes, Scope()),
        next_consultation_measure(codes, scope),
        pregnancy_measure(codes, scope),
        programs=summarize_programs(db, scope),
    )
    patients = with_missed_date(db, scope, patients)
    reasons = array(
        when(scope.in_period("started_at") & col("transferred_on").isNull(), NEW_START),
        when(col("due_at").isNotNull(), LATE),
    )
    return patients.withColumn("a_faltar", explode(reasons)).filter(
        col("a_faltar").isNotNull()
    )


def _output_columns(align_address: bool) -> list[Column]:
    def choose_by_reason(if_new_start: Column, if_late: Column) -> Column:
        return when(col("a_faltar") == NEW_START, if_new_start).otherwise(if_late)

    province = col("state_province")
    district = col("county_district")
    admin_post = col("address2")
    pregnancy_flag = presence_flag(
        coalesce("evidence_at", "enrolled_pregnant_at"), "TRUE", ""
    )
    columns = {
        "location_id": col("location_id"),
        "patient_id": col("patient_id"),
        "nid": col("identifier"),
        "owner_name": lit(""),
        "nome": concat_name("given_name", "middle_name"),
        "apelido": or_empty("family_name"),
        "genero": col("gender"),
        "data_do_nacimento": col("birthdate"),
        "data_ultima_consulta": format_date(
            choose_by_reason(col("next_pickup.given_at"), col("picked_up_at"))
        ),
        "data_proxima_consulta": format_date(
            choose_by_reason(col("next_consultation.due_at"), col("due_at"))
        ),
        "filhos": col("children"),
        "gravida": choose_by_reason(pregnancy_flag, lit("")),
        "estado_tarv": lit("tarv"),
        "telefone": col("phone"),
        "provincia": (
            province if align_address else choose_by_reason(province, district)
        ),
        "distrito": (
            district if align_address else choose_by_reason(district, admin_post)
        ),
        "bairro": col("address5"),
        "celula": col("address1"),
        "a_faltar": col("a_faltar"),
    }
    return [column.alias(name) for name, column in columns.items()]
