"""Patient-level extracts, with one or a few rows per patient."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, uuid

from careledger.cohorts.demographics import (
    NAME_COLUMNS,
    PROFILE_TABLES,
    get_first_live_addresses,
    get_first_live_names,
    get_first_phones,
    get_live_patients,
    get_phones,
    with_profile,
)
from careledger.cohorts.forms import PATIENT_FACILITY_KEY
from careledger.cohorts.pickups import get_pickups
from careledger.functions.dates import DateLike, age_years, day
from careledger.functions.text import concat_name, or_empty, presence_flag
from careledger.listings.records import patient_timeline
from careledger.operators.grouping import aggregate_across_sources
from careledger.operators.skew import lookup_join
from careledger.scope import REGISTER_END
from careledger.sources.database import Source, open_database
from careledger.sources.delivery import deliver
from careledger.sources.schemas import START_COLUMNS


def patient_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return all patient records with sex, birth date, and first non-voided name, address and identifier (no phone)."""
    db = open_database(spark, source, *PROFILE_TABLES)
    return with_profile(
        db, db.table("patient").select("patient_id", "gender", "birthdate")
    )


def full_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's full name as formatted in the register."""
    return get_first_live_names(open_database(spark, source)).select(
        "patient_id", concat_name(*NAME_COLUMNS).alias("full_name")
    )


def name_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Return all non-voided names, with missing parts as empty strings for tools that can't handle nulls."""
    names = open_database(spark, source).live("person_name")
    return names.select(
        "person_name_id",
        "person_id",
        *(or_empty(part).alias(part) for part in NAME_COLUMNS),
    )


def home_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's first non-voided address, which is the one shown in reports."""
    return get_first_live_addresses(open_database(spark, source))


def address_book(spark: SparkSession, source: Source) -> DataFrame:
    """Return all non-voided addresses, with generic columns renamed to descriptive names."""
    column_mapping = {
        "person_id": "patient_id",
        "state_province": "province",
        "county_district": "district",
        "address2": "administrative_post",
        "address6": "locality",
        "address5": "neighbourhood",
        "address1": "landmark",
    }
    addresses = open_database(spark, source).live("person_address")
    return addresses.select(
        "person_address_id",
        *(col(column).alias(name) for column, name in column_mapping.items()),
    )


def recorded_phones(spark: SparkSession, source: Source) -> DataFrame:
    """Return all non-voided, non-blank phone entries."""
    return get_phones(open_database(spark, source))


def phones_to_try(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per non-voided patient and distinct phone, as fallbacks when the first number doesn't answer.

    Patients without a phone get a single row with a null phone.
    """
    db = open_database(spark, source, "patient", "person_attribute")
    patients = db.live("patient").select("patient_id")
    # Split the left join into a semi join and an anti join, since the phone side can be skewed on patient_id.
    with_phone = lookup_join(
        get_phones(db), patients, ["patient_id"], "left_semi"
    ).distinct()
    return with_phone.unionByName(
        patients.join(get_first_phones(db), "patient_id", "left_anti"),
        allowMissingColumns=True,
    )


def reachable_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each non-voided patient has a phone, using the register's ``SIM`` and ``NAO`` values."""
    db = open_database(spark, source, "patient", "person_attribute")
    with_phone = db.live("patient").join(get_first_phones(db), "patient_id", "left")
    return with_phone.select(
        "patient_id", presence_flag("phone", "SIM", "NAO").alias("has_phone")
    )


def patient_ages(
    spark: SparkSession, source: Source, end: DateLike = REGISTER_END
) -> DataFrame:
    """Return each non-voided patient's age as of ``end``, rounded to the nearest year."""
    return get_live_patients(open_database(spark, source)).withColumn(
        "age", age_years("birthdate", day(end))
    )


def first_pickups(spark: SparkSession, source: Source) -> DataFrame:
    """Return the timestamp of each patient's first drug pickup across all facilities."""
    by_patient = get_pickups(open_database(spark, source)).groupBy("patient_id")
    return by_patient.agg(F.min("encounter_datetime").alias("first_pickup"))


def last_seen(spark: SparkSession, source: Source) -> DataFrame:
    """Return the timestamp of each patient's latest non-voided encounter of any type."""
    by_patient = open_database(spark, source).live("encounter").groupBy("patient_id")
    return by_patient.agg(F.max("encounter_datetime").alias("last_seen_at"))


def first_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the timestamp of each patient's earliest non-voided encounter, visit or enrolment."""
    tables = ("encounter", "visit", "patient_program")
    db = open_database(spark, source, *tables)
    sources = (
        db.live(name).withColumnRenamed(START_COLUMNS[name], "first_contact_at")
        for name in tables
    )
    return aggregate_across_sources(sources, ["patient_id"], "first_contact_at", F.min)


def patient_facilities(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct patient-facility pairs with a non-voided encounter, visit or enrolment."""
    return (
        patient_timeline(spark, source)
        .select(*PATIENT_FACILITY_KEY)
        .dropna()
        .distinct()
    )


def patient_pseudonyms(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Generate a random UUID per patient record as its pseudonym in shared extracts, and write the mapping table.

    Returns the stored table so that the UUIDs are not regenerated on subsequent reads.
    """
    db = open_database(spark, source, "patient")
    with deliver(db, ["patient"], output, "patient_pseudonyms") as delivery:
        return delivery.write(
            "pseudonyms",
            db.table("patient").select("patient_id", uuid().alias("pseudonym")),
        )
