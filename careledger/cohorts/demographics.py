"""Patient demographics and contact details. A person can have multiple names, addresses, identifiers and phones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from careledger.functions.logic import is_live
from careledger.functions.text import normalize_for_comparison, has_text
from careledger.operators.grouping import first_per_key
from careledger.operators.lookups import Lookup
from careledger.sources.database import Database, Source, open_database
from careledger.sources.schemas import REFERENCES
from careledger.vocabulary import Vocabulary

PROFILE_TABLES = ("patient", "person_name", "person_address", "patient_identifier")
NAME_COLUMNS = ("given_name", "middle_name", "family_name")
ADDRESS_COLUMNS = (
    "state_province",
    "county_district",
    "address1",
    "address2",
    "address5",
    "address6",
)


def patient_demographics(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per patient record, voided or not, with sex, birth date, name, address, identifier and phone.

    Name, address and identifier each come entirely from the first live row entered. Text is not normalized.
    """
    db = open_database(spark, source, *PROFILE_TABLES, "person_attribute")
    patients = db.table("patient").select("patient_id", "gender", "birthdate")
    return with_profile(db, patients).join(get_first_phones(db), "patient_id", "left")


def get_live_patients(db: Database) -> DataFrame:
    """Return the id, gender and birth date of each live patient record."""
    return db.live("patient").select("patient_id", "gender", "birthdate")


def filter_to_patients(db: Database, patients: Lookup, *tables: str) -> Database:
    """Return the database with ``tables`` filtered to the given patients before any shuffle."""

    def filter_table(name: str) -> DataFrame:
        join_key = (
            "person_id" if "person_id" in REFERENCES.get(name, ()) else "patient_id"
        )
        return patients.keyed_as(join_key).join_to_few(db.table(name), "left_semi")

    return db.subset(**{name: filter_table(name) for name in tables})


def with_profile(db: Database, patients: DataFrame) -> DataFrame:
    """Add the first live name, address and identifier (of any type). All three joins share the same partitioning."""
    identifiers = _get_first_live_rows(
        db, "patient_identifier", "patient_id", "identifier"
    )
    for details in (
        get_first_live_names(db),
        get_first_live_addresses(db),
        identifiers,
    ):
        patients = patients.join(details, "patient_id", "left")
    return patients


def get_first_live_names(
    db: Database, columns: tuple[str, ...] = NAME_COLUMNS
) -> DataFrame:
    """Return each patient's first live name."""
    return _get_first_live_rows(db, "person_name", "person_id", *columns)


def get_first_live_addresses(
    db: Database, columns: tuple[str, ...] = ADDRESS_COLUMNS
) -> DataFrame:
    """Return each patient's first live address."""
    return _get_first_live_rows(db, "person_address", "person_id", *columns)


def get_phones(db: Database) -> DataFrame:
    """Return every live, non-blank ``phone`` without normalizing it."""
    is_phone = col("person_attribute_type_id") == db.codes.phone_attribute
    phones = db.live("person_attribute").filter(is_phone & has_text("value"))
    return phones.select(
        col("person_id").alias("patient_id"), col("value").alias("phone")
    )


def get_first_phones(db: Database) -> DataFrame:
    """Return one phone per patient. Phones have no entry order, so the minimum is used for deterministic results."""
    return get_phones(db).groupBy("patient_id").agg(F.min("phone").alias("phone"))


def get_patient_numbers(identifiers: DataFrame, codes: Vocabulary) -> DataFrame:
    """Return live clinic patient number rows, with ``identifier`` normalized for comparison."""
    patient_numbers = identifiers.filter(
        is_live() & (col("identifier_type") == codes.patient_number_type)
    )
    return patient_numbers.withColumn(
        "identifier", normalize_for_comparison("identifier")
    )


def _get_first_live_rows(
    db: Database, table: str, patient_key: str, *columns: str
) -> DataFrame:
    primary_key = f"{table}_id"
    live_rows = db.live(table).select(
        col(patient_key).alias("patient_id"), primary_key, *columns
    )
    return first_per_key(live_rows, ["patient_id"], [primary_key]).drop(primary_key)
