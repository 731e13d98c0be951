"""Normalize patient records for linkage and compare pairs field by field.

A field's agreement level depends only on the two records. A value's frequency affects only its rarity, which is its
information content in bits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    datediff,
    least,
    levenshtein,
    lit,
    log2,
    md5,
    nullif,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)

from careledger.cohorts.demographics import (
    NAME_COLUMNS,
    get_first_live_addresses,
    get_first_live_names,
    get_live_patients,
)
from careledger.functions.text import to_ascii_letters, sex
from careledger.identity.clusters import get_valid_patient_numbers, get_valid_phones
from careledger.operators.grouping import stack_tables
from careledger.operators.key_filter import KeyFilter
from careledger.operators.lookups import Lookup
from careledger.operators.skew import (
    NO_HOT_KEYS,
    find_hot_keys,
    lookup_join,
    shuffled_lookup_join,
)
from careledger.sources.database import Database
from careledger.sources.scratch import materialize, stage, stage_compressed

# Demographic fields are single-valued; contact fields can have any number of values per record.
DEMOGRAPHIC_FIELDS = (*NAME_COLUMNS, "birthdate", "sex", "district", "neighbourhood")
CONTACT_FIELDS = ("number", "phone")
FIELDS = (*DEMOGRAPHIC_FIELDS, *CONTACT_FIELDS)

# Agreement levels for one field. A field missing from either record does not contribute to the match weight.
MISSING, DIFFERENT, CLOSE, SAME = -1, 0, 1, 2
# Maximum edit distance between names, and days between birth dates, for a CLOSE match.
MAX_EDITS = 2
MAX_DAYS = 366

_TEXT_FIELDS = tuple(name for name in DEMOGRAPHIC_FIELDS if name != "birthdate")
_FUZZY_MATCH_FIELDS = (*NAME_COLUMNS, "birthdate")


@dataclass(frozen=True)
class LinkageRecords:
    """Live patient records staged for linkage. ``size`` is the record count.

    ``rows`` has each ``id`` with its demographics and their rarities, a bitmask of non-null fields (``present``) and a
    hash of all fields (``content``). ``shared`` has ``id``, ``field``, ``value`` and ``bits`` for non-unique values.
    """

    rows: DataFrame
    shared: DataFrame
    size: int

    @classmethod
    def of(cls, db: Database) -> LinkageRecords:
        """Load the records and compute value frequencies."""
        contacts_by_field = {
            "number": get_valid_patient_numbers(db).toDF("id", "value"),
            "phone": get_valid_phones(db).toDF("id", "value"),
        }
        contacts = (
            stack_tables(contacts_by_field, "id", "value")
            .withColumnRenamed("table_name", "field")
            .distinct()
        )
        records = materialize(_get_demographics(db, contacts))
        record_count = records.count()
        as_strings = records.select(
            "id", *(col(name).cast("string") for name in DEMOGRAPHIC_FIELDS)
        )
        demographics = as_strings.unpivot("id", None, "field", "value").dropna()
        values = materialize(
            demographics.unionByName(
                lookup_join(contacts, records.select("id"), ["id"], "left_semi")
            )
        )
        rarity_bits = log2((record_count - 1) / (col("group_size") - 1))
        repeated_values = Lookup.of_repeats(values, ["field", "value"]).join_to(
            values, "inner"
        )
        shared = stage(
            repeated_values.withColumn("bits", rarity_bits).drop("group_size"),
            "shared-values",
        )
        rarities = shared.groupBy("id").agg(
            *map(_field_rarity_bits, DEMOGRAPHIC_FIELDS)
        )
        filled_bits = {
            f"{name}_bits": coalesce(
                f"{name}_bits", log2(lit(max(record_count - 1, 1)))
            )
            for name in DEMOGRAPHIC_FIELDS
        }
        return cls(
            stage(
                records.join(rarities, "id", "left").withColumns(filled_bits), "records"
            ),
            shared,
            record_count,
        )

    def compare(self, pairs: DataFrame) -> DataFrame:
        """Compute the agreement level for each of the ``FIELDS``, given distinct (``id``, ``other_id``) pairs.

        Where a field agrees, ``FIELD_bits`` is the rarity of the more common of the two values or, for a contact field,
        of the rarest shared value.
        """
        pairs = stage_compressed(
            pairs.select("id", "other_id").sortWithinPartitions("id", "other_id"),
            "pairs",
        )
        hot_keys = {key: find_hot_keys(pairs, [key]) for key in pairs.columns}
        contacts = self.shared.filter(col("field").isin(*CONTACT_FIELDS))
        right_contacts = contacts.drop("bits").withColumnRenamed("id", "other_id")
        filtered_pairs = KeyFilter.of(right_contacts.select("other_id")).narrow(pairs)
        shared_contacts = lookup_join(
            filtered_pairs, contacts, ["id"], "inner", hot=hot_keys["id"]
        ).join(right_contacts, right_contacts.columns)
        contact_rarities = Lookup.of(
            shared_contacts.groupBy(*pairs.columns).agg(
                *map(_field_rarity_bits, CONTACT_FIELDS)
            ),
            pairs.columns,
        )
        joined = contact_rarities.join_to_few(pairs, "left", hot=NO_HOT_KEYS)
        right_records = self.rows.select("id", struct("*")).toDF("other_id", "other")
        joined = shuffled_lookup_join(
            joined, self._packed(), ["id"], "inner", hot=hot_keys["id"]
        )
        joined = self._unpacked(
            shuffled_lookup_join(
                joined, right_records, ["other_id"], "inner", hot=hot_keys["other_id"]
            )
        )
        rarity_bits = {name: col(f"other.{name}_bits") for name in DEMOGRAPHIC_FIELDS}
        rarity_bits |= {
            name: least(f"one.{name}_bits", rarity_bits[name])
            for name in _FUZZY_MATCH_FIELDS
        }
        return joined.select(
            *pairs.columns,
            *(_compare_field(name).alias(name) for name in FIELDS),
            *(rarity_bits[name].alias(f"{name}_bits") for name in DEMOGRAPHIC_FIELDS),
            *(f"{name}_bits" for name in CONTACT_FIELDS),
        )

    def _packed(self) -> DataFrame:
        """Serialize the records compactly, since each one is shuffled with every pair it belongs to.

        ``line`` is a space-delimited string of the text fields (letters only), the rarities (each encoded as the number of
        other records with that value) and ``present``. Equal values are equally rare, so only fuzzy fields need a rarity.
        """
        text_cols = (coalesce(name, lit("")) for name in _TEXT_FIELDS)
        count_cols = (
            F.round(max(self.size - 1, 1) / F.pow(2, f"{name}_bits")).cast("long")
            for name in _FUZZY_MATCH_FIELDS
        )
        return self.rows.select(
            "id",
            "birthdate",
            concat_ws(" ", *text_cols, *count_cols, "present").alias("line"),
        )

    def _unpacked(self, pairs: DataFrame) -> DataFrame:
        """Deserialize the columns from :meth:`_packed` into the struct column ``one``."""
        names = (
            *_TEXT_FIELDS,
            *(f"{name}_bits" for name in _FUZZY_MATCH_FIELDS),
            "present",
        )
        values = {name: col("line")[index] for index, name in enumerate(names)}
        values |= {
            name: log2(max(self.size - 1, 1) / values[name].cast("long"))
            for name in names[len(_TEXT_FIELDS) : -1]
        }
        values["present"] = values["present"].cast("int")
        left_record = struct(
            "birthdate", *(value.alias(name) for name, value in values.items())
        )
        return pairs.withColumn("line", split("line", " ")).withColumn(
            "one", left_record
        )


def _get_demographics(db: Database, contacts: DataFrame) -> DataFrame:
    text_cols = {
        **{name: name for name in NAME_COLUMNS},
        "district": "county_district",
        "neighbourhood": "address5",
    }
    demographics = (
        get_live_patients(db)
        .join(get_first_live_names(db), "patient_id", "left")
        .join(
            get_first_live_addresses(db, ("county_district", "address5")),
            "patient_id",
            "left",
        )
        .select(
            col("patient_id").alias("id"),
            "birthdate",
            nullif(sex("gender"), lit("unknown")).alias("sex"),
            *(
                nullif(to_ascii_letters(column), lit("")).alias(name)
                for name, column in text_cols.items()
            ),
        )
    )
    contact_hashes = (
        bit_xor(when(col("field") == name, xxhash64("value"))).alias(name)
        for name in CONTACT_FIELDS
    )
    presence_mask = sum(
        col(name).isNotNull().cast("int") * (1 << index)
        for index, name in enumerate(FIELDS)
    )
    joined = demographics.join(
        contacts.groupBy("id").agg(*contact_hashes), "id", "left"
    )
    return joined.select(
        "id",
        *DEMOGRAPHIC_FIELDS,
        presence_mask.alias("present"),
        md5(to_json(struct(*FIELDS))).alias("content"),
    )


def _field_rarity_bits(field: str) -> Column:
    return F.max(when(col("field") == field, col("bits"))).alias(f"{field}_bits")


def _compare_field(field: str) -> Column:
    both_present_mask = col("one.present").bitwiseAND(col("other.present"))
    level = when(bit_get(both_present_mask, lit(FIELDS.index(field))) == 0, MISSING)
    if field in CONTACT_FIELDS:
        return level.when(col(f"{field}_bits").isNotNull(), SAME).otherwise(DIFFERENT)
    left = col(f"one.{field}")
    right = col(f"other.{field}")
    level = level.when(left == right, SAME)
    if field in NAME_COLUMNS:
        level = level.when(levenshtein(left, right, MAX_EDITS) >= 0, CLOSE)
    if field == "birthdate":
        level = level.when(F.abs(datediff(left, right)) <= MAX_DAYS, CLOSE)
    return level.otherwise(DIFFERENT)
