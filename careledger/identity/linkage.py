"""Probabilistic record linkage: identify records from different facilities that belong to the same person."""

from __future__ import annotations

from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from careledger.cohorts.demographics import PROFILE_TABLES
from careledger.identity.candidates import CandidateSearch, sample_random_pairs
from careledger.identity.comparison import LinkageRecords
from careledger.identity.mixture import LinkageModel
from careledger.operators.components import connected_components
from careledger.sources.database import Database, Source, open_database
from careledger.sources.delivery import deliver
from careledger.sources.scratch import materialize

_TABLES = (*PROFILE_TABLES, "person_attribute")
_WEIGHTS_SCHEMA = (
    "field string, outcome string, same_person double, strangers double, weight double"
)
# Train on the candidate pairs that could reach this match probability under the initial model.
_MIN_TRAINING_PROBABILITY = 0.5


@dataclass(frozen=True)
class Linker:
    """Links a database's records using a candidate pair search and a scoring model."""

    records: LinkageRecords
    search: CandidateSearch
    model: LinkageModel

    @classmethod
    def untrained(cls, db: Database) -> Linker:
        """Create a linker with the initial model parameters."""
        records = LinkageRecords.of(db)
        model = LinkageModel.first_guess(
            records.compare(sample_random_pairs(records)), records.size
        )
        return cls(records, CandidateSearch.of(records), model)

    def trained(self) -> Linker:
        """Return a copy of this linker with the model fitted to its candidate pairs."""
        return replace(
            self, model=self.model.fitted(self.candidates(_MIN_TRAINING_PROBABILITY))
        )

    def candidates(self, min_probability: float) -> DataFrame:
        """Return field comparisons for the candidate pairs.

        Candidates include every pair that reaches ``min_probability`` and every pair that shares a rare value.
        """
        return self.records.compare(self.search.pairs(self.model, min_probability))

    def links_among(self, comparisons: DataFrame, min_probability: float) -> DataFrame:
        """Return ``id``, ``other_id`` and ``probability`` for pairs meeting the probability and evidence thresholds."""
        scored = comparisons.withColumns(
            {"probability": self.model.probability(), "evidence": self.model.evidence()}
        )
        # Materialize to prevent predicate pushdown into the joins, which would duplicate each comparison many times.
        scored = materialize(scored.select("id", "other_id", "probability", "evidence"))
        has_min_evidence = col("evidence") >= self.model.evidence_needed(0)
        return scored.filter(
            has_min_evidence & (col("probability") >= min_probability)
        ).drop("evidence")


def learned_record_linkage(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    min_probability: float = 0.9,
) -> DataFrame:
    """Link non-voided records of the same person by name, birth date, sex, address, phone and patient number.

    Match weights are learned from the data, and common values carry less weight than rare ones. A shared patient
    number therefore does not link records that differ in every other field, and a misspelt name does not prevent a
    match. The result is equivalent to scoring all pairs, except that records identical in every field are linked
    through the one with the lowest id. Records are not merged.

    Writes the learned ``match_weights`` and the ``links`` table. Returns ``links``, which holds both ids, the match
    probability, and ``person_id``, the lowest id in the pair's connected component.
    """
    db = open_database(spark, source, *_TABLES)
    linker = Linker.untrained(db).trained()
    links = linker.links_among(linker.candidates(min_probability), min_probability)
    links = links.toDF("patient_id", "other_patient_id", "probability")
    components = connected_components(
        links.select("patient_id", "other_patient_id")
    ).toDF("other_patient_id", "person_id")
    tables = {
        "links": links.join(components, "other_patient_id").select(
            *links.columns, "person_id"
        ),
        "match_weights": spark.createDataFrame(
            pa.table(linker.model.weights()), _WEIGHTS_SCHEMA
        ),
    }
    with deliver(
        db, _TABLES, output, "learned_record_linkage", min_probability
    ) as delivery:
        return delivery.write_all(tables)["links"]
