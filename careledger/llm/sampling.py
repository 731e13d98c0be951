"""Size-limited samples of labelled texts. Classifier weights are fitted only on these samples."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    get,
    lit,
    octet_length,
    when,
)

from careledger.llm.tables import select_id_and_text, seeded_uniform
from careledger.llm.tasks import Batches, slices
from careledger.operators.lookups import Lookup
from careledger.operators.sequences import preceding_frame
from careledger.sources.scratch import materialize

MAX_LABELS = 10_000


def collect_sample(
    df: DataFrame, column: str, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect rows in ascending ``draw`` order until reaching ``max_rows`` rows or ``max_bytes`` in ``column``."""
    top_rows = df.orderBy("draw").limit(max_rows)
    preceding_bytes = F.sum(octet_length(column)).over(
        preceding_frame(Window.orderBy("draw"))
    )
    within_budget = top_rows.withColumn("before", preceding_bytes).filter(
        coalesce("before", lit(0)) < max_bytes
    )
    return within_budget.drop("before").toArrow().sort_by("draw")


@dataclass(frozen=True)
class LabelledSample:
    """Untruncated ``texts`` in seeded random order, with ``classes`` as their indices into the sorted ``labels``.

    ``populations`` holds the row count of each label in the source table.
    """

    texts: pa.Array
    classes: np.ndarray
    labels: list
    populations: np.ndarray

    @classmethod
    def draw(
        cls, df: DataFrame, max_rows: int, max_bytes: int, seed: int
    ) -> LabelledSample:
        """Draw a stratified sample of non-null ``text`` and ``label``, splitting both limits evenly across labels.

        Each row's random value depends only on its text and label, and duplicate rows are sampled at most once.
        """
        totals = df.groupBy("label").agg(
            count("*").alias("n"), F.sum(octet_length("text")).alias("bytes")
        )
        totals = sorted(totals.limit(MAX_LABELS + 1).collect())
        if len(totals) > MAX_LABELS:
            raise ValueError(f"there are more than {MAX_LABELS} different labels")
        labels = [total.label for total in totals]
        label_counts = np.array([total.n for total in totals])
        if not totals:
            return cls(
                pa.array([], pa.string()), np.empty(0, np.int64), labels, label_counts
            )

        fractions = [
            min(max_rows / total.n, max_bytes / max(total.bytes, 1)) / len(totals)
            for total in totals
        ]
        indexed = df.select(
            "text", (array_position(lit(labels), col("label")) - 1).alias("class")
        )
        sample_key = seeded_uniform(seed, "text", "class") / get(
            lit(fractions), col("class").cast("int")
        )
        candidates = (
            indexed.withColumn("draw", sample_key).filter(col("draw") < 1).distinct()
        )
        sample = collect_sample(candidates, "text", max_rows, max_bytes)
        sample = sample.take(np.random.default_rng(seed).permutation(len(sample)))
        return cls(
            sample["text"].combine_chunks(),
            sample["class"].to_numpy(),
            labels,
            label_counts,
        )

    @classmethod
    def of_flag(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        flag_col: str,
        max_rows: int,
        max_bytes: int,
        seed: int,
    ) -> LabelledSample:
        """Sample documents joined to ``labels`` on ``doc_id``, using ``flag_col != 0`` as the binary label."""
        label = (col(flag_col).cast("long") != 0).alias("label")
        labels = labels.select(col("doc_id").cast("long"), label).dropna().distinct()
        counts = dict(labels.groupBy("label").count().collect())
        # Downsample the labels first so that the join does not have to shuffle document text.
        label_count = when(col("label"), counts.get(True, 0)).otherwise(
            counts.get(False, 0)
        )
        lookup = Lookup.of(
            labels.filter(seeded_uniform(seed, "doc_id") * label_count < max_rows),
            ["doc_id"],
        )
        sample = cls.draw(
            materialize(lookup.join_to_few(select_id_and_text(docs), "inner")),
            max_rows,
            max_bytes,
            seed,
        )
        return replace(
            sample,
            populations=np.array(
                [counts[label_value] for label_value in sample.labels]
            ),
        )

    def slices(self) -> Batches:
        """Return the texts in order as size-limited batches."""
        return slices([pa.record_batch({"text": self.texts})])
