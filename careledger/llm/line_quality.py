"""Line-level document quality scoring with a linear-chain conditional random field (CRF).

The CRF labels each line good or bad from its structural features and those of its neighbours. The forward-backward
algorithm gives each line's marginal probability of being good. A document's score is the length-weighted mean of these
probabilities: the expected fraction of its text that is good.

Lines inherit their document's label. Trained on those alone, the CRF would learn that labels never change within a
text, so the training data is augmented with texts spliced from consecutive lines of two documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from careledger.llm import arrays
from careledger.llm.chain_crf import ChainCRF
from careledger.llm.line_features import N_EDGE_KINDS, N_FEATURES, LineFeatures
from careledger.llm.sampling import LabelledSample
from careledger.llm.tables import select_id_and_text, spread
from careledger.llm.tasks import map_slices

_MAX_SPLICED_RUN = 6


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings. Sampling of labelled texts stops once it reaches ``sample_rows`` or ``sample_bytes``.

    ``spliced`` is the ratio of spliced texts to real ones.
    """

    sample_rows: int = 6000
    sample_bytes: int = 16 * 2**20
    spliced: float = 0.25
    steps: int = 80
    penalty: float = 1.0
    seed: int = 0

    def fit(self, docs_df: DataFrame, labels_df: DataFrame) -> QualityModel:
        """Train on documents and their labels (``doc_id`` and ``quality``). Any non-zero label counts as good.

        Rows with nulls are skipped and duplicates count once. With no labelled lines, every line scores 0.5.
        """
        sample = LabelledSample.of_flag(
            docs_df,
            labels_df,
            "quality",
            self.sample_rows,
            self.sample_bytes,
            self.seed,
        )
        return self.fit_sample(sample)

    def fit_sample(self, sample: LabelledSample) -> QualityModel:
        """Train on a sample with boolean labels."""
        lines = LineFeatures.stack(
            [LineFeatures.of(batch["text"]) for batch in sample.slices()]
            or [LineFeatures.of(sample.texts)]
        )
        line_labels = np.repeat(
            np.array(sample.labels, bool)[sample.classes], np.diff(lines.bounds)
        )
        spliced_indices, bounds = self._splice(lines.bounds)
        chains = LineFeatures.stack(
            [lines, lines.rearranged(spliced_indices, bounds)]
        ).chains()
        targets = np.append(line_labels, line_labels[spliced_indices])
        return QualityModel(
            ChainCRF.fit(
                chains, targets, N_FEATURES, N_EDGE_KINDS, self.steps, self.penalty
            )
        )

    def _splice(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return line indices and bounds of synthetic texts, each joining line spans from two sampled texts."""
        rng = np.random.default_rng(self.seed)
        non_empty_ids = np.flatnonzero(np.diff(bounds))
        text_ids = rng.choice(non_empty_ids, 2 * int(self.spliced * len(non_empty_ids)))
        starts = rng.integers(bounds[text_ids], bounds[text_ids + 1])
        lengths = np.minimum(
            rng.integers(_MAX_SPLICED_RUN, size=len(text_ids)) + 1,
            bounds[text_ids + 1] - starts,
        )
        return (
            arrays.concat_ranges(starts, lengths),
            arrays.lengths_to_bounds(lengths)[::2],
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained document quality model."""

    field: ChainCRF

    def assess(self, texts: pa.Array) -> pa.RecordBatch:
        """Compute ``score`` and ``line_scores`` for each text. Texts must be non-null."""
        lines = LineFeatures.of(texts)
        probs = self.field.marginals(lines.chains())
        scores = arrays.segment_sums(
            probs * lines.lengths, lines.bounds
        ) / arrays.segment_sums(lines.lengths, lines.bounds).clip(1)
        return pa.record_batch(
            {
                "score": scores.clip(0, 1),
                "line_scores": arrays.to_lists(probs, lines.bounds),
            }
        )

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Score each row, returning ``doc_id``, a ``score`` from 0 to 1, and ``line_scores`` for its non-blank lines.

        Null, empty and blank texts score 0. Each text is scored as a single chain, whatever its length. Identical texts
        get identical scores regardless of ``doc_id``, which may be null or duplicated. Other columns are ignored. Empty
        input produces empty output.
        """

        def score_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
            return self.assess(batch["text"]).add_column(0, "doc_id", batch["doc_id"])

        schema = "doc_id long, score double, line_scores array<double>"
        return map_slices(spread(select_id_and_text(docs_df)), score_slice, schema)
