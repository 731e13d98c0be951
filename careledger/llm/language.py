"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are fitted on a bounded sample with
follow-the-regularised-leader (FTRL; McMahan et al., 2013), whose elastic-net penalty leaves most of them exactly zero.
A fifth of the sample is held out to calibrate the probabilities by temperature scaling (Guo et al., 2017).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from careledger.llm import arrays
from careledger.llm.character_grams import Bags, CharacterBatch
from careledger.llm.learning import softmax
from careledger.llm.sampling import LabelledSample
from careledger.llm.tables import select_id_and_text, spread
from careledger.llm.tasks import Batches, map_partitions, map_slices, slices

UNDETERMINED = "und"

_NGRAM_ORDERS = range(1, 4)
_HASH_BITS = 18
_CALIBRATION_SHARE = 0.2
_MAX_EXCERPT_WORDS = 12


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings. Weights are fitted on a sample that stops growing at ``sample_rows`` or ``sample_bytes``.

    The sample is augmented with a short excerpt of each text, since short texts are the hardest to classify.
    """

    sample_rows: int = 4000
    sample_bytes: int = 16 * 2**20
    updates: int = 12_000
    learning_rate: float = 1.0
    l1: float = 0.05
    l2: float = 0.01
    seed: int = 0

    def fit(self, labelled: DataFrame) -> LanguageModel:
        """Train on the ``text`` and ``lang`` columns, skipping rows with a null language or no letters."""
        train_df = labelled.select(
            col("text").cast("string"), col("lang").cast("string").alias("label")
        )
        train_df = train_df.filter(
            col("label").isNotNull() & col("text").rlike(r"\p{L}")
        )
        sample = LabelledSample.draw(
            train_df, self.sample_rows, self.sample_bytes, self.seed
        )
        doc_freqs = _compute_document_frequencies(train_df.select("text"))
        idf = (np.log((1 + sample.populations.sum()) / (1 + doc_freqs)) + 1).astype(
            np.float32
        )
        return self.fit_sample(sample, idf)

    def fit_sample(self, sample: LabelledSample, idf: np.ndarray) -> LanguageModel:
        """Train on a sample, given each hash bucket's inverse document frequency."""
        if not len(sample.texts):
            return LanguageModel(
                sample.labels,
                idf,
                np.empty(0, np.int32),
                np.zeros((0, len(sample.labels))),
                1.0,
            )
        rng = np.random.default_rng(self.seed)
        batches = [
            *(batch["text"] for batch in sample.slices()),
            _sample_excerpts(sample.texts, rng),
        ]
        features = Bags.stack(
            [_tf_idf(CharacterBatch.of(texts), idf) for texts in batches]
        )
        classes = np.tile(sample.classes, 2)
        is_holdout = np.tile(_select_calibration_holdout(sample.classes), 2)
        buckets = np.flatnonzero(np.bincount(features.columns, minlength=1))
        features = Bags(
            _build_bucket_index(buckets).take(features.columns),
            features.values,
            features.bounds,
        )

        order = np.resize(
            rng.permutation(np.flatnonzero(~is_holdout)),
            max(self.updates, len(features)),
        )
        weights = self._follow_the_leader(
            features, classes, order, (len(buckets), len(sample.labels))
        )
        temperature = _fit_temperature(
            features.times(weights)[is_holdout], classes[is_holdout]
        )
        nonzero = weights.any(axis=1)
        return LanguageModel(
            sample.labels,
            idf,
            buckets[nonzero],
            weights[nonzero].astype(np.float32),
            temperature,
        )

    def _follow_the_leader(
        self, features: Bags, classes: np.ndarray, order: np.ndarray, shape: tuple
    ) -> np.ndarray:
        """Fit weights with FTRL-Proximal. Each update minimises the cumulative linearised loss plus the penalties.

        As in the paper, ``z`` accumulates adjusted gradients and ``n`` accumulates squared gradients.
        """
        z = np.zeros(shape, np.float32)
        n = np.zeros(shape, np.float32)

        def compute_weights(z_i: np.ndarray, n_i: np.ndarray) -> np.ndarray:
            return (z_i.clip(-self.l1, self.l1) - z_i) / (
                (0.1 + np.sqrt(n_i)) / self.learning_rate + self.l2
            )

        for row in order:
            columns, values = features.row(row)
            z_i, n_i = z.take(columns, axis=0), n.take(columns, axis=0)
            weights = compute_weights(z_i, n_i)
            errors = softmax(values @ weights)
            errors[classes[row]] -= 1
            gradient = np.outer(values, errors)
            n[columns] = new_n_i = n_i + gradient**2
            z[columns] = (
                z_i
                + gradient
                - (np.sqrt(new_n_i) - np.sqrt(n_i)) / self.learning_rate * weights
            )
        return compute_weights(z, n)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Only ``buckets`` with a non-zero weight have a row in ``weights``."""

    languages: list[str]
    rarity: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray
    temperature: float

    def identify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's most likely language and its probability."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        characters = CharacterBatch.of(texts)
        features = _tf_idf(characters, self.rarity)
        bucket_index, weights = self._lookup
        logits = Bags(
            bucket_index.take(features.columns), features.values, features.bounds
        ).times(weights)
        predictions = np.where(
            characters.has_letter, logits.argmax(axis=1), len(self.languages)
        )
        scores = softmax(logits / self.temperature).max(axis=1) * characters.has_letter
        return pa.array([*self.languages, UNDETERMINED]).take(predictions), scores

    def predict(self, docs_df: DataFrame) -> DataFrame:
        """Classify each row's full text, returning ``doc_id``, ``lang_pred`` and its probability as ``score``.

        Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
        Ties go to the language that sorts first. Identical texts get identical results regardless of ``doc_id``, which
        may be null or duplicated. Other columns are ignored. Empty input produces empty output.
        """
        broadcast_model = docs_df.sparkSession.sparkContext.broadcast(self)

        def predict_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
            languages, scores = broadcast_model.value.identify(batch["text"])
            return pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}
            )

        return map_slices(
            spread(select_id_and_text(docs_df)),
            predict_slice,
            "doc_id long, lang_pred string, score double",
        )

    @cached_property
    def _lookup(self) -> tuple[np.ndarray, np.ndarray]:
        return _build_bucket_index(self.buckets), np.pad(self.weights, [(0, 1), (0, 0)])


def _build_bucket_index(buckets: np.ndarray) -> np.ndarray:
    """Map every hash bucket to its position in ``buckets``, or to ``len(buckets)`` if it is absent."""
    bucket_index = np.full(2**_HASH_BITS, len(buckets))
    bucket_index[buckets] = np.arange(len(buckets))
    return bucket_index


def _count_ngrams(characters: CharacterBatch) -> Bags:
    return Bags.count(
        characters.grams(_NGRAM_ORDERS, _HASH_BITS),
        len(characters.has_letter),
        _HASH_BITS,
    )


def _tf_idf(characters: CharacterBatch, idf: np.ndarray) -> Bags:
    """Compute L2-normalised TF-IDF vectors with sublinear term frequencies."""
    counts = _count_ngrams(characters)
    values = (1 + np.log(counts.values)) * idf.take(counts.columns)
    return Bags(counts.columns, values, counts.bounds).divided_by(
        np.sqrt(arrays.segment_sums(values**2, counts.bounds))
    )


def _compute_document_frequencies(texts_df: DataFrame) -> np.ndarray:
    """Return each hash bucket's document frequency. Counts are pre-aggregated per partition before the shuffle."""
    partial_counts_df = map_partitions(
        spread(texts_df), _count_documents_per_bucket, "bucket long, holders long"
    )
    totals = (
        partial_counts_df.groupBy("bucket")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(2**_HASH_BITS)
    doc_freqs[totals["bucket"].to_numpy()] = totals["holders"].to_numpy()
    return doc_freqs


def _count_documents_per_bucket(batches: Batches) -> Batches:
    doc_freqs = np.zeros(2**_HASH_BITS, np.int64)
    for batch in slices(batches):
        doc_freqs += np.bincount(
            _count_ngrams(CharacterBatch.of(batch["text"])).columns,
            minlength=len(doc_freqs),
        )
    yield pa.record_batch(
        {"bucket": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
    )


def _sample_excerpts(texts: pa.Array, rng: np.random.Generator) -> pa.Array:
    """Sample a short span of consecutive words from a random position in each text."""
    excerpts = []
    for text in texts.cast(pa.large_binary()):
        words = text.as_py().split()
        start = rng.integers(max(len(words), 1))
        excerpts.append(
            b" ".join(words[start : start + 1 + rng.integers(_MAX_EXCERPT_WORDS)])
        )
    return pa.array(excerpts)


def _select_calibration_holdout(classes: np.ndarray) -> np.ndarray:
    """Return a stratified holdout mask for calibration. Languages with very few texts have none held out."""
    is_holdout = np.zeros(len(classes), dtype=bool)
    for class_id in np.unique(classes):
        indices = np.flatnonzero(classes == class_id)
        is_holdout[indices[: int(len(indices) * _CALIBRATION_SHARE)]] = True
    return is_holdout


def _fit_temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """Find the temperature that minimises cross-entropy by grid search.

    Label smoothing allows for one extra error, which keeps the optimum finite when every prediction is correct.
    """
    if not len(classes):
        return 1.0
    n_texts, n_classes = logits.shape
    targets = (n_texts * np.eye(n_classes)[classes] + 1 / n_classes) / (n_texts + 1)
    candidates = np.geomspace(1 / 16, 16, 161)
    losses = [
        -(targets * np.log(softmax(logits / candidate).clip(1e-300))).sum()
        for candidate in candidates
    ]
    return float(candidates[np.argmin(losses)])
