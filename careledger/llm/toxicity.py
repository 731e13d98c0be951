"""Toxicity scoring with a bag of subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

A text is represented by the mean embedding of its character n-grams and classified by a linear softmax layer. Every
hashed n-gram has an embedding, and the embedding table is trained jointly with the classifier.

Insults make up only a few words in hundreds, so a group lasso penalty keeps embeddings at zero unless the labels
support them. This limits overfitting on small training sets and keeps language or topic from becoming a proxy for the
label. Training also uses misspelling augmentation and n-gram dropout, so detecting a word never relies on one n-gram.
"""

from __future__ import annotations

import random
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from careledger.llm import arrays
from careledger.llm.character_grams import Bags, CharacterBatch
from careledger.llm.learning import Adam, GroupLassoAdam, softmax
from careledger.llm.misspelling import generate_hard_negative, generate_misspelling
from careledger.llm.sampling import LabelledSample
from careledger.llm.tables import select_id_and_text, spread
from careledger.llm.tasks import map_slices
from careledger.llm.words import Words

_NGRAM_ORDERS = range(3, 7)
_HASH_BITS = 22
# Frequencies are expressed per thousand n-grams, which keeps the embeddings near unit norm.
_NGRAM_RATE_SCALE = 1000
# Smooth each mean with this many zero vectors (about 60 words) so that one n-gram can't flag a short text as toxic.
_SMOOTHING_NGRAMS = 1000
_WORDS_PER_CALL = 2**16
# Misspelling a word has little effect unless its n-grams together contribute this much to the log odds.
_INFORMATIVE_THRESHOLD = 1.0


@dataclass(frozen=True)
class ToxicityTraining:
    """Training configuration. Sampling takes at most ``sample_rows`` labelled texts and stops at ``sample_bytes``.

    The penalty on an embedding's norm is ``penalty / sqrt(n_texts)``, plus ``common_penalty`` times the n-gram's
    frequency per thousand in clean text. Each of the ``passes`` runs ``steps`` optimizer steps over the texts and
    ``noisy_copies`` newly augmented copies of them.
    """

    sample_rows: int = 3000
    sample_bytes: int = 8 * 2**20
    dimensions: int = 8
    passes: int = 4
    steps: int = 120
    learning_rate: float = 0.3
    penalty: float = 0.008
    common_penalty: float = 0.2
    ridge: float = 1e-5
    dropout: float = 0.6
    noisy_copies: int = 3
    lookalikes: float = 0.15
    seed: int = 0

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Train on ``docs`` and ``labels`` (columns ``doc_id`` and ``toxic``). Any non-zero label is toxic.

        Rows with nulls are dropped and repeated rows are deduplicated. If either class has no examples, the model
        predicts a constant: the fraction of toxic labels, or 0 if there are no labels.
        """
        sample = LabelledSample.of_flag(
            docs, labels, "toxic", self.sample_rows, self.sample_bytes, self.seed
        )
        return self.fit_sample(sample)

    def fit_sample(self, sample: LabelledSample) -> ToxicityModel:
        """Train on a sample with boolean labels.

        Each pass computes the gradient of the full embedding table to select an active set. A zero embedding whose
        gradient does not exceed its penalty would stay zero, so the pass optimizes only the others.
        """
        class_counts = np.bincount(sample.classes, minlength=2)
        if not class_counts.all():
            toxic_rate = np.dot(sample.labels, sample.populations) / max(
                sample.populations.sum(), 1
            )
            bias = np.log(np.clip([1 - toxic_rate, toxic_rate], 1e-300, None))
            return ToxicityModel(
                np.empty(0, np.int64), np.zeros((0, 1)), np.zeros((1, 2)), bias
            )
        features = _TrainingFeatures.of(sample)
        rng = random.Random(self.seed)
        clean_rates = features.by_subword((sample.classes == 0) / class_counts[0])
        penalties = self.penalty / len(
            sample.classes
        ) ** 0.5 + self.common_penalty * clean_rates.astype(np.float32)
        weights = np.random.default_rng(self.seed).normal(size=(self.dimensions, 2))
        model = ToxicityModel(
            np.empty(0, np.int64),
            np.zeros((0, self.dimensions)),
            _normalize_weights(weights),
            np.zeros(2),
        )
        for remaining_passes in reversed(range(self.passes)):
            augmented = features.with_noise(
                model, self.noisy_copies, self.lookalikes, rng
            )
            # Start with higher penalties so that the most predictive n-grams are selected first.
            model = self._improve(model, augmented, penalties, remaining_passes)
        # Training used balanced class weights, so restore the class priors of the full labelled set.
        return ToxicityModel(
            model.subwords,
            model.embeddings,
            model.weights,
            model.bias + np.log(sample.populations),
        )

    def _improve(
        self,
        model: ToxicityModel,
        features: _TrainingFeatures,
        penalties: np.ndarray,
        remaining_passes: int,
    ) -> ToxicityModel:
        penalties = penalties + (2**remaining_passes - 1) * penalties.min()
        sample_weights = 0.5 / np.bincount(features.classes)[features.classes]
        errors = (
            softmax(features.bags.times(features.word_logits(model)) + model.bias)[:, 1]
            - features.classes
        ) * sample_weights
        subwords = np.union1d(
            model.subwords,
            np.flatnonzero(np.abs(features.by_subword(errors)) > penalties),
        )
        embeddings = np.zeros((len(subwords), self.dimensions))
        embeddings[np.searchsorted(subwords, model.subwords)] = model.embeddings
        model = ToxicityModel(
            subwords, embeddings, model.weights.copy(), model.bias.copy()
        )
        bags = features.bags.through(model.known(features.spellings))

        embedding_optimizer = GroupLassoAdam(embeddings, penalties[subwords])
        linear_optimizer = Adam(model.weights, model.bias)
        rng = np.random.default_rng([self.seed, remaining_passes])
        for step in range(self.steps):
            learning_rate = self.learning_rate * (1 - step / self.steps)
            dropout_mask = (
                rng.random(len(bags.values), np.float32) >= self.dropout
            ) / np.float32(1 - self.dropout)
            masked_bags = Bags(bags.columns, bags.values * dropout_mask, bags.bounds)
            embedding_grad, weight_grad, bias_grad = model.gradients(
                masked_bags, features.classes, sample_weights
            )
            embedding_optimizer.step(
                learning_rate, embedding_grad + self.ridge * embeddings
            )
            linear_optimizer.step(learning_rate / 10, weight_grad, bias_grad)
            # Renormalize, or the model could avoid the penalty by growing the weights and shrinking the embeddings.
            model.weights[:] = _normalize_weights(model.weights)
        is_nonzero = embeddings.any(axis=1)
        return ToxicityModel(
            subwords[is_nonzero], embeddings[is_nonzero], model.weights, model.bias
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: hashed ``subwords``, their non-zero ``embeddings``, and softmax ``weights`` and ``bias``."""

    subwords: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return self._softmax(self.bags(texts))[:, 1]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a toxicity ``score`` from 0 to 1 for its full text.

        Null or empty text is scored from the bias alone. Long texts are averaged in full, so they need more insults to
        score high. Identical texts get identical scores regardless of ``doc_id``, which may be null or duplicated.
        Other columns are ignored. Empty input returns an empty DataFrame.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            return pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": broadcast_model.value.probabilities(batch["text"]),
                }
            )

        return map_slices(
            spread(select_id_and_text(docs)), score_batch, "doc_id long, score double"
        )

    def bags(self, texts: pa.Array) -> Bags:
        """Return the frequency of each of the model's subwords in each text, per thousand n-grams."""
        parts = []
        ngram_counts = np.full(len(texts), _SMOOTHING_NGRAMS)
        for buckets, bounds in CharacterBatch.of(texts, masks=True).grams(
            _NGRAM_ORDERS, _HASH_BITS
        ):
            in_vocab_bags = self.known(
                Bags(buckets, np.broadcast_to(1, len(buckets)), bounds)
            )
            parts.append((in_vocab_bags.columns, in_vocab_bags.bounds))
            ngram_counts += np.diff(bounds)
        return Bags.count(
            parts, len(texts), len(self.subwords).bit_length()
        ).divided_by(ngram_counts / _NGRAM_RATE_SCALE)

    def known(self, bags: Bags) -> Bags:
        """Map the hashes in ``bags`` to embedding row indices, dropping those whose embedding is zero."""
        subword_ids = self._numbers.take(bags.columns)
        positions = np.flatnonzero(subword_ids)
        return Bags(
            subword_ids[positions] - 1,
            bags.values[positions],
            np.searchsorted(positions, bags.bounds),
        )

    def gradients(
        self, bags: Bags, classes: np.ndarray, sample_weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gradients of the weighted cross-entropy with respect to the embeddings, weights and bias."""
        errors = (self._softmax(bags)[:, 1] - classes) * sample_weights
        logit_grad = np.outer(bags.summed(errors, len(self.subwords)), [-1, 1])
        return (
            logit_grad @ self.weights.T,
            self.embeddings.T @ logit_grad,
            errors.sum() * np.array([-1, 1]),
        )

    def _softmax(self, bags: Bags) -> np.ndarray:
        # Averaging commutes with the linear layer, so project the embeddings first: there are fewer of them than texts.
        return softmax(bags.times(self.embeddings @ self.weights) + self.bias)

    @cached_property
    def _numbers(self) -> np.ndarray:
        """Lookup table from hash to 1-based subword id, with 0 for out-of-vocabulary hashes."""
        lookup = np.zeros(2**_HASH_BITS, np.min_scalar_type(len(self.subwords)))
        lookup[self.subwords] = np.arange(1, len(self.subwords) + 1)
        return lookup


@dataclass(frozen=True)
class _TrainingFeatures:
    """Each text's word frequencies per thousand n-grams (``bags``) and each word's n-gram counts (``spellings``)."""

    bags: Bags
    classes: np.ndarray
    words: pa.Array
    spellings: Bags

    @classmethod
    def of(cls, sample: LabelledSample) -> _TrainingFeatures:
        batches = [
            Words.of(CharacterBatch.of(docs["text"], masks=True).texts())
            for docs in sample.slices()
        ]
        merged_vocab = pa.concat_arrays(
            [batch.vocabulary for batch in batches]
        ).dictionary_encode()
        ids_by_batch = np.split(
            merged_vocab.indices.to_numpy(),
            np.cumsum([len(batch.vocabulary) for batch in batches]),
        )
        words = merged_vocab.dictionary.cast(pa.string())
        word_counts = Bags.stack(
            [
                Bags.count(
                    [(word_ids[batch.codes], batch.bounds)],
                    len(batch.counts),
                    len(words).bit_length(),
                )
                for word_ids, batch in zip(ids_by_batch, batches)
            ]
        )
        word_ngrams = _count_char_ngrams(words)
        ngram_counts = (
            word_counts.times(
                arrays.segment_sums(word_ngrams.values, word_ngrams.bounds)[:, None]
            )[:, 0]
            + _SMOOTHING_NGRAMS
        )
        return cls(
            word_counts.divided_by(ngram_counts / _NGRAM_RATE_SCALE),
            sample.classes,
            words,
            word_ngrams,
        )

    def word_logits(self, model: ToxicityModel) -> np.ndarray:
        return model.known(self.spellings).times(model.embeddings @ model.weights)

    def by_subword(self, text_weights: np.ndarray) -> np.ndarray:
        """Sum each hashed n-gram's frequency over all texts, weighted by ``text_weights``."""
        return self.spellings.summed(
            self.bags.summed(text_weights, len(self.words)), 2**_HASH_BITS
        )

    def with_noise(
        self,
        model: ToxicityModel,
        n_copies: int,
        hard_negative_rate: float,
        rng: random.Random,
    ) -> _TrainingFeatures:
        """Return these features with ``n_copies`` augmented copies appended.

        Each copy misspells the words that are informative to the model, and may scale down a toxic text's frequencies.
        In ``hard_negative_rate`` of the clean texts, a lookalike of an informative word replaces the bag's last word.
        """
        bags = self.bags
        is_informative = (
            np.abs(np.diff(self.word_logits(model))[:, 0]) > _INFORMATIVE_THRESHOLD
        )
        positions = np.flatnonzero(is_informative[bags.columns])
        if not (
            informative_words := self.words.take(bags.columns[positions]).to_pylist()
        ):
            return self
        negative_positions = (
            bags.bounds[1:][(self.classes == 0) & (np.diff(bags.bounds) > 0)] - 1
        )
        negative_positions = np.array(
            [pos for pos in negative_positions if rng.random() < hard_negative_rate],
            np.int64,
        )
        positions = np.append(positions, negative_positions)
        parts = [bags]
        variants = []
        for _ in range(n_copies):
            columns = bags.columns.copy()
            columns[positions] = (
                len(self.words) + len(variants) + np.arange(len(positions))
            )
            variants += [generate_misspelling(word, rng) for word in informative_words]
            variants += [
                generate_hard_negative(word, rng)
                for word in rng.choices(informative_words, k=len(negative_positions))
            ]
            dilution = np.array(
                [
                    rng.choice([1, 1, 2, 3]) if is_toxic else 1
                    for is_toxic in self.classes
                ]
            )
            parts.append(Bags(columns, bags.values, bags.bounds).divided_by(dilution))
        words = pa.array(variants, pa.string())
        word_ngrams = Bags.stack([self.spellings, _count_char_ngrams(words)])
        classes = np.tile(self.classes, len(parts))
        return _TrainingFeatures(
            Bags.stack(parts),
            classes,
            pa.concat_arrays([self.words, words]),
            word_ngrams,
        )


def _count_char_ngrams(words: pa.Array) -> Bags:
    batches = (
        words[start : start + _WORDS_PER_CALL]
        for start in range(0, len(words) + 1, _WORDS_PER_CALL)
    )
    batch_ngrams = (
        (
            CharacterBatch.of(batch, masks=True).grams(_NGRAM_ORDERS, _HASH_BITS),
            len(batch),
        )
        for batch in batches
    )
    return Bags.stack(
        [Bags.count(ngrams, n_words, _HASH_BITS) for ngrams, n_words in batch_ngrams]
    )


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    return weights / np.linalg.norm(np.diff(weights))
