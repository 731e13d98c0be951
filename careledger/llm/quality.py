"""Filter out documents that are outliers for their language and source, using only DataFrame operations.

Two base rules run first: a minimum word count and a maximum repetition ratio. Each remaining document is converted to a
feature vector of rates, and is rejected if its Mahalanobis distance from a robust estimate of its cohort exceeds a
threshold. Symbols are therefore normal in a code source but anomalous in a prose source. Length is not a feature, since
a long document is not a low-quality one.

Rates are square-root transformed so that their sampling variance depends only on document length. All scales and
correlations thus come from the cohort. Documents that are short for their cohort are noisier and get more tolerance.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from careledger.functions.logic import any_of
from careledger.llm.robust_covariance import RobustCovariance, chi_squared_quantile
from careledger.llm.tables import (
    WORD_PATTERN,
    select_id_and_text,
    spread,
    text_or_empty,
)
from careledger.operators.lookups import Lookup
from careledger.sources.scratch import materialize

# (numerator, denominator, numerator increment per random event) for each rate. A repeated trigram adds six words.
RATES = (
    ("word_chars", "n_words", 1),
    ("n_symbols", "n_words", 1),
    ("n_dup_lines", "n_lines", 1),
    ("n_repeat_words", "n_words", 6),
    ("n_capitals", "word_chars", 1),
)

# Grouping keys for each cohort level, from the most specific to the whole corpus.
_COHORT_KEYS = [("lang", "source"), ("lang",), ()]
_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
]


def compute_text_statistics(texts: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with count columns, computed per row in O(n log n) time for n words.

    ``n_words`` and ``word_chars``: words and their code points. ``n_symbols``: characters in ``#*$%&|<>``.
    ``n_lines``: lines containing a word; ``n_dup_lines``: those that duplicate an earlier line. ``n_repeat_words``:
    words covered by a trigram that occurs more than once. ``n_capitals``: upper-case letters.
    """
    words, lines = col("_words"), col("_lines")
    tokenized = texts.withColumns(
        {
            "_words": regexp_extract_all("text", lit(WORD_PATTERN), 0),
            "_lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    repeated_positions = array_distinct(
        flatten(transform("_starts", lambda i: array(i, i + 1, i + 2)))
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": size(repeated_positions),
        "n_lines": size(lines),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
    }
    count_cols = (counts[name].cast("long").alias(name) for name in _COUNT_COLUMNS)
    return _with_repeated_trigrams(tokenized, words, "_starts").select(
        *texts.drop("text").columns, *count_cols
    )


@dataclass(frozen=True)
class QualityRules:
    """Document quality rules. ``false_alarms`` caps the outlier false positive rate for a normally distributed cohort.

    Each document is compared with those of the same ``lang`` and ``source`` that pass the base rules. With fewer than
    ``min_cohort`` of them, the cohort falls back to the language, then the corpus; after that, only base rules apply.

    A null ``lang`` or ``source`` is treated as a regular value. Null or empty text has no words and is rejected; long
    text is never truncated. Every row is evaluated and counts towards its cohort, including duplicates and rows with a
    null ``doc_id``. Empty input produces empty output.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    false_alarms: float = 1e-4
    support: float = 0.75
    min_cohort: int = 30

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.false_alarms < 1:
            raise ValueError(
                "ask for at least one word, and a share of false alarms between 0 and 1"
            )

    def assess(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, :func:`compute_text_statistics` counts, ``base_failed``, ``kept`` and
        Mahalanobis ``distance`` (null if not computed). Other columns are ignored.
        """
        return self._judge(docs).select(
            "doc_id", *_COUNT_COLUMNS, "base_failed", "kept", "distance"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the quality rules, preserving all columns."""
        keys = ["doc_id", "row_hash"]
        rejected = Lookup.of(
            self._judge(docs).filter(~col("kept")).select(*keys).distinct(),
            keys,
            match_nulls=True,
        )
        keyed_docs = docs.select(
            col("doc_id").cast("long"), _row_hash(), struct("*").alias("row")
        )
        return rejected.join_to_few(keyed_docs, "left_anti").select("row.*")

    def _judge(self, docs: DataFrame) -> DataFrame:
        stats = materialize(
            compute_text_statistics(
                spread(
                    select_id_and_text(
                        docs, _row_hash(), _cohort_hashes().alias("cohorts")
                    )
                )
            )
        )
        n_words = col("n_words")
        failed = (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        features = when(
            ~failed,
            array(*(expr(f"sqrt({count} / {total})") for count, total, _ in RATES)),
        )
        noise = when(
            ~failed,
            array(
                *(expr(f"{increment} / (4 * {total})") for _, total, increment in RATES)
            ),
        )
        df = stats.withColumns(
            {"base_failed": failed, "point": features, "noise": noise}
        )

        estimator = RobustCovariance(len(RATES), self.support, self.min_cohort)
        points = df.filter(~col("base_failed")).select(
            explode("cohorts").alias("cohort"), "point", "noise"
        )
        squared_distance = estimator.squared_distance() * expr(
            "least(estimate.noise[0] / noise[0], 1)"
        )
        estimates = Lookup.of(estimator.fit(points), ["cohort"])
        df = df.withColumn("squared", lit(None).cast("double"))
        for level in range(len(_COHORT_KEYS)):
            joined = estimates.join_to(
                df.withColumn("cohort", col("cohorts")[level]), "left"
            )
            df = joined.withColumn(
                "squared", coalesce("squared", squared_distance)
            ).drop("estimate")

        is_outlier = coalesce("squared", lit(0.0)) > chi_squared_quantile(
            1 - self.false_alarms, len(RATES)
        )
        return df.withColumns(
            {"kept": ~col("base_failed") & ~is_outlier, "distance": sqrt("squared")}
        )


def _with_repeated_trigrams(df: DataFrame, words: Column, output_col: str) -> DataFrame:
    """Add the start positions of word trigrams that occur more than once in the same row.

    Sorting integers is much cheaper than sorting strings, so each trigram is packed into a sort key: a 32-bit hash
    followed by its start position. Only adjacent keys with equal hashes are decoded to text and compared exactly.
    """
    hashes = col("_hashes")
    keys = col("_keys")
    candidates = col("_suspects")

    def pack_key(first_hash: Column, i: Column) -> Column:
        mixed = first_hash.bitwiseXOR(shiftleft(hashes[i + 1], 13)).bitwiseXOR(
            shiftleft(hashes[i + 2], 29)
        )
        return mixed.bitwiseAND(-(2**32)).bitwiseOR(i)

    def get_candidate_pair(key: Column, i: Column) -> Column:
        next_key = get(keys, i + 1)
        return when(
            next_key <= key.bitwiseOR(2**32 - 1), array(key, next_key)
        ).otherwise(array())

    def decode_trigram(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1).cast("int")
        trigram = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(trigram.alias("words"), start.alias("start"))

    def has_duplicate(candidate: Column, i: Column) -> Column:
        return any_of(
            candidate["words"] == get(candidates, i + offset)["words"]
            for offset in (-1, 1)
        )

    first_hashes = F.slice(hashes, 1, greatest(size(hashes) - 2, lit(0)))
    candidate_keys = array_distinct(flatten(transform(keys, get_candidate_pair)))
    return (
        df.withColumn("_hashes", transform(words, lambda word: xxhash64(word)))
        .withColumn("_keys", sort_array(transform(first_hashes, pack_key)))
        .withColumn("_suspects", sort_array(transform(candidate_keys, decode_trigram)))
        .withColumn(output_col, F.filter(candidates, has_duplicate)["start"])
    )


def _cohort_hashes() -> Column:
    """Return one hash per cohort level. Spark's hash skips nulls, so null indicators are hashed as well."""
    hashes = []
    for level, key_cols in enumerate(_COHORT_KEYS):
        values = [col(name).cast("string") for name in key_cols]
        hashes.append(
            xxhash64(lit(level), *values, *(value.isNull() for value in values))
        )
    return array(*hashes)


def _row_hash() -> Column:
    return xxhash64(text_or_empty(), _cohort_hashes()[0]).alias("row_hash")
