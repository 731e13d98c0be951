"""Small synthetic corpora and plain Python reference implementations of the corpus operators."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from fractions import Fraction
from functools import cache
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from careledger.llm.tables import WORD_PATTERN
from careledger.llm.tokenizing import tokenizer_path

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that collide with the operators' own columns.
CLASHING_COLUMNS = "row text_hash spans root size draw kept n_words weight ids score label part _words".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "É é\u00a0x\u2003y\x1cz\x85 😀 日本語\x00",
    "a\n\nb\r\na\n a\na\n",
]


def prose(seed: object, n_words: int) -> str:
    """Generate sentences of random words. Texts from different seeds have no passage in common."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    return " ".join(
        word.capitalize() if position % 12 == 0 else word
        for position, word in enumerate(words)
    )


def replace_words(text: str, positions: Iterable[int], suffix: object = "x") -> str:
    """Return the text with ``suffix`` appended to the words at the given positions."""
    positions = set(positions)
    return " ".join(
        f"{word}{suffix}" if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def documents(
    spark: SparkSession, rows: Sequence[tuple], clashing: bool = True
) -> DataFrame:
    """Create a multi-partition DataFrame from tuples of id, text and, optionally, language and source."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    extra_cols = dict.fromkeys(CLASHING_COLUMNS if clashing else (), lit("extra"))
    return spark.createDataFrame(table).repartition(3).withColumns(extra_cols)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def find_repeated_positions(texts: Sequence[str | None], window: int) -> list[set[int]]:
    """Return, per text, the word positions covered by an n-gram of ``window`` words that is repeated in the corpus."""
    ngrams_per_doc = [
        list(zip(*(words[offset:] for offset in range(window))))
        for words in map(words_of, texts)
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    return [
        {
            position
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for position in range(start, start + window)
        }
        for ngrams in ngrams_per_doc
    ]


def shingles_of(text: str | None) -> set[tuple]:
    words = [word.encode().lower() for word in words_of(text)]
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_similarity_components(
    texts: dict[int, str | None], threshold: str
) -> dict[int, int]:
    """Map each document id to the lowest id in its connected component, using all-pairs Jaccard similarity."""
    shingles, roots = {doc_id: shingles_of(text) for doc_id, text in texts.items()}, {
        doc_id: doc_id for doc_id in texts
    }
    min_similarity = Fraction(threshold)
    for left, right in combinations(texts, 2):
        n_shared = len(shingles[left] & shingles[right])
        if (
            n_shared
            and roots[left] != roots[right]
            and n_shared
            >= min_similarity * (len(shingles[left]) + len(shingles[right]) - n_shared)
        ):
            min_root, max_root = sorted((roots[left], roots[right]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return roots


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(name: str, text: str | None, eos_id: int) -> list[int]:
    """Encode the whole text with the ``tokenizers`` library and append ``eos_id``."""
    return [
        *library_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]
