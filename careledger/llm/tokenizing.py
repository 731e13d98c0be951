"""Text encoding with the ``tokenizers`` library, with token ids cached per distinct word.

A BPE tokenizer pre-tokenizes text into words and encodes each independently. This module splits texts into pieces at
guaranteed word boundaries and sends only uncached pieces to the library, producing the same ids at much lower cost.
"""

from __future__ import annotations

import json
import os
import re
import string
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from careledger.llm import arrays

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TEXT_BYTES_PER_CALL = 4 * 2**20
MAX_REMEMBERED_BYTES = 48 * 2**20
_PIECES_PER_CALL = 4096

# Pre-tokenizers and normalizers for which splitting is known to preserve the ids. Other tokenizers get unsplit texts.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORDWISE_PRETOKENIZERS = [
    {**_BYTE_LEVEL, "use_regex": True},
    {
        "type": "Sequence",
        "pretokenizers": [_WORD_SPLIT, {**_BYTE_LEVEL, "use_regex": False}],
    },
]
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# Latin letters with an optional leading space. The steps above never split such a word and change at most its case.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level BPE maps visible Latin-1 bytes to themselves and all other bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return str(Path(folder) / name)


class DocumentEncoder:
    """Encodes each text as token ids plus ``end_id``, adding no other special tokens. Null text is treated as empty.

    The tokenizer file is read at construction. Broadcast the encoder so that each Python worker reuses one instance,
    and its cache, across tasks. With ``special_as_text``, special-token strings in the input are encoded as ordinary
    text instead of as special tokens.
    """

    def __init__(self, path: str, end_id: int, special_as_text: bool = False) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._special_as_text = special_as_text
        if not 0 <= end_id < 2**24:
            raise ValueError("the end id must be from 0 to 2**24 - 1")
        self.end_id = end_id
        config = json.loads(self._definition)
        self.dtype = np.dtype(
            "<u2" if max(end_id, _max_token_id(config)) < 2**16 else "<u4"
        )
        self._wordwise = _WordwisePreprocessor.of(config)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, byte_bounds = arrays.from_binary(texts)
        split_offsets = (
            _find_split_offsets(data, byte_bounds, self._wordwise.punctuation)
            if self._wordwise
            else byte_bounds
        )
        pieces = arrays.to_binary(data, split_offsets).dictionary_encode()
        ids, piece_bounds = arrays.from_lists(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        bounds = piece_bounds[np.searchsorted(split_offsets, byte_bounds)]
        return np.insert(ids.to_numpy(), bounds[1:], self.end_id), bounds + np.arange(
            len(bounds)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_as_text
        return tokenizer

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.from_numpy_dtype(self.dtype)))

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece, encoding and caching any cache misses. ``pieces`` must be distinct."""
        if self._pieces.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[hit_indices]] = hit_indices
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        encoded = [
            self._ask_library(misses.slice(start, _PIECES_PER_CALL))
            for start in range(0, len(misses), _PIECES_PER_CALL)
        ]
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, misses]
        ), pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)

    def _ask_library(self, pieces: pa.Array) -> pa.Array:
        tokenizer = self._tokenizer
        model = self._tokenizer.model
        preprocessor = self._wordwise

        def encode_piece(piece: bytes) -> list[int]:
            text = piece.decode("utf-8", "replace")
            if preprocessor and _PLAIN_WORD.fullmatch(text):
                return [token.id for token in model.tokenize(preprocessor.spell(text))]
            return tokenizer.encode(text, add_special_tokens=False).ids

        id_lists = [*map(encode_piece, pieces.to_numpy(zero_copy_only=False))]
        ids = np.fromiter(chain.from_iterable(id_lists), np.int64).astype(self.dtype)
        return arrays.to_lists(ids, arrays.lengths_to_bounds([*map(len, id_lists)]))


@dataclass(frozen=True)
class _WordwisePreprocessor:
    """Pre-BPE steps of a tokenizer that encodes words independently. ``punctuation`` flags bytes to split before."""

    punctuation: np.ndarray
    lower_case: bool
    drops_spaces: bool

    @classmethod
    def of(cls, config: dict) -> _WordwisePreprocessor | None:
        """Build from a tokenizer config, or return ``None`` if it isn't known to encode words independently."""
        normalizer, pre_tokenizer, added_tokens = (
            config[key] for key in ("normalizer", "pre_tokenizer", "added_tokens")
        )
        steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
        reserved_chars = set("".join(token["content"] for token in added_tokens))
        is_supported = (
            pre_tokenizer in _WORDWISE_PRETOKENIZERS
            and all(step in _WORDWISE_NORMALIZERS for step in steps)
            and not config["model"].get("dropout")
            and not any(
                token[option]
                for token in added_tokens
                for option in ("lstrip", "rstrip", "single_word")
            )
            and not any(token["content"].isalpha() for token in added_tokens)
            and reserved_chars.isdisjoint(string.whitespace)
        )
        punctuation = np.isin(
            np.arange(256), [*map(ord, set(string.punctuation) - reserved_chars)]
        )
        return (
            cls(
                punctuation,
                {"type": "Lowercase"} in steps,
                pre_tokenizer["type"] == "Sequence",
            )
            if is_supported
            else None
        )

    def spell(self, word: str) -> str:
        """Normalize a plain word and map it to the byte-level symbols that the BPE model expects."""
        word = word.lstrip() if self.drops_spaces else word
        return (
            (word.lower() if self.lower_case else word)
            .encode()
            .decode("latin-1")
            .translate(_BYTE_SYMBOLS)
        )


def _max_token_id(config: dict) -> int:
    vocabulary = config["model"]["vocab"]
    vocab_ids = (
        vocabulary.values() if isinstance(vocabulary, dict) else range(len(vocabulary))
    )
    return max(chain(vocab_ids, (token["id"] for token in config["added_tokens"])))


def _find_split_offsets(
    data: np.ndarray, bounds: np.ndarray, punctuation: np.ndarray
) -> np.ndarray:
    """Return the byte offsets at which to split UTF-8 texts: at text boundaries, before whitespace that follows a
    visible character, after a single newline, and between an ASCII letter and punctuation.
    """
    # These lead bytes cover U+00C0 to U+07FF and U+4000 to U+DFFF, which contain no whitespace.
    is_two_byte_lead = (data >= 0xC3) & (data <= 0xDF)
    is_three_byte_lead = (data >= 0xE4) & (data <= 0xED)
    is_visible_end = (data > 0x20) & (data < 0x7F)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    after_letter = (
        np.flatnonzero(is_letter[:-1] & is_visible_end[1:] & ~is_letter[1:]) + 1
    )
    is_visible_start = is_visible_end | is_two_byte_lead | is_three_byte_lead
    is_visible_end[1:] |= is_two_byte_lead[:-1]
    is_visible_end[2:] |= is_three_byte_lead[:-2]
    is_newline = data == ord("\n")

    split_mask = np.zeros(len(data) + 1, dtype=bool)
    split_mask[1:-1] = is_visible_end[:-1] & (is_newline | (data == ord(" ")))[1:]
    split_mask[2:-1] |= is_visible_end[:-2] & is_newline[1:-1] & is_visible_start[2:]
    split_mask[after_letter[punctuation[data[after_letter]]]] = True
    split_mask[bounds] = True
    return np.flatnonzero(split_mask)
