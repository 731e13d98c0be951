"""Distributed substring tables for multi-index hashing.

Every code is stored in one cell per table, and a query is routed only to the cells containing buckets it must probe.
Cell size stays stable as the index grows because cells are keyed by longer prefixes. Cells that are still skewed are
salted into slices.

A code represents a vector's direction. Combined with the vector's norm it gives an inner product estimate, and a query
retrieves all rows whose estimate meets a score threshold (``floor``). Rows are therefore grouped into bands of similar
norm, and within each band the threshold translates to a Hamming radius.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    get,
    lit,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    xxhash64,
)

from careledger.llm import arrays
from careledger.llm.hamming import (
    CODE_BYTES,
    Cell,
    SubstringTables,
    hamming_to_cosine,
    cosine_to_radius,
)
from careledger.llm.resident import CogroupedBatches, PartitionedStore
from careledger.llm.tables import parallelism
from careledger.llm.tasks import Batches, map_partitions
from careledger.operators.grouping import union_all
from careledger.operators.lookups import Lookup
from careledger.sources.scratch import materialize

_POSTING_DTYPE = np.dtype(
    [("vec_id", "<i8"), ("home", "<i4"), ("length", "<f4"), ("code", "u1", CODE_BYTES)]
)
_PROBE_DTYPE = np.dtype(
    [
        ("query_id", "<i8"),
        ("floor", "<f8"),
        ("radius", "<i2"),
        ("code", "u1", CODE_BYTES),
    ]
)
_PACKED_RECORDS_SCHEMA = "place long, parcel binary"
_TOP_CANDIDATES_SCHEMA = (
    "query_id long, best array<struct<floor: double, distance: short>>"
)
# Bit layout of the cell key (``place``), from low to high: cell prefix, band and table, salt.
_MAX_PREFIX_BITS = 20
_SLICE_SHIFT = 40
_CELLS_PER_TASK = 128
_PAIRS_PER_STEP = 2**19
_POOLED_PAIRS = 2**20


class _CandidatePairs(NamedTuple):
    """Candidate (query, row) pairs found by probing."""

    query_id: np.ndarray
    distance: np.ndarray
    vec_id: np.ndarray
    home: np.ndarray
    length: np.ndarray


@dataclass(frozen=True)
class _IndexLayout:
    """The substring tables, plus each band's id, minimum and maximum log norm, and number of cell prefix bits."""

    tables: SubstringTables
    bands: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray
    prefix_bits: np.ndarray

    def postings(self, batches: Batches) -> Batches:
        for batch in batches:
            postings = np.empty(len(batch), _POSTING_DTYPE)
            band = np.searchsorted(self.bands, batch["band"])[:, None]
            postings["vec_id"], postings["home"], postings["code"] = (
                batch["vec_id"],
                batch["home"],
                _codes(batch),
            )
            postings["length"] = self._length(batch["log_length"].to_numpy())
            prefixes = self.tables.prefixes(postings["code"], self.prefix_bits[band])
            cell_keys = self._place(band, np.arange(len(self.tables)), prefixes)
            yield _pack_records_by_cell(
                cell_keys.ravel(), np.repeat(postings, len(self.tables))
            )

    def probes(self, batches: Batches, radius: int | None) -> Batches:
        """Yield probes grouped by cell. If ``radius`` is None, derive it per band from each query's threshold."""
        for batch in batches:
            probes = np.empty(len(batch), _PROBE_DTYPE)
            probes["query_id"], probes["floor"], probes["code"] = (
                batch["query_id"],
                batch["floor"],
                _codes(batch),
            )
            for band, bits in enumerate(self.prefix_bits.tolist()):
                best_case_norm = self._length(
                    np.where(
                        probes["floor"] < 0, self.shortest[band], self.longest[band]
                    )
                )
                probes["radius"] = (
                    cosine_to_radius(probes["floor"] / best_case_norm)
                    if radius is None
                    else radius
                )
                max_flips = int(probes["radius"].max(initial=0)) // len(self.tables)
                max_cells = len(self.tables) * sum(
                    math.comb(bits, flips) for flips in range(max_flips + 1)
                )
                for chunk in _chunk_probes(probes, max_cells):
                    probe_idx, table, prefix = self.tables.cells_to_probe(
                        chunk["code"], chunk["radius"], bits
                    )
                    yield _pack_records_by_cell(
                        self._place(band, table, prefix), chunk[probe_idx]
                    )

    def meet(self, cogroups: CogroupedBatches) -> Iterator[_CandidatePairs]:
        """Yield the pairs that meet their score threshold, each only from the first table that matches it."""
        for cell_key, posting_batch, probe_batches in cogroups:
            table, postings = (cell_key >> _MAX_PREFIX_BITS) % len(
                self.tables
            ), _unpacked(posting_batch, _POSTING_DTYPE)
            postings = postings[
                np.argsort(self.tables.substrings(postings["code"])[:, table])
            ]
            cell = Cell(self.tables, table, postings["code"])
            norms = postings["length"].copy()
            for probes in (
                chunk
                for batch in probe_batches
                for chunk in _chunk_probes(
                    _unpacked(batch, _PROBE_DTYPE), len(postings)
                )
            ):
                probe_idx, row_idx, distance = cell.probe(
                    probes["code"], probes["radius"]
                )
                hits = np.flatnonzero(
                    norms.take(row_idx) * hamming_to_cosine(distance)
                    >= probes["floor"].take(probe_idx)
                )
                hits = hits[
                    cell.is_first(
                        probes["code"][probe_idx[hits]],
                        probes["radius"][probe_idx[hits]],
                        row_idx[hits],
                    )
                ]
                posting_cols = (
                    postings[name][row_idx[hits]]
                    for name in ("vec_id", "home", "length")
                )
                yield _CandidatePairs(
                    probes["query_id"][probe_idx[hits]], distance[hits], *posting_cols
                )

    def _length(self, log_norms: np.ndarray) -> np.ndarray:
        """Convert log norms to fractions of the largest norm in the index."""
        return (
            np.exp2(log_norms - self.longest.max())
            .astype(np.float32)
            .clip(np.finfo(np.float32).tiny)
        )

    def _place(
        self, band: np.ndarray | int, table: np.ndarray, prefix: np.ndarray
    ) -> np.ndarray:
        return band * len(self.tables) + table << _MAX_PREFIX_BITS | prefix


@dataclass(frozen=True)
class CodeIndex:
    """An index of partitioned ``cells``. ``crowded`` maps each skewed cell to its number of salted slices."""

    layout: _IndexLayout
    cells: PartitionedStore
    crowded: Lookup

    @classmethod
    def build(
        cls, df: DataFrame, tables: SubstringTables, rows_per_cell: int
    ) -> CodeIndex:
        """Index a materialised DataFrame of ``vec_id``, ``home``, ``code``, ``log_length`` (base 2) and ``band``."""
        # Safe to collect: the number of bands is bounded by the exponent range of a double.
        band_stats = (
            df.groupBy("band")
            .agg(F.min("log_length"), F.max("log_length"), F.count("*"))
            .collect()
        )
        bands, min_log_norms, max_log_norms, sizes = map(
            np.array, zip(*sorted(band_stats) or [(0, 0.0, 0.0, 1)])
        )
        bits = (
            np.ceil(np.log2(sizes / rows_per_cell))
            .clip(0, min(tables.bits, _MAX_PREFIX_BITS))
            .astype(np.int64)
        )
        layout = _IndexLayout(tables, bands, min_log_norms, max_log_norms, bits)

        postings = map_partitions(
            df.select("vec_id", "home", "code", "log_length", "band"),
            layout.postings,
            _PACKED_RECORDS_SCHEMA,
        )
        slices = floor(
            F.sum(F.length("parcel")) / (rows_per_cell * _POSTING_DTYPE.itemsize)
        ).alias("slices")
        skewed_cells = Lookup.of(
            postings.groupBy("place").agg(slices).filter(col("slices") > 1), ["place"]
        )
        salted = _salt_skewed_cells(
            postings, skewed_cells, lambda n_slices: pmod(xxhash64("parcel"), n_slices)
        )
        n_partitions = max(
            len(tables) * int(sizes.sum()) // (rows_per_cell * _CELLS_PER_TASK),
            parallelism(df),
        )
        return cls(layout, PartitionedStore.of(salted, n_partitions), skewed_cells)

    def with_floors(self, queries: DataFrame, count: int, margin: int) -> DataFrame:
        """Return each ``query_id`` and ``code`` with a score threshold, ``floor``.

        ``count`` rows would still meet the threshold if their Hamming distance were ``margin`` bits greater. Each query
        probes with an increasing number of bit flips until it finds enough rows, using a third of the flips needed to
        guarantee finding them. If the index has too few rows, the threshold is negative infinity.
        """
        tables = self.layout.tables
        resolved = []
        neg_inf = lit(-math.inf)
        for flips in (0, *(2**power for power in range(1, tables.bits.bit_length()))):
            reducer = partial(_select_top_candidates, count=count, margin=margin)
            radius = (flips + 1) * len(tables) - 1
            candidates = self._visit(
                queries.withColumn("floor", neg_inf),
                radius,
                reducer,
                _TOP_CANDIDATES_SCHEMA,
            )
            kth_best = get(
                sort_array(flatten(collect_list("best")), asc=False), count - 1
            ).alias("last")
            thresholds = (
                candidates.groupBy("query_id")
                .agg(kth_best)
                .select("query_id", "last.*")
            )
            probed = materialize(queries.join(thresholds, "query_id", "left"))
            is_resolved = coalesce(
                col("distance") < 3 * (radius + 1), lit(flips == tables.bits)
            )
            resolved.append(probed.filter(is_resolved))
            queries = probed.filter(~is_resolved).select("query_id", "code")
            if queries.isEmpty():
                break
        return union_all(resolved).select(
            "query_id", "code", coalesce("floor", neg_inf).alias("floor")
        )

    def above_floors(self, queries: DataFrame) -> DataFrame:
        """Return the ``vec_ids`` whose estimated score is at least ``floor``, per ``query_id`` and ``home`` shard."""
        candidates = self._visit(
            queries,
            None,
            _group_candidates_by_shard,
            "query_id long, home int, vec_ids array<long>",
        )
        return candidates.groupBy("query_id", "home").agg(
            flatten(collect_list("vec_ids")).alias("vec_ids")
        )

    def _visit(
        self,
        queries: DataFrame,
        radius: int | None,
        reducer: Callable[[_CandidatePairs], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        layout = self.layout
        probes = map_partitions(
            queries, partial(layout.probes, radius=radius), _PACKED_RECORDS_SCHEMA
        )
        replicated = _salt_skewed_cells(
            probes, self.crowded, lambda count: explode(sequence(lit(0), count - 1))
        )
        return self.cells.visit(
            replicated,
            lambda cogroups: map(reducer, _pool_candidates(layout.meet(cogroups))),
            schema,
        )


def _salt_skewed_cells(
    df: DataFrame, skewed_cells: Lookup, salt_fn: Callable
) -> DataFrame:
    if not skewed_cells.size:
        return df
    joined = skewed_cells.join_to_few(df, "left").withColumn(
        "slice", salt_fn(coalesce("slices", lit(1)))
    )
    return joined.select(
        (col("place") + shiftleft("slice", _SLICE_SHIFT)).alias("place"), "parcel"
    )


def _codes(batch: pa.RecordBatch) -> np.ndarray:
    return arrays.from_binary(batch["code"])[0].reshape(len(batch), CODE_BYTES)


def _pack_records_by_cell(cell_keys: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(cell_keys, kind="stable")
    starts = np.flatnonzero(arrays.is_run_start(cell_keys[order]))
    packed = arrays.to_binary(
        records[order].view(np.uint8),
        np.append(starts, len(cell_keys)) * records.itemsize,
    )
    return pa.record_batch({"place": cell_keys[order[starts]], "parcel": packed})


def _unpacked(batch: pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    return arrays.from_binary(batch["parcel"], dtype)[0]


def _chunk_probes(probes: np.ndarray, pairs_per_probe: int) -> Iterator[np.ndarray]:
    chunk_size = max(_PAIRS_PER_STEP // pairs_per_probe, 1)
    return (
        probes[start : start + chunk_size]
        for start in range(0, len(probes), chunk_size)
    )


def _pool_candidates(met: Iterator[_CandidatePairs]) -> Iterator[_CandidatePairs]:
    """Buffer candidate pairs across cells so that a task emits a query's results once per batch, not per cell."""
    buffer, n_pairs = [], 0
    for pairs in met:
        buffer.append(pairs)
        if (n_pairs := n_pairs + len(pairs.query_id)) >= _POOLED_PAIRS:
            yield _CandidatePairs(*map(np.concatenate, zip(*buffer)))
            buffer, n_pairs = [], 0
    if n_pairs:
        yield _CandidatePairs(*map(np.concatenate, zip(*buffer)))


def _select_top_candidates(
    met: _CandidatePairs, count: int, margin: int
) -> pa.RecordBatch:
    thresholds = met.length * hamming_to_cosine(met.distance + margin)
    order = np.lexsort((-met.distance, -thresholds, met.query_id))
    query_ids, starts, sizes = np.unique(
        met.query_id[order], return_index=True, return_counts=True
    )
    top_idx = order[arrays.concat_ranges(starts, sizes.clip(max=count))]
    pairs = pa.StructArray.from_arrays(
        [thresholds[top_idx], met.distance[top_idx]], ["floor", "distance"]
    )
    top_candidates = arrays.to_lists(
        pairs, arrays.lengths_to_bounds(sizes.clip(max=count))
    )
    return pa.record_batch({"query_id": query_ids, "best": top_candidates})


def _group_candidates_by_shard(met: _CandidatePairs) -> pa.RecordBatch:
    order = np.lexsort((met.query_id, met.home))
    query_ids = met.query_id[order]
    shard_ids = met.home[order]
    starts = np.flatnonzero(
        arrays.is_run_start(query_ids) | arrays.is_run_start(shard_ids)
    )
    vec_ids = arrays.to_lists(met.vec_id[order], np.append(starts, len(order)))
    return pa.record_batch(
        {"query_id": query_ids[starts], "home": shard_ids[starts], "vec_ids": vec_ids}
    )
