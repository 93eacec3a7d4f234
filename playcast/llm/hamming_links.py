"""Link 64-bit fingerprints within a small Hamming distance, using a distributed Gray-order index.

Codes are partitioned by Gray rank into cells of bounded size. Spark aggregates each cell's common
bits, and an index over those patterns is broadcast. This cell index routes each code only to cells
that could contain a match. Each cell then builds and searches a local index.

Two codes within ``d`` bits differ by at most ``d // 2`` in one of their halves. Two indexes are
therefore built, one with the halves swapped, and each prunes at that tighter bound near its root.
For ``d = 3``, the number of cells probed per code grows only logarithmically with corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast.llm.components import LINK_SCHEMA, Batches, build_links_batch, union_sets
from playcast.llm.frames import MaterializedTable
from playcast.llm.gray_index import GrayIndex, HammingRadius, gray_rank
from playcast.shipping import distribute_package

# Maximum number of codes per cell. A cell's local index uses 64 bytes per code.
CELL_SIZE = 1 << 19

# Maximum number of cells. The broadcast cell index uses 80 bytes per cell.
MAX_CELLS = 1_000_000

# Cells are Gray rank prefixes. An oversized cell is split by adding this many bits to its prefix.
SPLIT_BITS = 4


def find_spanning_links(
    fingerprints: MaterializedTable, max_distance: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be unique on ``fingerprint``. Each cell reduces its matches to star
    graphs, so a code gets at most one edge per cell, even in a dense cluster of near duplicates.
    """
    spark = fingerprints.rows.sparkSession
    radius = HammingRadius(max_distance, max_distance // 2)
    distribute_package(spark)
    cells = _find_cells(fingerprints, cell_size)
    cell_index = spark.sparkContext.broadcast(_CellIndex(cells))

    def route_to_cells(batches: Batches) -> Batches:
        for batch in batches:
            yield from cell_index.value.route(_to_uint64(batch["fingerprint"]), radius)

    def build_links(batches: Batches) -> Batches:
        for cell, runs in groupby(_iter_cell_runs(batches), itemgetter(0)):
            for codes, roots in _link_cell(runs, radius):
                half = cell_index.value.halves[cell]
                yield build_links_batch(
                    *(
                        _swap_halves(endpoints, half).view(np.int64)
                        for endpoints in (codes, roots)
                    )
                )

    return (
        fingerprints.rows.select("fingerprint")
        .mapInArrow(route_to_cells, "cell bigint, is_visitor boolean, code bigint")
        .repartition("cell")
        .sortWithinPartitions("cell", "is_visitor")
        .mapInArrow(build_links, LINK_SCHEMA)
    )


def _find_cells(fingerprints: MaterializedTable, cell_size: int) -> pa.Table:
    """Return each cell's ``half``, ``first_rank``, representative ``code`` and ``varying`` mask.

    Cells are ordered by prefix length.
    """
    fingerprint = F.col("fingerprint")
    swapped = F.shiftleft(fingerprint, 32).bitwiseOR(
        F.shiftrightunsigned(fingerprint, 32)
    )
    ranked = fingerprints.rows.select(F.posexplode(F.array(fingerprint, swapped)))
    ranked = ranked.toDF("half", "code").withColumn("rank", F.col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", F.col("rank").bitwiseXOR(_rank_prefix(64 - shift))
        )

    depth = max(
        SPLIT_BITS, math.ceil(math.log2(2 * max(1, fingerprints.n_rows) / cell_size))
    )
    unassigned, cell_tables = ranked, []
    while True:
        cells = MaterializedTable.of(
            unassigned.groupBy("half", _rank_prefix(depth).alias("prefix")).agg(
                (F.count("*") > cell_size).alias("is_crowded"),
                F.min("rank").alias("first_rank"),
                F.min("code").alias("code"),
                F.bit_or("code").bitwiseXOR(F.bit_and("code")).alias("varying"),
            )
        )
        if cells.n_rows + sum(map(len, cell_tables)) > MAX_CELLS:
            raise ValueError(
                f"Cells of {cell_size:,} codes would be more than {MAX_CELLS:,}"
            )
        cell_tables.append(
            cells.rows.filter("NOT is_crowded").toArrow().sort_by("first_rank")
        )
        if len(cell_tables[-1]) == cells.n_rows:
            return pa.concat_tables(cell_tables)
        prefixed = ranked.withColumn("prefix", _rank_prefix(depth))
        unassigned = prefixed.join(
            cells.for_join.filter("is_crowded"), ["half", "prefix"], "semi"
        )
        depth = min(64, depth + SPLIT_BITS)


def _rank_prefix(n_bits: int) -> Column:
    return F.shiftrightunsigned("rank", 64 - n_bits)


class _CellIndex:
    """The top levels of both indexes, with one leaf entry per cell."""

    def __init__(self, cells: pa.Table) -> None:
        self.halves = cells["half"].to_numpy()
        first_ranks, codes, varying = (
            _to_uint64(cells[name]) for name in ("first_rank", "code", "varying")
        )
        self.indexes = []
        for half in np.unique(self.halves):
            cell_ids = np.flatnonzero(self.halves == half)
            cell_ids = cell_ids[first_ranks[cell_ids].argsort()]
            index = GrayIndex(codes[cell_ids], varying[cell_ids])
            self.indexes.append((half, cell_ids, first_ranks[cell_ids], index))

    def route(self, fingerprints: np.ndarray, radius: HammingRadius) -> Batches:
        """Route each code to its own cell, and as a probe (``is_visitor``) to later candidate cells.

        In each pair of cells, the one with the shorter prefix probes the other. Otherwise an entire
        dense region would be replicated to every adjacent short-prefix cell, causing skew.
        """
        for half, cell_ids, first_ranks, index in self.indexes:
            codes = _swap_halves(fingerprints, half)
            source_cells = cell_ids[
                first_ranks.searchsorted(gray_rank(codes), "right") - 1
            ]
            for rows, entries in index.search(codes, radius):
                should_route = cell_ids[entries] >= source_cells[rows]
                target_cells = cell_ids[entries[should_route]]
                rows = rows[should_route]
                columns = [
                    target_cells,
                    target_cells > source_cells[rows],
                    codes[rows].view(np.int64),
                ]
                yield pa.record_batch(columns, names=["cell", "is_visitor", "code"])


def _iter_cell_runs(batches: Batches) -> Iterator[tuple[int, bool, np.ndarray]]:
    """Split sorted batches into contiguous runs with the same ``cell`` and ``is_visitor``."""
    for batch in batches:
        run_keys = 2 * batch["cell"].to_numpy() + batch["is_visitor"].to_numpy(
            zero_copy_only=False
        )
        bounds = np.flatnonzero(np.diff(run_keys, prepend=-1, append=-1))
        for start, stop in pairwise(bounds):
            cell, is_probe = divmod(int(run_keys[start]), 2)
            yield cell, bool(is_probe), _to_uint64(batch["code"])[start:stop]


def _link_cell(
    runs: Iterator[tuple[int, bool, np.ndarray]], radius: HammingRadius
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield codes with their union-find roots in this cell. Probes are streamed, not buffered."""
    member_batches, probe_batches = [], []
    for _, is_probe, codes in runs:
        if is_probe:
            probe_batches = chain([codes], map(itemgetter(2), runs))
            break
        member_batches.append(codes)
    members = np.concatenate(member_batches)
    index = GrayIndex(members)
    roots = np.arange(len(members))
    for matches in index.search(members, radius):
        union_sets(roots, *matches)
    for codes in probe_batches:
        match_idx = np.full(len(codes), -1)
        for rows, entries in index.search(codes, radius):
            is_unmatched = match_idx[rows] < 0
            match_idx[rows[is_unmatched]] = entries[is_unmatched]
            union_sets(roots, match_idx[rows], entries)
        yield codes[match_idx >= 0], members[roots[match_idx[match_idx >= 0]]]
    yield members, members[roots]


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _swap_halves(codes: np.ndarray, half: int) -> np.ndarray:
    """Swap the upper and lower 32 bits unless ``half`` is 0. The operation is its own inverse."""
    return codes << 32 | codes >> 32 if half else codes
