"""Bin packing of tokenised documents into fixed-capacity training sequences.

At most two pieces longer than a third of the capacity fit in a sequence, so these are paired by greedy matching.
Smaller pieces are then placed by best-fit decreasing. Pieces of equal length are interchangeable, so the plan is
computed from the length histogram, whose size is bounded by the capacity, and each piece is placed by its rank
within its length. The result matches a single pass over the whole corpus, regardless of the cluster.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.frames import add_row_numbers
from salesflow.llm.tokenizing import ID_TYPE
from salesflow.storage import materialized


class Placement(NamedTuple):
    """Maps a rank range of equal-length pieces to consecutive sequences, ``each`` per sequence, from ``offset``."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    each: int
    offset: int


def split_into_pieces(encoded: DataFrame, capacity: int) -> DataFrame:
    """Split each row's ``ids`` into pieces with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` are split. Only the first piece can be partial, so the end of the
    text keeps a full context window. Rows with null or empty ids produce no pieces.
    """
    num_ids = (F.octet_length("ids") / ID_TYPE.itemsize).cast("long")
    end = (num_ids - 1) % capacity + 1 + F.col("piece").cast("long") * capacity
    start = F.greatest(end - capacity, F.lit(0))
    return (
        encoded.filter(num_ids > 0)
        .select(
            "doc_id",
            "ids",
            F.explode(
                F.sequence(F.lit(0), ((num_ids - 1) / capacity).cast("int"))
            ).alias("piece"),
        )
        .select(
            "doc_id",
            "piece",
            start.alias("start"),
            (end - start).alias("length"),
            F.substring(
                "ids", start * ID_TYPE.itemsize + 1, (end - start) * ID_TYPE.itemsize
            ).alias("ids"),
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` on rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled contiguously. Pieces of equal length are ordered by ``doc_id`` and
    ``piece``, nulls last, and duplicate rows are placed separately. Other columns are preserved.
    """
    with materialized(
        pieces.select("doc_id", "piece", "length", F.struct("*").alias("piece_row"))
    ) as stored:
        plan = plan_packing(dict(stored.groupBy("length").count().collect()), capacity)
        ranked = add_row_numbers(
            stored, F.col("length"), [F.col("doc_id"), F.col("piece")], "place"
        )
    columns = {
        name: pa.array([getattr(step, name) for step in plan], pa.int64())
        for name in Placement._fields
    }
    placements = pieces.sparkSession.createDataFrame(pa.table(columns))
    return (
        ranked.join(F.broadcast(placements), "length")
        .filter("first_rank <= place AND place < end_rank")
        .select(
            F.col("piece_row")
            .withField(
                "sequence_id", F.expr("first_sequence + (place - first_rank) DIV each")
            )
            .withField(
                "offset", F.expr("offset + (place - first_rank) % each * length")
            )
            .alias("placed")
        )
        .select("placed.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence, with its ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements from the piece count per length. The running time does not depend on those counts."""
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")
    planner = _PackingPlanner(histogram, capacity)
    lengths = sorted(histogram, reverse=True)
    large_lengths = [length for length in lengths if 3 * length > capacity]
    for length in large_lengths:
        planner.match(
            length,
            [
                other
                for other in large_lengths
                if other <= min(length, capacity - length)
            ],
        )
    for length in lengths[len(large_lengths) :]:
        planner.best_fit(length)
    return planner.placements


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    count: int


class _PackingPlanner:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._left = Counter(histogram)
        self._capacity = capacity
        self._stretches: list[_SequenceRange] = []
        self._sequences = 0

    def match(self, length: int, candidate_lengths: list[int]) -> None:
        """Open a sequence for each piece of ``length``, pairing it with the longest remaining candidate, if any."""
        for other in candidate_lengths:
            num_pairs = (
                self._left[length] // 2
                if other == length
                else min(self._left[length], self._left[other])
            )
            if num_pairs:
                insort(
                    self._stretches,
                    self._put(self._put(self._open(num_pairs), length, 1), other, 1),
                )
        if self._left[length]:
            insort(
                self._stretches, self._put(self._open(self._left[length]), length, 1)
            )

    def best_fit(self, length: int) -> None:
        """Place pieces of ``length`` in the smallest gap that fits, which stays the best fit until it is too small."""
        while remaining := self._left[length]:
            index = bisect_left(self._stretches, (length,))
            if index < len(self._stretches):
                gap, first, count = self._stretches.pop(index)
            else:
                gap, first, count = self._open(
                    -(-remaining // (self._capacity // length))
                )
            per_sequence = min(gap // length, remaining)
            num_filled = min(count, remaining // per_sequence)
            insort(
                self._stretches,
                self._put(_SequenceRange(gap, first, num_filled), length, per_sequence),
            )
            if num_filled < count:
                insort(
                    self._stretches,
                    _SequenceRange(gap, first + num_filled, count - num_filled),
                )

    def _open(self, count: int) -> _SequenceRange:
        self._sequences += count
        return _SequenceRange(self._capacity, self._sequences - count, count)

    def _put(
        self, seq_range: _SequenceRange, length: int, per_sequence: int
    ) -> _SequenceRange:
        rank = self._histogram[length] - self._left[length]
        num_pieces = per_sequence * seq_range.count
        offset = self._capacity - seq_range.gap
        self.placements.append(
            Placement(
                length, rank, rank + num_pieces, seq_range.first, per_sequence, offset
            )
        )
        self._left[length] -= num_pieces
        return seq_range._replace(gap=seq_range.gap - per_sequence * length)
