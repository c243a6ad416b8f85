"""Pack pieces of documents into sequences of a fixed length by best-fit decreasing."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import shared_dir


class OpenBins:
    """Bins by remaining capacity, below a segment tree that finds the tightest fit in logarithmic time."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._any = [False] * (2 * self._leaves)
        self._runs: list[list[tuple[int, int]]] = [[] for _ in range(self._leaves)]

    def add(self, remaining: int, first: int, count: int) -> None:
        """Open count bins, numbered from first, that have this much room."""
        if count and remaining:
            self._runs[remaining].append((first, count))
            self._mark(remaining, True)

    def _mark(self, leaf: int, value: bool) -> None:
        node = leaf + self._leaves
        self._any[node] = value
        while node > 1:
            node //= 2
            self._any[node] = self._any[2 * node] or self._any[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """Least remaining capacity that holds length."""
        node = length + self._leaves
        while not self._any[node]:
            while node & 1:  # leave subtrees that lie wholly to the left
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._any[2 * node] else 2 * node + 1
        return node - self._leaves

    def take(self, remaining: int) -> tuple[int, int]:
        run = self._runs[remaining].pop()
        if not self._runs[remaining]:
            self._mark(remaining, False)
        return run


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place all pieces, longest first, each into the tightest open bin.

    counts: number of pieces of each length. Pieces of one length are alike, so they are placed in
    runs, and the work depends on capacity rather than on the number of pieces. Each run is (length,
    rank of its first piece among those of that length, first bin, pieces per bin, offset in the bin).
    """
    bins, opened, plan = OpenBins(capacity), 0, []
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            room = bins.tightest(length)
            each = (room or capacity) // length
            if room is None:
                room, first, count = capacity, opened, -(-left // each)
                opened += count
            else:
                first, count = bins.take(room)
            placed = min(left, count * each)
            plan.append((length, rank, first, each, capacity - room))
            full, rest = divmod(placed, each)
            bins.add(room - each * length, first, full)
            bins.add(room - rest * length, first + full, int(rest > 0))
            bins.add(room, first + full + int(rest > 0), count - full - int(rest > 0))
            left, rank = left - placed, rank + placed
    return plan


def pack(pieces: DataFrame, capacity: int, length_column: str = "length") -> DataFrame:
    """Add sequence_id and offset to pieces, so that few sequences of at most capacity tokens hold them all.

    Best-fit decreasing needs only how many pieces each length has: at most capacity numbers, whatever
    the size of the corpus. The driver plans runs of equal pieces from them; ranks within a length,
    counted in slots so that a common length is not one task, then give every row its place.

    Sequences have no gaps. Lengths must be from 1 to capacity; another length, or none, is an error.
    Equal pieces are interchangeable. All columns are kept, but not ones called sequence_id or offset.
    """
    shared_dir(pieces.sparkSession)
    length = F.col(length_column).cast("long")
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    found = pieces.select(F.struct(*kept).alias("row"), length.alias("n")).checkpoint()
    slots = 1 + math.isqrt(found.count())
    dealt = found.withColumn("slot", F.pmod(F.xxhash64("row"), F.lit(slots)))
    sizes = dealt.groupBy("n", "slot").count()
    counts = {r[0]: r[1] for r in sizes.groupBy("n").agg(F.sum("count")).limit(capacity + 2).collect()}
    if any(n is None or not 0 < n <= capacity for n in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    plan = np.array(sorted(best_fit_plan(counts, capacity)) or np.zeros((0, 5)), dtype=np.int64).reshape(-1, 5)
    keys = (plan[:, 0] << 48) + plan[:, 1]

    def place(batches):
        for batch in batches:
            n, rank = batch["n"].to_numpy(), batch["rank"].to_numpy()
            run = plan[np.searchsorted(keys, (n << 48) + rank, side="right") - 1]
            bins, within = np.divmod(rank - run[:, 1], run[:, 3])
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(run[:, 2] + bins), pa.array(run[:, 4] + within * n)], names=["row", "sequence_id", "offset"])

    before = Window.partitionBy("n").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("n", "slot", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    order = Window.partitionBy("n", "slot").orderBy("row")
    ranked = dealt.withColumn("within", F.row_number().over(order) - 1).join(bases, ["n", "slot"])
    ranked = ranked.select("row", "n", (F.col("base") + F.col("within")).alias("rank"))
    schema = f"row {ranked.schema['row'].dataType.simpleString()}, sequence_id long, offset long"
    return ranked.mapInArrow(place, schema).select("row.*", "sequence_id", "offset")
