"""Near-duplicate vectors by an exact range join in a metric space."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.components import connected_components
from tallyspark.session import shared_dir

_MAX_PIVOTS = 1024
#: A vector is sent about once to each block of the table, so more blocks than these would make the
#: shuffle grow faster than the table. Blocks of very many or long vectors are kept to a size in bytes.
_MOST_BLOCKS, _BLOCK_BYTES = 32, 32 << 20
_MEETINGS = "meetings array<struct<cell: int, left: int, right: int, side: int>>"
_FOUND = "vec_id long, n_links long, neighbour long"


def near_duplicate_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = 0.9, block: int = 4096
) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least threshold.

    Equal vectors are first taken together, so copies cost nothing. Unit vectors are then dealt to the
    cell of their nearest pivot. If two linked vectors lie in different cells, the triangle inequality
    bounds how much further the other pivot can be; every vector is copied to the cells within that
    bound, and each pair meets in exactly one cell. Cells are compared on their own, in blocks of
    vectors, so a crowded cell becomes many tasks. Blocks grow with the table, and a task compares block
    vectors of each side at a time. Only counts and a spanning set of links leave a task.

    Returns one row per row of vectors: vec_id, n_links (other rows linked directly), component_id
    (smallest id reachable) and kept (whether the row is that one). Null or zero vectors, and those with
    null or non-finite components, link with nothing. Rows need an id; rows that share one each count.
    Vectors of different lengths never link. An empty table gives no rows; other columns are ignored.
    """
    shared_dir(vectors.sparkSession)
    value = F.col(vector_column).cast("array<double>")
    usable = F.coalesce(
        F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0),
        F.lit(False),
    )
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.when(usable, value).alias("embedding"))
    classes = rows.where("embedding is not null").groupBy("embedding")
    classes = classes.agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")).checkpoint()

    found = _compare(classes, threshold, block).checkpoint()
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("others"))
    links = found.where("neighbour is not null").select(F.col("vec_id").alias("a"), F.col("neighbour").alias("b"))
    known = (
        classes.join(counts, classes.class_id == counts.vec_id, "left")
        .join(connected_components(links), F.col("class_id") == F.col("node"), "left")
        .select(
            "embedding",
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "class_id").alias("component_id"),
        )
    )
    out = rows.join(known, "embedding", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def _compare(classes: DataFrame, threshold: float, block: int) -> DataFrame:
    """Links of each distinct vector to others, counted with their copies, and a spanning set of them."""
    lengths = {r[0]: r[1] for r in classes.groupBy(F.size("embedding")).count().collect()}
    reach = float(np.sqrt(2 - 2 * threshold)) + 1e-9
    parts = [
        _compare_length(classes.where(F.size("embedding") == n), count, threshold, reach, block, _block_rows(count, n, block))
        for n, count in lengths.items()
    ]
    empty = classes.sparkSession.createDataFrame([], _FOUND)
    for part in parts:
        empty = empty.union(part)
    return empty


def _block_rows(count: int, length: int, least: int) -> int:
    """Vectors in a block, for a table of so many distinct ones of this length."""
    return max(least, min(-(-count // _MOST_BLOCKS), _BLOCK_BYTES // (8 * length)))


def _compare_length(classes: DataFrame, count: int, threshold: float, reach: float, tile: int, block: int) -> DataFrame:
    wanted = min(_MAX_PIVOTS, -(-count // (2 * block)))
    chosen = classes.orderBy(F.xxhash64("class_id"), "class_id").limit(wanted).select("embedding").collect()
    pivots = _unit(np.array([r[0] for r in chosen]))
    gaps = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))

    def cells_of(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Own cell of each vector, and for every cell whether the vector must visit it."""
        away = np.sqrt(np.maximum(2 - 2 * matrix @ pivots.T, 0))
        own = away.argmin(axis=1)
        near = away.min(axis=1)[:, None]
        visits = away <= near + 2 * reach
        # In Euclidean space the plane between two pivots gives a closer bound than the triangle alone.
        visits &= away**2 - near**2 <= 2 * gaps[own] * reach + 1e-9
        visits &= np.arange(len(pivots)) < own[:, None]
        return own, visits

    def census(batches):
        total = np.zeros((2, len(pivots)), np.int64)
        for batch in batches:
            own, visits = cells_of(_unit(_matrix(batch["embedding"])))
            total += np.stack([np.bincount(own, minlength=len(pivots)), visits.sum(axis=0)])
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(pivots), dtype=np.int32), "owned": total[0], "guests": total[1]})

    sizes = classes.select("embedding").mapInArrow(census, "cell int, owned long, guests long")
    sizes = {r[0]: (r[1], r[2]) for r in sizes.groupBy("cell").agg(F.sum("owned"), F.sum("guests")).collect()}
    owned = np.array([-(-sizes[c][0] // block) for c in range(len(pivots))])
    guests = np.array([-(-sizes[c][1] // block) for c in range(len(pivots))])

    def deal(batches):
        """Name every pair of blocks in which a vector is compared; left and right are blocks of the cell."""
        for batch in batches:
            own, visits = cells_of(_unit(_matrix(batch["embedding"])))
            ids = batch["vec_id"].to_numpy()
            slots = ((ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64)
            # At home a vector meets all blocks of its cell, as a guest only those of the cell's own vectors.
            guest, visited = np.nonzero(visits & (owned > 0))
            row = np.concatenate([np.arange(len(own)), guest])
            cell = np.concatenate([own, visited])
            home = np.arange(len(row)) < len(own)
            mine = np.where(home, slots[row] % np.maximum(owned[cell], 1), owned[cell] + slots[row] % np.maximum(guests[cell], 1))
            times = np.where(home, owned[cell] + guests[cell], owned[cell])
            other = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            row, cell, mine = (np.repeat(x, times) for x in (row, cell, mine))
            order = np.argsort(row, kind="stable")
            columns = [x[order].astype(np.int32) for x in (cell, np.minimum(mine, other), np.maximum(mine, other), other < mine)]
            meetings = pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["cell", "left", "right", "side"])
            ends = np.append(0, np.cumsum(np.bincount(row, minlength=len(own)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(ends), meetings)], names=[*batch.schema.names, "meetings"])

    def compare(rows: pa.Table) -> pa.Table:
        side = rows["side"].to_numpy()
        same = rows["left"][0] == rows["right"][0]
        a = rows.filter(pa.array(side == 0))
        b = a if same else rows.filter(pa.array(side == 1))
        found = _links(a.slice(0, 0), b, same, threshold)
        for i in range(0, a.num_rows, tile):
            tiles = range(i if same else 0, b.num_rows, tile)
            new = [_links(a.slice(i, tile), b.slice(j, tile), same and i == j, threshold) for j in tiles]
            found = pa.concat_tables([found, *new]).group_by(["vec_id", "neighbour"]).aggregate([("n_links", "sum")])
            found = found.rename_columns({"n_links_sum": "n_links"}).select(["vec_id", "n_links", "neighbour"])
        return found

    # Spark repeats a vector for its meetings row by row, so no worker ever holds the copies of a batch.
    rows = classes.select(F.col("class_id").alias("vec_id"), "copies", "embedding")
    dealt = rows.mapInArrow(deal, f"vec_id long, copies long, embedding array<double>, {_MEETINGS}")
    dealt = dealt.select("vec_id", "copies", "embedding", F.inline("meetings"))
    return dealt.groupBy("cell", "left", "right").applyInArrow(compare, _FOUND)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _links(a: pa.Table, b: pa.Table, same: bool, threshold: float) -> pa.Table:
    """Compare all of a with all of b (with themselves if same, each pair once)."""
    if not a.num_rows or not b.num_rows:
        return pa.table({"vec_id": pa.array([], pa.int64()), "n_links": pa.array([], pa.int64()), "neighbour": pa.array([], pa.int64())})
    left, right = _unit(_matrix(a["embedding"])), _unit(_matrix(b["embedding"]))
    rough = left.astype(np.float32) @ right.astype(np.float32).T
    linked = rough >= threshold - 1e-4
    close = np.argwhere(linked & (rough < threshold + 1e-4))  # single precision can't decide these
    for some in np.array_split(close, len(close) // (1 << 18) + 1):
        linked[tuple(some.T)] = np.einsum("ij,ij->i", left[some[:, 0]], right[some[:, 1]]) >= threshold
    if same:
        np.fill_diagonal(linked, False)
    ids = [t["vec_id"].to_numpy() for t in (a, b)]
    copies = [t["copies"].to_numpy().astype(np.float64) for t in (a, b)]
    some = linked.any(axis=1), linked.any(axis=0)
    few = linked[np.ix_(*some)]
    counts = [np.zeros(len(x)) for x in ids]
    counts[0][some[0]], counts[1][some[1]] = few @ copies[1][some[1]], copies[0][some[0]] @ few
    nodes, totals = (ids[0], counts[0]) if same else (np.concatenate(ids), np.concatenate(counts))
    found = totals > 0
    ends = [(ids[0][i], ids[1][j]) for i, j in _spanning(linked)]
    vec = np.concatenate([nodes[found], np.array([e[0] for e in ends], np.int64)])
    n = np.concatenate([totals[found].astype(np.int64), np.zeros(len(ends), np.int64)])
    neighbour = pa.array([None] * int(found.sum()) + [int(e[1]) for e in ends], pa.int64())
    return pa.table({"vec_id": vec, "n_links": n, "neighbour": neighbour})


def _spanning(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that join rows and columns into the same components as all links do."""
    rows_left = linked.any(axis=1)
    free = np.ones(linked.shape[1], dtype=bool)
    out = []
    for row in np.flatnonzero(rows_left).tolist():
        if not rows_left[row]:
            continue
        frontier = [row]
        rows_left[row] = False
        while frontier:
            at = frontier.pop()
            new = np.flatnonzero(linked[at] & free)
            free[new] = False
            out += [(at, j) for j in new.tolist()]
            for j in new.tolist():
                more = np.flatnonzero(linked[:, j] & rows_left)
                rows_left[more] = False
                out += [(i, j) for i in more.tolist()]
                frontier += more.tolist()
    return out
