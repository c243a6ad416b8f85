"""Questions that blocks of documents ask the whole corpus.

Some jobs need to know, for very many hashes in every text, whether the same hash occurs elsewhere.
One row per hash would make the shuffle many times larger than the corpus. Here the documents are
dealt out to blocks of a few megabytes. Each block sends its distinct hashes, sorted and packed, to
the part of the hash range they belong to; each part answers with one bit or number per hash; and
the block reads its texts again beside the answers. A hash that occurs in a third of all documents
arrives once per block, so no task receives more than its share.

The steps stay in one Spark plan, so the texts are shuffled once and that shuffle is reused.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
CHUNK_BYTES = 1 << 20
#: Blocks from this number on hold the rows without an id.
_WITHOUT_ID = 1 << 30
_MAX_EDGES = 256
MESSAGE = "part int, block int, topic int, payload binary"


@dataclass(frozen=True)
class Blocks:
    """Documents with the number of their block; a smaller id is never in a later block."""

    rows: DataFrame  # block, doc_id, text
    parts: int  # of the hash range


def in_blocks(documents: DataFrame, id_column: str, text_column: str, block_bytes: int = BLOCK_BYTES) -> Blocks:
    """Deal documents out by ranges of their id; rows without an id come last, spread over blocks of their own."""
    key = F.col(id_column).cast("long")
    share = [i / _MAX_EDGES for i in range(1, _MAX_EDGES)]
    length = F.octet_length(text_column)
    size, loose, low, high, cuts = documents.agg(
        F.sum(F.when(key.isNotNull(), length)), F.sum(F.when(key.isNull(), length)), F.min(key), F.max(key), F.percentile_approx(key, share, 10_000)
    ).first()
    blocks, last = (max(1, math.ceil((n or 0) / block_bytes)) for n in (size, loose))
    coarse = min(blocks, _MAX_EDGES)
    cuts = cuts or [0] * len(share)
    edges = [low or 0, *(cuts[round(i * _MAX_EDGES / coarse) - 1] for i in range(1, coarse)), (high or 0) + 1]
    fine = math.ceil(blocks / coarse)
    if coarse == 1:
        segment = F.lit(1)
    else:
        inner = F.array(*(F.lit(int(e)) for e in edges[1:-1]))
        segment = F.size(F.filter(inner, lambda edge: edge <= key)) + 1
    if fine > 1:
        bounds = F.array(*(F.lit(int(e)) for e in edges))
        begin, end = F.element_at(bounds, segment), F.element_at(bounds, segment + 1)
        within = F.floor((key - begin) / F.greatest(end - begin, F.lit(1)) * fine)
        block = segment * fine + F.least(F.greatest(within, F.lit(0)), F.lit(fine - 1))
    else:
        block = segment
    without = F.lit(_WITHOUT_ID)
    if last > 1:  # by their place in the input, so that equal rows are spread as well
        without += F.pmod(F.monotonically_increasing_id(), F.lit(last))
    rows = documents.select(
        F.when(key.isNull(), without).otherwise(block).cast("int").alias("block"),
        key.alias("doc_id"),
        F.col(text_column).cast("string").alias("text"),
    )
    return Blocks(rows, max(1, (blocks + (last if loose else 0)) // 2))


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of neighbouring texts of about size bytes, each with the number of its first text."""
    lengths = np.asarray(pc.binary_length(texts).fill_null(0), dtype=np.int64)
    number = np.cumsum(lengths) // size
    bounds = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(texts)]
    for start, stop in zip(bounds, bounds[1:], strict=False):
        if stop > start:
            yield start, texts.slice(start, stop - start)


def pack(values: np.ndarray) -> bytes:
    """Sorted distinct 64-bit values as gaps of the fewest bytes that hold them all."""
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(1, (int(gaps[1:].max()).bit_length() + 7) // 8) if len(gaps) > 1 else 1
    return bytes([width]) + gaps[:1].tobytes() + gaps[1:].view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack(payload: bytes) -> np.ndarray:
    width, first = payload[0], np.frombuffer(payload, np.uint64, 1, 1)
    rest = np.frombuffer(payload, np.uint8, offset=9).reshape(-1, width)
    gaps = np.zeros((len(rest) + 1, 8), np.uint8)
    gaps[1:, :width] = rest
    gaps = gaps.reshape(-1).view(np.uint64)
    gaps[0] = first[0]
    return np.cumsum(gaps, dtype=np.uint64)


def part_bounds(values: np.ndarray, parts: int) -> np.ndarray:
    """Where each part of the hash range begins in sorted values, and the end."""
    edges = np.array([(i << 64) // parts for i in range(parts)], dtype=np.uint64)
    return np.append(np.searchsorted(values, edges), len(values))


def questions(block: int, topic: int, values: np.ndarray, parts: int, rough: bool = False) -> pa.Table:
    """One message for each part that any of the sorted distinct values belongs to.

    rough: send only the 32 leading bits within each part. A part holds a few million values at any
    size of the corpus, so about one answer in a thousand is then wrongly yes, and none wrongly no.
    """
    cut = np.uint64(max(0, 32 - parts.bit_length()) if rough else 0)
    bounds = part_bounds(values, parts)
    used = np.flatnonzero(np.diff(bounds))
    return messages(used, [block] * len(used), topic, [pack(values[bounds[p] : bounds[p + 1]] >> cut) for p in used])


def messages(parts: list[int], blocks: list[int], topic: int, payloads: list[bytes]) -> pa.Table:
    columns = [pa.array(parts, pa.int32()), pa.array(blocks, pa.int32()), pa.array([topic] * len(payloads), pa.int32())]
    return pa.table([*columns, pa.array(payloads, pa.binary())], names=["part", "block", "topic", "payload"])


def shared_elsewhere(asked: pa.Table) -> pa.Table:
    """Answer the questions on one topic to one part: a bit per value that is set where another block has it too,
    followed by a bit per value that is set where an earlier block has it. Blocks without ids are equally late."""
    order = np.argsort(asked["block"].to_numpy(), kind="stable")
    blocks = asked["block"].to_numpy()[order]
    lists = [unpack(asked["payload"][i].as_py()) for i in order.tolist()]
    sizes = [len(x) for x in lists]
    values = np.concatenate(lists)
    del lists  # a part has millions of values, so nothing is kept longer than needed
    by_value = np.argsort(values, kind="stable")  # equal values keep the order of their blocks
    values = values[by_value]
    later = np.append(False, values[1:] == values[:-1])
    del values
    both = np.zeros((2, len(later)), dtype=bool)
    both[0, by_value] = later | np.append(later[1:], False)
    rank = np.repeat(np.minimum(blocks, _WITHOUT_ID), sizes)[by_value]
    first = np.flatnonzero(~later)
    both[1, by_value] = rank > np.repeat(rank[first], np.diff(first, append=len(later)))
    ends = np.cumsum(sizes)
    replies = [np.packbits(both[:, e - n : e]).tobytes() for n, e in zip(sizes, ends, strict=True)]
    return messages(asked["part"].to_numpy()[order], blocks, asked["topic"][0].as_py(), replies)


def bits_for(answers: pa.Table, topic: int, values: np.ndarray, parts: int) -> np.ndarray:
    """The answers of shared_elsewhere to questions(): two rows of booleans, one column per value."""
    bounds = part_bounds(values, parts)
    found = np.zeros((2, len(values)), dtype=bool)
    chosen = answers.filter(pc.equal(answers["topic"], topic))
    for part, payload in zip(chosen["part"].to_pylist(), chosen["payload"].to_pylist(), strict=True):
        n = int(bounds[part + 1] - bounds[part])
        found[:, bounds[part] : bounds[part + 1]] = np.unpackbits(np.frombuffer(payload, np.uint8), count=2 * n).reshape(2, n)
    return found


def ask(blocks: Blocks, send: Callable[..., pa.Table], answer: Callable[[pa.Table], pa.Table], heard: DataFrame | None = None) -> DataFrame:
    """Let every block send questions, having heard earlier answers if there are any; return the answers."""
    asked = read(blocks, send, MESSAGE, heard)
    return asked.groupBy("part", "topic").applyInArrow(answer, MESSAGE)


def read(blocks: Blocks, function: Callable[..., pa.Table], schema: str, heard: DataFrame | None = None) -> DataFrame:
    """Run function on each block's documents, beside the answers that the block has been given."""
    documents = blocks.rows.groupBy("block")
    if heard is None:
        return documents.applyInArrow(function, schema)
    return documents.cogroup(heard.groupBy("block")).applyInArrow(function, schema)


def how_common(asked: pa.Table) -> pa.Table:
    """Answer each value with the number of blocks that have it, as one byte; 255 stands for more."""
    lists = [unpack(x) for x in asked["payload"].to_pylist()]
    _, place, count = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    common = np.minimum(count, 255).astype(np.uint8)[place]
    ends = np.cumsum([len(x) for x in lists])
    replies = [common[e - len(x) : e].tobytes() for x, e in zip(lists, ends, strict=True)]
    return messages(asked["part"].to_numpy(), asked["block"].to_numpy(), asked["topic"][0].as_py(), replies)


def bytes_for(answers: pa.Table, values: np.ndarray, parts: int) -> np.ndarray:
    """The answers of how_common to questions()."""
    bounds = part_bounds(values, parts)
    found = np.zeros(len(values), np.uint8)
    for part, payload in zip(answers["part"].to_pylist(), answers["payload"].to_pylist(), strict=True):
        found[bounds[part] : bounds[part + 1]] = np.frombuffer(payload, np.uint8)
    return found
