"""Remove passages of words that occur anywhere else, by seeds that are extended to whole repeats."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyspark.llm import blocks as b
from tallyspark.llm import windows as w
from tallyspark.llm.words import column_words

_SEEDS, _WINDOWS = 1, 2
_SCHEMA = "doc_id long, n_words long, n_removed long, kept_text string, repeats array<struct<start:long,end:long>>"


def remove_repeated_passages(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 35, seed_words: int = 8
) -> DataFrame:
    """Drop every word covered by a window of length words whose sequence also starts anywhere else.

    Seeds are winnowed runs of seed_words words: every window holds at least one, chosen by content.
    Seeds that two places share are joined across the corpus. Each is extended both ways, as far as
    a window can hold it, and the windows found elsewhere are merged into maximal repeats.

    Returns per row: doc_id, n_words, n_removed, kept_text (kept words joined by one space) and
    repeats (word ranges removed, end exclusive). A null text has no words. Rows with the same id are
    judged like any others, so a repeated row loses all its passages of at least length words; rows
    without an id are kept with a null doc_id. Other columns are ignored. An empty table gives no rows.
    """
    if not 0 < seed_words <= length:
        raise ValueError("seed_words must be from 1 to length")
    dealt = b.in_blocks(documents, id_column, text_column)
    parts = dealt.parts

    def found(texts: pa.ChunkedArray):
        for first, chunk in b.chunks(texts.combine_chunks()):
            words = column_words(chunk)
            yield first, chunk, words, w.windows_of(words.hashes, words.offsets, length, seed_words)

    def seeds(table: pa.Table) -> np.ndarray:
        return w.distinct([x.seeds() for *_, x in found(table["text"])])

    def send_seeds(table: pa.Table) -> pa.Table:
        return b.questions(table["block"][0].as_py(), _SEEDS, seeds(table), parts, rough=True)

    def extended(table: pa.Table, heard: pa.Table) -> list[tuple]:
        """Each chunk with the windows that hold a shared seed, and their identifiers."""
        rows = list(found(table["text"]))
        all_seeds = w.distinct([x.seeds() for *_, x in rows])
        shared = all_seeds[b.bits_for(heard, _SEEDS, all_seeds, parts)[0]]
        here = w.repeated([x.seeds() for *_, x in rows])
        out = []
        for first, chunk, words, x in rows:
            chosen = np.flatnonzero(w.contained(x.anchors, shared) | w.contained(x.anchors, here))
            out.append((first, chunk, words, x.starts[chosen], x.identifiers(chosen)))
        return out

    def send_windows(table: pa.Table, heard: pa.Table) -> pa.Table:
        if not table.num_rows:
            return b.messages([], [], _WINDOWS, [])
        values = w.distinct([ids for *_, ids in extended(table, heard)])
        return b.questions(table["block"][0].as_py(), _WINDOWS, values, parts)

    def cut(table: pa.Table, heard: pa.Table) -> pa.Table:
        rows = extended(table, heard) if table.num_rows else []
        values = w.distinct([ids for *_, ids in rows])
        repeated = w.distinct([values[b.bits_for(heard, _WINDOWS, values, parts)[0]], w.repeated([ids for *_, ids in rows])])
        ids, out = table["doc_id"].to_pylist(), []
        for first, chunk, words, starts, identifiers in rows:
            gone = w.covered(starts[w.contained(identifiers, repeated)], length, len(words.hashes))
            data = words.data.tobytes()
            for i, (begin, end) in enumerate(zip(words.offsets, words.offsets[1:], strict=False)):
                out.append((ids[first + i], end - begin, *_kept(data, words, gone, begin, end)))
        columns = list(zip(*out, strict=True)) or [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
        names = ["doc_id", "n_words", "n_removed", "kept_text", "repeats"]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    shared_seeds = b.ask(dealt, send_seeds, b.shared_elsewhere)
    shared_windows = b.ask(dealt, send_windows, b.shared_elsewhere, shared_seeds)
    return b.read(dealt, cut, _SCHEMA, shared_seeds.unionByName(shared_windows))


def _kept(data: bytes, words, gone: np.ndarray, begin: int, end: int) -> tuple[int, str, list[dict]]:
    """Removed words, kept text and removed ranges of the text whose words are begin to end."""
    flags = gone[begin:end]
    keep = np.flatnonzero(~flags) + begin
    text = b" ".join([data[s:e] for s, e in zip(words.starts[keep].tolist(), words.ends[keep].tolist(), strict=True)])
    return int(flags.sum()), text.decode("utf-8", "replace"), w.ranges(flags)

