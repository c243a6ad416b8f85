"""Remove byte strings that an earlier document holds, by refining buckets of positions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tallyspark.llm import blocks as b
from tallyspark.llm import windows as w
from tallyspark.llm.words import column_bytes, mix, multipliers, part_of

_GRAMS, _STRINGS, _TEXTS = 1, 2, 3
_SCHEMA = "doc_id long, n_bytes long, kept binary, removed array<struct<start:long,end:long>>"
_NO_ID = np.iinfo(np.int64).max
#: Texts searched at once. Each byte takes about a hundred while its strings are sorted out; these fit a processor's cache.
_CHUNK_BYTES = 1 << 16


def remove_repeated_strings(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 50, gram: int = 26
) -> DataFrame:
    """Drop every byte covered by a string of length bytes that also starts in a document with a smaller id.

    Positions are sorted into buckets by content, as a suffix array is built by bucket-pointer
    refinement. The identifier of a bucket of 2h bytes comes from the identifiers of h bytes at the
    position and h bytes later, so each refinement reuses the ones before. The first buckets are
    grams; only positions beside a gram that occurs twice in the corpus are refined to the full length.
    Identifiers are the same on every machine, so each range of them is sorted on its own.

    Returns per row: doc_id, n_bytes, kept (the remaining bytes, which may cut a character) and removed
    (maximal byte ranges, end exclusive). A null text is empty. Rows with the same id do not remove
    each other's strings. Rows without an id count as later than all others and keep a null doc_id.
    Other columns are ignored. An empty table gives no rows.
    """
    if not 0 < gram <= length:
        raise ValueError("gram must be from 1 to length")
    dealt = b.in_blocks(documents, id_column, text_column)
    parts = dealt.parts
    letters = multipliers(256, 3)

    def texts_of(table: pa.Table) -> tuple[np.ndarray, pa.Array]:
        """Ids and texts of a block by rising id."""
        ids = table["doc_id"].combine_chunks().fill_null(_NO_ID).to_numpy()
        order = np.argsort(ids, kind="stable")
        return ids[order], table["text"].combine_chunks().take(pa.array(order))

    def digests(texts: pa.Array) -> np.ndarray:
        found = column_bytes(texts)
        data, ends = memoryview(found.data), found.offsets.tolist()
        return np.array([xxhash.xxh3_64_intdigest(data[s:e]) for s, e in zip(ends, ends[1:], strict=False)], np.uint64)

    def strings_of(chunk: pa.Array) -> tuple[np.ndarray, w.Windows]:
        found = column_bytes(chunk)
        return found.offsets, w.windows_of(letters[found.data], found.offsets, length, gram)

    def send_grams(table: pa.Table) -> pa.Table:
        ids, texts = texts_of(table)
        block = table["block"][0].as_py()
        grams = w.distinct([strings_of(chunk)[1].seeds() for _, chunk in b.chunks(texts, _CHUNK_BYTES)])
        whole = b.questions(block, _TEXTS, np.unique(digests(texts)), parts)
        return pa.concat_tables([b.questions(block, _GRAMS, grams, parts, rough=True), whole])

    def copies(ids: np.ndarray, texts: pa.Array, heard: pa.Table) -> np.ndarray:
        """Which texts a document with a smaller id holds as a whole."""
        values, first, place = np.unique(digests(texts), return_index=True, return_inverse=True)
        return b.bits_for(heard, _TEXTS, values, parts)[1][place] | (ids > ids[first][place])

    def refined(texts: pa.Array, known: np.ndarray, heard: pa.Table) -> list[tuple]:
        """Text number, place and identifier of every string beside a gram that occurs twice.

        Neighbouring strings share their gram, so a gram stands for a run of strings. Only texts that have
        a chosen run are refined to the full length.
        """
        seen = []
        for first, chunk in b.chunks(texts, _CHUNK_BYTES):
            offsets, x = strings_of(chunk)
            heads = np.flatnonzero(np.diff(x.places, prepend=-1) != 0)
            seen.append((first, chunk, offsets, x.anchors[heads], x.starts[heads], np.diff(heads, append=len(x.starts))))
            del x  # before the next chunk needs as much
        grams = [row[3] for row in seen]
        all_grams = w.distinct(grams)
        shared = w.distinct([all_grams[b.bits_for(heard, _GRAMS, all_grams, parts)[0]], w.repeated(grams)])
        out = []
        for first, chunk, offsets, anchors, starts, sizes in seen:
            text = part_of(starts, offsets)
            chosen = np.flatnonzero(w.contained(anchors, shared) & ~known[first + text])
            if not len(chosen):
                continue
            sizes = sizes[chosen]
            place = np.repeat((starts - offsets[text])[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            used, which = np.unique(text[chosen], return_inverse=True)
            content = column_bytes(chunk.take(pa.array(used)))
            strings = w.Runs(letters[content.data]).of(length)
            found = mix(strings[np.repeat(content.offsets[which], sizes) + place])
            out.append((np.repeat((first + text[chosen]).astype(np.int32), sizes), place.astype(np.int32), found))
        return out

    def send_strings(table: pa.Table, heard: pa.Table) -> pa.Table:
        if not table.num_rows:
            return b.messages([], [], _STRINGS, [])
        ids, texts = texts_of(table)
        values = w.distinct([x for *_, x in refined(texts, copies(ids, texts, heard), heard)])
        return b.questions(table["block"][0].as_py(), _STRINGS, values, parts)

    def cut(table: pa.Table, heard: pa.Table) -> pa.Table:
        ids, texts = texts_of(table)
        known = copies(ids, texts, heard) if len(ids) else np.zeros(0, bool)
        found = refined(texts, known, heard)
        kinds = (np.int32, np.int32, np.uint64)
        text, place, string = (np.concatenate([np.zeros(0, kind), *(x[k] for x in found)]) for k, kind in enumerate(kinds))
        del found  # a block may have millions of strings
        values, first, bucket = np.unique(string, return_index=True, return_inverse=True)
        earlier = b.bits_for(heard, _STRINGS, values, parts)[1][bucket] | (ids[text] > ids[text[first]][bucket])
        text, place = text[earlier], place[earlier]
        bounds = np.searchsorted(text, np.arange(len(ids) + 1, dtype=np.int32))
        content = column_bytes(texts)
        kept, removed = [], []
        for i, whole in enumerate(known.tolist()):
            data = content.data[content.offsets[i] : content.offsets[i + 1]]
            if whole and len(data) >= length:
                gone = np.ones(len(data), bool)
            elif bounds[i] == bounds[i + 1]:
                kept.append(data.tobytes())
                removed.append([])
                continue
            else:
                gone = w.covered(place[bounds[i] : bounds[i + 1]], length, len(data))
            kept.append(data[~gone].tobytes())
            removed.append(w.ranges(gone))
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        columns = [pa.array(ids, mask=ids == _NO_ID), pa.array(np.diff(content.offsets)), pa.array(kept, pa.binary()), pa.array(removed, spans)]
        return pa.table(columns, names=["doc_id", "n_bytes", "kept", "removed"])

    first = b.ask(dealt, send_grams, b.shared_elsewhere)
    second = b.ask(dealt, send_strings, b.shared_elsewhere, first)
    return b.read(dealt, cut, _SCHEMA, first.unionByName(second))
