"""Token ids of whole texts, at the cost of encoding each distinct word once."""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyspark.llm.blocks import chunks
from tallyspark.llm.words import blank_bytes, column_bytes

_CHUNK_BYTES = 4 << 20
#: Size of the pieces, with their ids, that a process remembers, and pieces encoded in one call.
_KNOWN_BYTES, _CALL_PIECES = 48 << 20, 20_000
#: After a letter, these begin a new piece, so that a word is the same before every stop.
_STOPS = b".,;:!?)|"
#: White space beyond the six ASCII blanks; beside it, a text can't be cut at blanks.
_OTHER_SPACE = "[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


_LETTER, _STOP = np.zeros((2, 256), bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP[list(_STOPS)] = True


class Encoder:
    """Encodes columns of texts with a byte-level BPE tokenizer of the tokenizers library.

    Such a tokenizer never joins a blank to the word before it. So a text is cut in front of every
    run of blanks, and between a letter and a stop. Each distinct piece is encoded once, and remembered
    while there is room. Results equal those for whole texts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._mark, self._mark_id = self._boundary()
        self._known = pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _boundary(self) -> tuple[str, int]:
        """A special token; no other token reaches across it."""
        special = [(token.content, i) for i, token in self._tokenizer.get_added_tokens_decoder().items() if token.special]
        if not special:
            raise ValueError("the tokenizer needs a special token")
        return special[0]

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, one after the other, and how many each has. Marks stand between pieces in a call."""
        flat, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for start in range(0, len(pieces), _CALL_PIECES):
            joined = self._mark.join(pieces.slice(start, _CALL_PIECES).to_pylist())
            ids = np.array(self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
            marks = ids == self._mark_id
            ends = np.append(np.flatnonzero(marks), len(ids))
            flat.append(ids[~marks])
            sizes.append(np.diff(ends, prepend=-1) - 1)
        return np.concatenate(flat), np.concatenate(sizes)

    def _look_up(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place of each distinct piece among ids of many pieces: the places, those ids and how many each has."""
        known, flat, sizes = self._known
        places = pc.index_in(pieces, value_set=known).fill_null(-1).to_numpy().copy()
        missing = places < 0
        new = pieces.filter(pa.array(missing))
        places[missing] = len(known) + np.arange(len(new))
        new_flat, new_sizes = self._encode_pieces(new)
        flat, sizes = np.concatenate([flat, new_flat]), np.concatenate([sizes, new_sizes])
        if known.nbytes + new.nbytes + flat.nbytes + sizes.nbytes <= _KNOWN_BYTES:
            self._known = pa.concat_arrays([known, new]), flat, sizes
        return places, flat, sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and where each text begins; null texts are empty."""
        plain = texts.fill_null("")
        found = column_bytes(pc.replace_substring(plain, self._mark, " "))
        blank = blank_bytes(found.data)
        begins = np.append(False, ~blank[:-1]) & blank if len(blank) else blank
        begins[found.offsets[:-1][np.diff(found.offsets) > 0]] = True
        begins[1:] |= _LETTER[found.data[:-1]] & _STOP[found.data[1:]]
        cuts = np.flatnonzero(begins)
        offsets = np.append(cuts, len(found.data)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(cuts), pa.py_buffer(offsets), pa.py_buffer(found.data)).dictionary_encode()
        places, flat, sizes = self._look_up(pieces.dictionary)
        which = places[pieces.indices.to_numpy()]
        lengths = sizes[which]
        ends = np.append(0, np.cumsum(lengths))
        ids = flat[np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], lengths) + np.arange(ends[-1])]
        return self._mended(plain, ids, ends[np.searchsorted(cuts, found.offsets)])

    def _mended(self, texts: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts with other white space, or with the mark itself, as a whole."""
        strange = pc.or_(pc.match_substring_regex(texts, _OTHER_SPACE), pc.match_substring(texts, self._mark))
        odd = {i: texts[i].as_py() for i in np.flatnonzero(strange.to_numpy(zero_copy_only=False)).tolist()}
        if not odd:
            return ids, bounds
        lists = [ids[s:e] for s, e in zip(bounds, bounds[1:], strict=False)]
        for i, text in odd.items():
            lists[i] = np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.concatenate(lists), np.append(0, np.cumsum([len(x) for x in lists]))


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    """The encoder of this process, which later tasks use again."""
    return Encoder(path)


def token_pieces(
    documents: DataFrame, tokenizer: str, longest: int, id_column: str = "doc_id", text_column: str = "text", end_id: int = 0, with_ids: bool = False
) -> DataFrame:
    """Encode each text, add end_id, and cut texts of more than longest tokens into pieces.

    All pieces but the first have longest tokens. Returns doc_id, piece (from 0), start (tokens of the
    document before it), length, ids_crc32 (of the ids as little-endian 32-bit numbers) and, if asked
    for, the ids. A null or empty text is one piece that holds end_id alone. Ids may be null or repeat.
    tokenizer is a path that every executor can open.
    """

    def encode(batches):
        encoder = _encoder(tokenizer)
        for batch in batches:
            for first, texts in chunks(batch[1], _CHUNK_BYTES):
                ids, bounds = encoder.encode(texts)
                out = []
                for i, (begin, end) in enumerate(zip(bounds.tolist(), bounds.tolist()[1:], strict=False)):
                    own = np.append(ids[begin:end], np.uint32(end_id)).astype("<u4")
                    stops = range((len(own) - 1) % longest + 1, len(own) + 1, longest)
                    start = 0
                    for piece, stop in enumerate(stops):
                        out.append((first + i, piece, start, stop - start, zlib.crc32(own[start:stop].tobytes()), own[start:stop] if with_ids else None))
                        start = stop
                rows, *columns, held = zip(*out, strict=True)
                arrays = [batch[0].take(pa.array(rows)), *map(pa.array, columns)]
                arrays[1] = arrays[1].cast(pa.int32())
                if with_ids:
                    arrays.append(pa.array(held, pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<long>" * with_ids
    texts = documents.selectExpr(f"cast(`{id_column}` as long) as doc_id", f"cast(`{text_column}` as string) as text")
    return texts.mapInArrow(encode, schema)
