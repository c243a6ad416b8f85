"""Score texts with a hierarchical Pitman-Yor language model of their words."""

from __future__ import annotations

import pickle
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyspark.llm import blocks as b
from tallyspark.llm.words import column_words

#: The end of a text, which is also what comes before the next one's first word.
_END = np.uint64(0x656E64)
#: Discount and strength of the context restaurants and of the one above them.
_DISCOUNT, _STRENGTH = 0.85, 20.0
_ROOT_DISCOUNT, _ROOT_STRENGTH = 0.8, 1.0
_BURN_IN, _SAMPLES = 3, 3
#: Preceding words travel as the leading bytes of their hash.
_HISTORY_BYTES = 6
_CUT = np.uint64(64 - 8 * _HISTORY_BYTES)
_REPLIES, _REQUESTS, _TABLES, _TOTALS = 1, 2, 3, 4
_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", folds: int = 7, held_fold: int = 2) -> DataFrame:
    """Log10 probability of every text, learnt from those outside the held-out fold.

    Every word is a customer in the restaurant of the word before it, or of the end of a text for a first
    word. Each word that the training texts hold has such a restaurant. Dishes of all of them come from one
    parent, whose customers are their tables, and the parent's dishes from a uniform choice. The seating is
    sampled by Gibbs: the customers of one dish leave a restaurant and are seated again, given everybody
    else, context by context and then in the parent. Predictive probabilities are averaged over several
    seatings.

    Words are dealt out to parts by hash, each with all words that precede it. A part seats its words on its
    own. As hashes are random, its other dishes of a restaurant stand for those elsewhere while it does so.
    The tables of each restaurant are then added up over all parts, and the probabilities use these totals.
    Counts cover every word of the corpus, however rare.

    A text's tokens are its words, A to Z as a to z, and one end. Returns doc_id, held_out (CRC-32 of the
    id as text, modulo folds, is held_fold), n_tokens, n_known (seen in training), train_tokens, score,
    and base_score, that of add-one smoothed word counts. A null text is empty. A row without an id counts
    as having an empty one; repeated rows count each. An empty table gives no rows.
    """
    dealt = b.in_blocks(documents, id_column, text_column)
    parts = dealt.parts

    def tokens(table: pa.Table) -> tuple:
        """The words and ends of a block's texts, where each text begins, and which texts are held out."""
        words, sizes = [], []
        for _, chunk in b.chunks(table["text"].combine_chunks()):
            found = column_words(chunk, lower=True)
            words.append(np.insert(found.hashes, found.offsets[1:], _END))
            sizes.append(np.diff(found.offsets) + 1)
        return np.concatenate(words), np.append(0, np.cumsum(np.concatenate(sizes))), _held_out(table["doc_id"], folds, held_fold)

    def send(table: pa.Table) -> pa.Table:
        tokens_, offsets, held = tokens(table)
        words, own, before, pair = _pairs(tokens_)
        learnt = np.repeat(~held, np.diff(offsets))
        counts = np.bincount(pair[learnt], minlength=len(own))
        history = _leading_bytes(words)
        bounds = b.part_bounds(words, parts)
        cuts = np.searchsorted(own, bounds)
        payloads = []
        for part in range(parts):  # each part hears from every block, so that its totals reach them all
            listed, chosen = words[bounds[part] : bounds[part + 1]], slice(cuts[part], cuts[part + 1])
            each = np.bincount(own[chosen] - bounds[part], minlength=len(listed))
            payloads.append(_dumped((_packed(listed), _small(each), history[before[chosen]].tobytes(), _small(counts[chosen]))))
        return b.messages(list(range(parts)), [table["block"][0].as_py()] * parts, 0, payloads)

    def score(table: pa.Table, heard: pa.Table) -> pa.Table:
        tokens_, offsets, held = tokens(table)
        words, own, before, pair = _pairs(tokens_)
        heard = heard.sort_by("part")
        replies, tables = ([_loaded(x) for x in heard.filter(pc.equal(heard["topic"], t))["payload"].to_pylist()] for t in (_REPLIES, _TOTALS))
        totals = {k: sum(r["totals"][k] for r in replies) for k in replies[0]["totals"]}
        kept, seen, customers, root_tables = (np.concatenate([r[k] for r in replies], axis=-1) for k in ("kept", "word_count", "customers", "root_tables"))
        tables = np.concatenate(tables, axis=-1)
        chance = kept.astype(np.float64)
        for s in range(_SAMPLES):
            fresh = (_ROOT_STRENGTH + _ROOT_DISCOUNT * totals["root_tables"][s]) / (totals["words"] + 1)
            root = (customers[s] - _ROOT_DISCOUNT * root_tables[s] + fresh) / (_ROOT_STRENGTH + totals["customers"][s])
            chance += (_STRENGTH + _DISCOUNT * tables[s])[before] * root[own] / _SAMPLES
        chance /= _STRENGTH + seen[before]  # a restaurant has a customer for each time its word was read
        base = np.log10((seen[own] + 1.0) / (totals["tokens"] + totals["words"] + 1))
        per_text = lambda values: np.add.reduceat(values[pair], offsets[:-1])
        columns = [table["doc_id"].combine_chunks(), held, np.diff(offsets), per_text((seen[own] > 0).astype(np.int64)), np.full(len(held), totals["tokens"], np.int64), per_text(base), per_text(np.log10(chance))]
        return pa.table([pa.array(c) for c in columns], names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    asked = b.read(dealt, send, b.MESSAGE).groupBy("part")
    tables = asked.applyInArrow(lambda messages: _tables_by_history(messages, parts), b.MESSAGE)
    totals = tables.groupBy("part").applyInArrow(_add_up_tables, b.MESSAGE)
    replies = asked.applyInArrow(lambda messages: _reply(messages, parts), b.MESSAGE)
    return b.read(dealt, score, _SCHEMA, replies.unionAll(totals))


def _pairs(tokens: np.ndarray) -> tuple:
    """Distinct words; the places of both words of each distinct pair (a word, the one before it); the pair of each token."""
    words, place = np.unique(tokens, return_inverse=True)
    before = np.append(np.searchsorted(words, _END), place[:-1])
    pairs, pair = np.unique(place * len(words) + before, return_inverse=True)
    return words, pairs // len(words), pairs % len(words), pair


def _leading_bytes(hashes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray((hashes >> _CUT).view(np.uint8).reshape(-1, 8)[:, :_HISTORY_BYTES])


def _dumped(message: object) -> bytes:
    """A compressed message. Most counts in it are tiny, so they take a few bits each."""
    data = pickle.dumps(message)
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _loaded(payload: bytes) -> object:
    return pickle.loads(pa.decompress(payload[8:], int.from_bytes(payload[:8], "little"), "zstd", asbytes=True))


def _packed(hashes: np.ndarray) -> bytes:
    return b.pack(hashes) if len(hashes) else b""


def _unpacked(packed: bytes) -> np.ndarray:
    return b.unpack(packed) if packed else np.zeros(0, np.uint64)


def _small(counts: np.ndarray) -> np.ndarray:
    """Counts in the fewest bytes that hold them all."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _held_out(ids: pa.ChunkedArray, folds: int, held_fold: int) -> np.ndarray:
    texts = ("" if i is None else str(i) for i in ids.to_pylist())
    return np.array([zlib.crc32(t.encode()) % folds == held_fold for t in texts], dtype=bool)


@dataclass
class _Seating:
    """One part's words with all their contexts, as several samples seat them."""

    blocks: list[int]  # those that asked
    lists: list[np.ndarray]  # the words of each block
    word: np.ndarray  # place in words of every word in lists
    sizes: list[int]  # pairs of each block
    pair: np.ndarray  # place among the distinct pairs of each of them
    count: np.ndarray  # of each distinct pair
    word_count: np.ndarray
    histories: np.ndarray  # leading bits of the hash of every preceding word
    context: np.ndarray  # place in histories for each distinct pair
    tables: np.ndarray  # by sample and pair
    customers: np.ndarray  # of the parent, by sample and word
    root_tables: np.ndarray


def _seat_part(asked: pa.Table, parts: int) -> _Seating:
    """Count one part's pairs over all blocks and seat them."""
    asked = asked.sort_by("block")
    packed, each, before, counts = zip(*(_loaded(x) for x in asked["payload"].to_pylist()), strict=True)
    lists = [_unpacked(p) for p in packed]
    words, word = np.unique(np.concatenate(lists), return_inverse=True)
    owner = np.repeat(word, np.concatenate(each))
    wide = np.zeros((len(owner), 8), np.uint8)
    wide[:, :_HISTORY_BYTES] = np.frombuffer(b"".join(before), np.uint8).reshape(-1, _HISTORY_BYTES)
    histories, history = np.unique(wide.view(np.uint64).ravel(), return_inverse=True)
    width = max(1, len(histories))
    pairs, pair = np.unique(owner * width + history, return_inverse=True)
    count = np.bincount(pair, np.concatenate(counts), len(pairs)).astype(np.int64)
    place, context = pairs // width, pairs % width
    word_count = np.bincount(place, count, len(words)).astype(np.int64)

    random = np.random.default_rng(asked["part"][0].as_py())
    tables, root_tables, samples = np.minimum(count, 1), np.minimum(word_count, 1), []
    choice = 1.0 / (parts * np.count_nonzero(word_count) + 1)
    for sweep in range(_BURN_IN + _SAMPLES):
        customers = np.bincount(place, tables, len(words))
        fresh = (_ROOT_STRENGTH + _ROOT_DISCOUNT * parts * root_tables.sum()) * choice
        root = (customers - _ROOT_DISCOUNT * root_tables + fresh) / (_ROOT_STRENGTH + parts * customers.sum())
        others = np.bincount(context, tables, width)[context] - tables
        tables = _seated(count, (_STRENGTH + _DISCOUNT * (tables + parts * others)) * root[place], _DISCOUNT, random)
        customers = np.bincount(place, tables, len(words)).astype(np.int64)
        root_tables = _seated(customers, np.full(len(words), fresh), _ROOT_DISCOUNT, random)
        if sweep >= _BURN_IN:
            samples.append((tables, customers, root_tables))
    seated = (np.stack(x) for x in zip(*samples, strict=True))
    return _Seating(asked["block"].to_pylist(), lists, word, [len(c) for c in counts], pair, count, word_count, histories, context, *seated)


def _reply(asked: pa.Table, parts: int) -> pa.Table:
    """Answer every block with what its pairs and words keep of their own customers."""
    part = _seat_part(asked, parts)
    kept = (part.count - _DISCOUNT * part.tables.mean(axis=0)).astype(np.float32)
    totals = {
        "words": int(np.count_nonzero(part.word_count)),
        "tokens": int(part.word_count.sum()),
        "customers": part.customers.sum(axis=1),
        "root_tables": part.root_tables.sum(axis=1),
    }
    replies, p, w = [], 0, 0
    for own, size in zip(part.lists, part.sizes, strict=True):
        at, who = part.pair[p : p + size], part.word[w : w + len(own)]
        p, w = p + size, w + len(own)
        by_word = {"word_count": part.word_count[who], "customers": part.customers[:, who], "root_tables": part.root_tables[:, who]}
        replies.append(_dumped({"totals": totals, "kept": kept[at]} | {k: _small(v) for k, v in by_word.items()}))
    return b.messages(asked.sort_by("block")["part"].to_pylist(), part.blocks, _REPLIES, replies)


def _tables_by_history(asked: pa.Table, parts: int) -> pa.Table:
    """Tell the part of each preceding word how many tables its restaurant has here, and which block asks for which word."""
    part, number = _seat_part(asked, parts), asked["part"][0].as_py()
    requests = b.messages([number] * len(part.lists), part.blocks, _REQUESTS, [_packed(own) for own in part.lists])
    tables = np.stack([np.bincount(part.context, t, len(part.histories)) for t in part.tables]).astype(np.int64)
    # Where a part begins within the bits that were cut off, both neighbours are told.
    first = part.histories << _CUT
    starts, ends = b.part_bounds(first | ((np.uint64(1) << _CUT) - np.uint64(1)), parts)[:-1], b.part_bounds(first, parts)[1:]
    used = np.flatnonzero(ends > starts)
    payloads = [_dumped((_packed(part.histories[starts[p] : ends[p]]), _small(tables[:, starts[p] : ends[p]]))) for p in used]
    return pa.concat_tables([requests, b.messages(used, [number] * len(used), _TABLES, payloads)])


def _add_up_tables(messages: pa.Table) -> pa.Table:
    """Answer every block with the tables of its words' restaurants, over all parts."""
    told, asked = (messages.filter(pc.equal(messages["topic"], t)).sort_by("block") for t in (_TABLES, _REQUESTS))
    packed, tables = zip(*(_loaded(x) for x in told["payload"].to_pylist()), strict=True) if len(told) else ([b""], [np.zeros((_SAMPLES, 0), np.int64)])
    histories, place = np.unique(np.concatenate([_unpacked(p) for p in packed]), return_inverse=True)
    totals = np.stack([np.bincount(place, t, len(histories) + 1) for t in np.concatenate(tables, axis=1)]).astype(np.int64)
    replies = []
    for own in asked["payload"].to_pylist():
        wanted = _unpacked(own) >> _CUT
        at = np.searchsorted(histories, wanted)
        known = np.append(histories, np.uint64(0))[at] == wanted
        replies.append(_dumped(_small(totals[:, np.where(known, at, len(histories))])))
    return b.messages(asked["part"].to_pylist(), asked["block"].to_pylist(), _TOTALS, replies)


def _seated(count: np.ndarray, fresh: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables that the customers of each dish take when they are seated anew, one after the other.

    fresh is the weight of a new table. Beyond 16 customers, a sixteenth of those seated comes in at once.
    """
    tables = np.minimum(count, 1)
    open_ = np.flatnonzero(count > 1)
    seated = 1
    while len(open_):
        coming = np.minimum(count[open_] - seated, max(1, seated // 16))
        odds = fresh[open_] / (fresh[open_] + seated - discount * tables[open_])
        tables[open_] += random.binomial(coming, odds)
        seated += max(1, seated // 16)
        open_ = open_[count[open_] > seated]
    return tables
