"""Find and remove personal data, and the terms that give it away."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.blocks import chunks
from tallyspark.llm.words import Words, column_words, part_of
from tallyspark.operators.common import broadcast_if_bounded
from tallyspark.session import shared_dir

KINDS = ("email", "ip", "card", "phone", "term")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_STOPS = (".", ",", ";", ":", "!", "?")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_BLANKS = " \t\n\x0b\x0c\r"
_REST = re.compile(r"[^\x20\x09-\x0D]*")
#: Stands for "any term" among the terms beside an identifier; no word is empty.
_ANY = ""
#: A bit table of 32 MB at most; with more terms it only lets more other words through.
_MOST_PLACE_BITS = 28
#: So many texts with terms are sent to every task; more are joined by a shuffle.
_FEW_TEXTS = 200_000


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for found in _DOMAIN.finditer(text):
        at = found.start()
        begin = done + len(text[done:at].rstrip(_LOCAL))
        if begin < at:
            done = found.end()
            yield begin, done


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def direct_identifiers(text: str) -> list[tuple[int, str, int]]:
    """Start, kind and end of each e-mail address, IPv4 address, payment card and phone number.

    Matches of one kind don't overlap; a match that fails its check is dropped without another try.
    """
    found = [(s, "email", e) for s, e in _emails(text)] if "@" in text else []
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (part.lstrip("0") or "0" for part in m[0].split("."))):
            found.append((m.start(), "ip", m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), "card", m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_DIGIT.findall(m[0])) <= 15:
                found.append((m.start(), "phone", m.end()))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[1])))


def revealing_terms(documents: DataFrame, text_column: str = "text", reach: int = 6, least_texts: int = 3, disclosure: float = 0.9) -> DataFrame:
    """Terms that reveal an identifier: term, kind, n_together, n_texts, information.

    An identifier e is protected by its information, -log2 p(e). A term t that occurs beside e tells
    log2(p(t, e) / (p(t) p(e))) of it. The term is revealing when it tells at least the given share of
    that information. Probabilities are shares of the distinct texts of the whole corpus, so copies of a
    text count once, both for and against a term. Terms count as beside an identifier within reach words,
    and only after least_texts different texts. Terms are lower-case words of three characters or more,
    without digits and without a stop at the end.
    """

    def beside(batches):
        for batch in batches:
            rows = [(*row, digest) for text, digest in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True) if text for row in _surroundings(text, reach)]
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if i == 3 else pa.string()) for i, c in enumerate(columns)], names=["term", "kind", "entity", "digest"])

    digest = F.xxhash64(F.col(text_column).cast("string")).alias("digest")
    near = documents.select(F.col(text_column).cast("string").alias("text"), digest).mapInArrow(beside, "term string, kind string, entity string, digest long")
    entity = F.sha2("entity", 256).alias("entity")  # identifiers themselves are not written anywhere
    near = near.select("term", "kind", entity, "digest").distinct().checkpoint()
    counts = near.groupBy("term", "kind", "entity").agg(F.count("*").alias("n_together")).where(F.col("n_together") >= least_texts)
    entities = counts.where(F.col("term") == _ANY).select("kind", "entity", F.col("n_together").alias("n_entity"))
    total = float(max(documents.select(digest).distinct().count(), 2))
    hidden = F.log2(F.lit(total)) - F.log2("n_entity")

    def told(texts: str) -> Column:
        return (F.log2("n_together") + F.log2(F.lit(total)) - F.log2(texts) - F.log2("n_entity")) / hidden

    # Texts that have a term beside any identifier bound its number of texts from below. That rules out
    # common words before all texts are searched.
    anywhere = near.where(F.col("term") != _ANY).select("term", "digest").distinct().groupBy("term").agg(F.count("*").alias("n_near"))
    pairs = counts.where(F.col("term") != _ANY).join(entities, ["kind", "entity"]).where(hidden > 0).join(anywhere, "term")
    pairs = pairs.where(told("n_near") >= disclosure).drop("n_near").checkpoint()
    held = texts_with_terms(documents, pairs.select("term").distinct(), text_column)
    scored = pairs.join(held.groupBy("term").agg(F.count("*").alias("n_texts")), "term").withColumn("information", told("n_texts"))
    best = F.max_by(F.struct("kind", "n_together", "n_texts", "information"), F.struct("information", "n_together", "kind"))
    return scored.where(F.col("information") >= disclosure).groupBy("term").agg(best.alias("best")).select("term", "best.*")


def _surroundings(text: str, reach: int) -> set[tuple[str, str, str]]:
    """Terms beside the identifiers of a text, each with the kind and the identifier; _ANY stands for the identifier alone."""
    found = set()
    for start, kind, end in direct_identifiers(text):
        terms = {t for t in map(_folded, _words_around(text, start, end, reach)) if len(t) >= 3 and not _DIGIT.search(t)}
        found |= {(term, kind, text[start:end].lower()) for term in (*terms, _ANY)}
    return found


def _words_around(text: str, start: int, end: int, reach: int) -> list[str]:
    """The nearest whole words on both sides; what is joined to the identifier itself is no word."""
    after = islice(_WORD.finditer(text, _REST.match(text, end).end()), reach)
    size = 16 * reach
    while True:  # look further back until enough words are whole
        begin = max(0, start - size)
        before = [m[0] for m in _WORD.finditer(text, begin, start)]
        if before and text[start - 1] not in _BLANKS:
            before.pop()
        if begin == 0 or len(before) > reach:
            return before[-reach:] + [m[0] for m in after]
        size *= 4


def texts_with_terms(documents: DataFrame, terms: DataFrame, text_column: str) -> DataFrame:
    """Which distinct texts hold which terms, as digest of the text and term.

    Texts are searched with a bit table sized to the terms, which lets through one other word in a
    hundred; the join with the terms drops those.
    """
    n_terms = terms.count()
    places = 1 << min(max(n_terms * len(_STOPS) * 128, 1 << 12).bit_length(), _MOST_PLACE_BITS)

    def mark(batches):
        for batch in batches:
            spelt = pa.array([term + end for term in batch[0].to_pylist() for end in ("", *_STOPS)], pa.string())
            yield pa.RecordBatch.from_pydict({"byte": (marked := np.unique(_places(column_words(spelt), places))) // 8, "bits": 1 << (marked % 8)})

    def search(batches):
        table = np.frombuffer(bits.value, np.uint8)
        for batch in batches:
            for first, texts in chunks(batch[1]):
                words = column_words(texts, lower=True)
                place = _places(words, places)
                hit = np.flatnonzero(table[place >> 3] >> (place & 7).astype(np.uint8) & 1)
                spans = zip(part_of(hit, words.offsets).tolist(), words.starts[hit].tolist(), words.ends[hit].tolist(), strict=True)
                found = sorted({(first + i, _folded(words.data[s:e].tobytes().decode())) for i, s, e in spans})
                rows = batch[0].take(pa.array([i for i, _ in found], pa.int64()))
                yield pa.RecordBatch.from_arrays([rows, pa.array([t for _, t in found], pa.string())], names=["digest", "term"])

    source = documents.select(F.xxhash64(F.col(text_column).cast("string")).alias("digest"), F.col(text_column).cast("string").alias("text"))
    if not n_terms:
        return source.limit(0).select("digest", F.col("text").alias("term"))
    table = np.zeros(places // 8, np.uint8)
    for row in terms.select("term").mapInArrow(mark, "byte long, bits long").groupBy("byte").agg(F.bit_or("bits").alias("bits")).toLocalIterator():
        table[row["byte"]] = row["bits"]
    bits = documents.sparkSession.sparkContext.broadcast(table.tobytes())
    return source.mapInArrow(search, "digest long, term string").distinct().join(terms, "term", "left_semi")


def _places(words: Words, places: int) -> np.ndarray:
    return (words.hashes % np.uint64(places)).astype(np.int64)


def _folded(word: str) -> str:
    """A word as a term: A to Z in lower case, without one stop at its end."""
    word = word.translate(_LOWER)
    return word[:-1] if word[-1:] in _STOPS else word


def remove_personal_data(documents: DataFrame, text_column: str = "text", **limits: float) -> DataFrame:
    """Replace identifiers and revealing terms in every text, and say where they were.

    Identifiers become their kind in brackets, such as [email]. Terms that reveal one anywhere in the
    corpus (see revealing_terms, which takes limits) are generalised to [related to email] and so on.
    All columns are kept; the text is replaced and personal_spans added: start and end (code points of
    the original text, end exclusive) and kind, by start and then in the order of KINDS. A null text stays
    null and has no spans. Rows may repeat or lack an id; an empty table gives no rows.
    """
    shared_dir(documents.sparkSession)
    terms = revealing_terms(documents, text_column, **limits).select("term", "kind").checkpoint()
    rest = [c for c in documents.columns if c.lower() not in (text_column.lower(), "personal_spans")]
    row = F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in rest)).alias("_row")
    text = F.col(text_column).cast("string")
    source = documents.select(row, text.alias("_text"), F.xxhash64(text).alias("_digest"))
    if terms.isEmpty():
        source = source.withColumn("_terms", F.lit(None).cast("array<struct<term:string,kind:string>>"))
    else:
        held = texts_with_terms(documents, terms.select("term"), text_column).join(terms, "term")
        held = held.groupBy(F.col("digest").alias("_digest")).agg(F.collect_set(F.struct("term", "kind")).alias("_terms")).checkpoint()
        source = source.join(broadcast_if_bounded(held, _FEW_TEXTS), "_digest", "left")
    source = source.select("_row", "_text", "_terms")

    def clean(batches):
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in batches:
            texts, spans = [], []
            for text, terms in zip(batch[1].to_pylist(), batch[2].to_pylist(), strict=True):
                found, clean_text = _sanitised(text or "", {t["term"]: t["kind"] for t in terms or ()})
                texts.append(None if text is None else clean_text)
                spans.append([{"start": s, "end": e, "kind": k} for s, k, e in found])
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(texts, pa.string()), pa.array(spans, spans_type)], names=["_row", "_text", "personal_spans"])

    schema = f"_row {source.schema['_row'].dataType.simpleString()}, _text string, personal_spans array<struct<start:long,end:long,kind:string>>"
    columns = [F.col("_text").alias(c) if c.lower() == text_column.lower() else F.col(f"_row.`{c}`") for c in documents.columns if c.lower() != "personal_spans"]
    return source.mapInArrow(clean, schema).select(*columns, "personal_spans")


def _sanitised(text: str, terms: dict[str, str]) -> tuple[list[tuple[int, str, int]], str]:
    direct = direct_identifiers(text)
    found, labels = list(direct), [f"[{kind}]" for _, kind, _ in direct]
    if terms:
        taken = [(s, e) for s, _, e in direct]
        for m in _WORD.finditer(text):
            kind = terms.get(_folded(m[0]))
            if kind and not any(s < m.end() and m.start() < e for s, e in taken):
                end = m.end() - (m[0][-1] in _STOPS)
                found.append((m.start(), "term", end))
                labels.append(f"[related to {kind}]")
    ranked = sorted(zip(found, labels, strict=True), key=lambda x: (x[0][0], KINDS.index(x[0][1])))
    out, done = [], 0
    for (start, _, end), label in ranked:
        if start >= done:
            out += [text[done:start], label]
        done = max(done, end)
    return [span for span, _ in ranked], "".join([*out, text[done:]])
