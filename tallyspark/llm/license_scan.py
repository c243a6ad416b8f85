"""Find license wording in texts by templates whose optional and replaceable parts may vary.

A template becomes an automaton over words: a word must follow exactly, an optional part may be passed
over, and a replaceable part takes up to a given number of words of any kind. All places of many texts
run through an automaton at once, as an array of the places that each start can have reached.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyspark.llm.blocks import chunks
from tallyspark.llm.license_templates import Template
from tallyspark.llm.words import Words, column_bytes, column_words

_STARTS_AT_ONCE = 1 << 16
_MATCHES = pa.list_(pa.struct([("template", pa.int32()), ("label", pa.string()), ("start", pa.int64()), ("length", pa.int64())]))
_SCHEMA = "doc_id long, n_words long, n_licensed_words long, matches array<struct<template:int,label:string,start:long,length:long>>"

#: Digits, letters and everything beyond ASCII belong to words; capitals count as small letters.
_AS_WORDS = np.full(256, ord(" "), np.uint8)
for _kept in (range(ord("0"), ord("9") + 1), range(ord("a"), ord("z") + 1), range(128, 256)):
    _AS_WORDS[list(_kept)] = list(_kept)
_AS_WORDS[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def find_licenses(documents: DataFrame, templates: Iterable[Template], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every place in every text where the wording of a template stands.

    Words are runs of digits, letters and characters beyond ASCII; capitals, punctuation and layout do not
    matter. Mandatory words must match exactly and in order. Of several ways to match from one place, the
    longest counts. Templates begin with a mandatory word or an optional part.

    Returns per row: doc_id, n_words, n_licensed_words (words within any match) and matches (number of
    the template, its label, first word and length in words, by start and then template). A null text has
    no words. Repeated rows are judged each, other columns are ignored, an empty table gives no rows.
    """
    templates = tuple(templates)

    def search(batches):
        automata = [_automaton(template.wording) for template in templates]
        labels = pa.array([template.label for template in templates], pa.string())
        for batch in batches:
            for first, texts in chunks(batch[1]):
                words = license_words(texts)
                found = [_accepted(automaton, words) for automaton in automata]
                number = np.repeat(np.arange(len(found)), [len(starts) for starts, _ in found])
                starts, ends = (np.concatenate(x) if found else np.zeros(0, np.int64) for x in (list(zip(*found, strict=True)) or [(), ()]))
                columns = _columns(words, number, starts, ends, labels)
                yield pa.RecordBatch.from_arrays([batch[0].slice(first, len(texts)), *columns], names=["doc_id", "n_words", "n_licensed_words", "matches"])

    rows = documents.selectExpr(f"cast(`{id_column}` as long) as doc_id", f"cast(`{text_column}` as string) as text")
    return rows.mapInArrow(search, _SCHEMA)


def license_words(texts: pa.Array) -> Words:
    """Words as templates write them."""
    found = column_bytes(texts)
    data = pa.py_buffer(_AS_WORDS[found.data])
    return column_words(pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(found.offsets.astype(np.int64)), data]))


def _columns(words: Words, number: np.ndarray, starts: np.ndarray, ends: np.ndarray, labels: pa.Array) -> list[pa.Array]:
    covered = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, ends, -1)
    licensed = np.append(0, np.cumsum(np.cumsum(covered[:-1]) > 0))
    order = np.lexsort((number, starts))
    number, starts, ends = number[order], starts[order], ends[order]
    bounds = np.searchsorted(starts, words.offsets)
    within = starts - np.repeat(words.offsets[:-1], np.diff(bounds))
    numbers = pa.array(number, pa.int32())
    matches = pa.StructArray.from_arrays([numbers, labels.take(numbers), pa.array(within), pa.array(ends - starts)], fields=list(_MATCHES.value_type))
    listed = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), matches, type=_MATCHES)
    return [pa.array(np.diff(words.offsets)), pa.array(np.diff(licensed[words.offsets])), listed]


@lru_cache(maxsize=1000)
def _automaton(wording: str) -> tuple:
    """The steps of a template: the hash of a word, a number of free words, or the steps of an optional part."""
    parts: list[list] = [[]]
    for optional, end, free, word in re.findall(r"(\[)|(\])|\{(\d+)\}|([^\s\[\]{}]+)", wording):
        if optional:
            parts.append([])
        elif end:
            if len(parts) < 2:
                raise ValueError(f"unbalanced brackets: {wording}")
            inner = tuple(parts.pop())
            parts[-1].append(inner)
        else:
            parts[-1].append(int(free) if free else license_words(pa.array([word])).hashes[0])
    if len(parts) > 1:
        raise ValueError(f"unbalanced brackets: {wording}")
    if not any(isinstance(step, np.uint64) for step in parts[0]) or isinstance(parts[0][0], int):
        raise ValueError(f"a template needs a mandatory word and may not begin with free words: {wording}")
    return tuple(parts[0])


def _first_words(steps: tuple) -> list[np.uint64]:
    """Words with which a match can begin."""
    firsts = []
    for step in steps:
        if isinstance(step, np.uint64):
            return [*firsts, step]
        firsts += _first_words(step) if isinstance(step, tuple) else []
    return firsts


def _accepted(automaton: tuple, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word of every match, and the word behind it."""
    starts = np.flatnonzero(np.isin(words.hashes, np.array(_first_words(automaton), np.uint64)))
    found = [(starts[:0], starts[:0])]
    for low in range(0, len(starts), _STARTS_AT_ONCE):
        some = starts[low : low + _STARTS_AT_ONCE]
        limit = words.offsets[np.searchsorted(words.offsets, some, side="right")]
        origin, at = _advance(automaton, words.hashes, limit, np.arange(len(some)), some)
        reached = np.full(len(some), -1)
        np.maximum.at(reached, origin, at)
        found.append((some[reached >= 0], reached[reached >= 0]))
    starts, ends = map(np.concatenate, zip(*found, strict=True))
    return starts, ends


def _advance(steps: tuple, hashes: np.ndarray, limit: np.ndarray, origin: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Let every (origin, place reached) take all steps; limit is where the text of each origin ends."""
    for step in steps:
        if not len(at):
            break
        if isinstance(step, np.uint64):
            inside = np.flatnonzero(at < limit[origin])
            inside = inside[hashes[at[inside]] == step]
            origin, at = origin[inside], at[inside] + 1
            continue
        if isinstance(step, tuple):
            more = _advance(step, hashes, limit, origin, at)
            origin, at = np.append(origin, more[0]), np.append(at, more[1])
        else:
            origin, at = np.repeat(origin, step + 1), (at[:, None] + np.arange(step + 1)).reshape(-1)
            inside = at <= limit[origin]
            origin, at = origin[inside], at[inside]
        both = np.unique(origin * (len(hashes) + 1) + at)
        origin, at = np.divmod(both, len(hashes) + 1)
    return origin, at
