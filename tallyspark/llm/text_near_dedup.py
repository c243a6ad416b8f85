"""Near-duplicate texts by an exact Jaccard join of their word shingles."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm import blocks as b
from tallyspark.operators.components import smallest_reachable
from tallyspark.llm.words import column_words, sequence_hashes
from tallyspark.session import shared_dir

#: Longest extension of a prefix, and how many index entries one comparison of two texts is worth.
_MOST_MATCHES, _COMPARISON_COST = 6, 20
#: Texts with a common shingle beyond which they are compared in blocks, and the texts in a block.
_CROWD, _CROWD_BLOCK = 40, 1024
#: Share of the index that a pass with likely partners may leave for another one to be worth its shuffles.
_WORTH_ANOTHER = 0.75
_SCHEMA = "doc_id long, n_shingles long, digest binary, matches int, prefix array<long>, places array<int>, shingles array<long>"


def near_duplicate_texts(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Link texts whose sets of word shingles have a Jaccard similarity of at least percent / 100.

    Rare shingles come first in every set. Two similar sets then share at least k of their leading
    shingles, if both prefixes are k - 1 longer than the shortest that must share one. Each text picks
    the k for which the expected candidates cost least: a longer prefix reads more of the index, but
    only texts that share k entries are compared. Texts with fewer shared shingles than k are done.

    Equal sets are taken together. Before pairs are formed, texts are compared with one likely partner
    each, as long as that shrinks the index, and linked ones are treated as one component from then on.
    Later links join components, so each pass handles only what is new. The last pass compares
    all that is left between different components: pair by pair where few texts share a shingle, and in
    blocks of texts where many do, which only links leave. So no group is expanded into its pairs, and
    no link that joins components is lost.

    A text with fewer words than a shingle has is one shingle; one without words is linked with nothing.
    A to Z count as a to z. Returns per row: doc_id, n_shingles and component_id, the smallest doc_id
    reachable. Rows without an id are returned with a null component and linked with nothing; rows that
    share an id share its links. Other columns are ignored. An empty table gives no rows.
    """
    shared_dir(documents.sparkSession)
    rows = _leading_shingles(documents, id_column, text_column, words, percent).checkpoint()
    sets = rows.where("doc_id is not null and n_shingles > 0")
    classes = sets.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    held = sets.where("prefix is not null").dropDuplicates(["digest"]).join(classes, "digest")
    held = held.select("class_id", "n_shingles", "matches", "prefix", "places", "shingles").checkpoint()

    links = _links(held, percent)
    known = classes.join(smallest_reachable(links), F.col("class_id") == F.col("a"), "left")
    known = known.select("digest", F.coalesce("b", "class_id").alias("found"))
    joined = rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest")).join(known, "digest", "left")
    direct = joined.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id")).alias("component_id"))
    return direct


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each text, as 64-bit hashes."""
    found = column_words(texts, lower=True)
    runs = sequence_hashes(found.hashes, words)
    out = []
    for begin, end in zip(found.offsets.tolist(), found.offsets.tolist()[1:], strict=False):
        if end - begin >= words:
            out.append(np.unique(runs[begin : end - words + 1]))
        else:
            out.append(sequence_hashes(found.hashes[begin:end], end - begin) if end > begin else np.zeros(0, np.uint64))
    return out


def _leading_shingles(documents: DataFrame, id_column: str, text_column: str, words: int, percent: int) -> DataFrame:
    dealt = b.in_blocks(documents, id_column, text_column)
    parts = dealt.parts

    def sets_of(table: pa.Table) -> list[np.ndarray]:
        return [s for _, chunk in b.chunks(table["text"].combine_chunks()) for s in shingle_sets(chunk, words)]

    def send(table: pa.Table) -> pa.Table:
        values = np.unique(np.concatenate(sets_of(table)))
        return b.questions(table["block"][0].as_py(), 1, values, parts, rough=True)

    def lead(table: pa.Table, heard: pa.Table) -> pa.Table:
        sets = sets_of(table)
        digests = [xxhash.xxh3_128_digest(s) for s in sets]
        first = {d: i for i, d in reversed(list(enumerate(digests)))}
        values, here = np.unique(np.concatenate([sets[i] for i in first.values()] or [np.zeros(0, np.uint64)]), return_counts=True)
        common = b.bytes_for(heard, values, parts)
        ids, out = table["doc_id"].to_pylist(), []
        for i, (shingles, digest) in enumerate(zip(sets, digests, strict=True)):
            chosen = None
            if first[digest] == i and len(shingles) and ids[i] is not None:
                place = np.searchsorted(values, shingles)
                chosen = _prefix(shingles, common[place], here[place], percent)
            out.append((ids[i], len(shingles), digest, *(chosen or (None, None, None)), shingles.view(np.int64) if chosen else None))
        columns = zip(*out, strict=True) if out else [[]] * 7
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64())]
        names = ["doc_id", "n_shingles", "digest", "matches", "prefix", "places", "shingles"]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return b.read(dealt, lead, _SCHEMA, b.ask(dealt, send, b.how_common))


def _prefix(shingles: np.ndarray, common: np.ndarray, here: np.ndarray, percent: int) -> tuple[int, np.ndarray, np.ndarray] | None:
    """Matches to ask for, and the shared shingles of the prefix with their places; None if no text can be similar.

    common: blocks that have each shingle; here: texts of this block that have it.
    """
    needed = -(-percent * len(shingles) // 100)
    order = np.argsort(common, kind="stable")[: len(shingles) - needed + _MOST_MATCHES]  # rarest first, then by hash
    others = common[order].astype(np.int64) + here[order] - 2
    shared, cost = np.cumsum(others > 0), np.cumsum(others)
    best = None
    for matches in range(1, min(_MOST_MATCHES, needed) + 1):
        last = len(shingles) - needed + matches - 1
        if shared[last] < matches:
            return None
        price = cost[last] * (1 + _COMPARISON_COST / matches)
        if best is None or price < best[0]:
            best = price, matches, last
    places = np.flatnonzero(others[: best[2] + 1] > 0).astype(np.int32)
    return best[1], shingles[order[places]].view(np.int64), places


def _similar(pairs: DataFrame, held: DataFrame, percent: int) -> DataFrame:
    """Links a, b between the components of those pairs (one, other) that are similar."""
    left = held.select(F.col("class_id").alias("one"), F.col("shingles").alias("left"))
    right = held.select(F.col("class_id").alias("other"), F.col("shingles").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    either = F.size("left") + F.size("right") - both
    return pairs.join(left, "one").join(right, "other").where(100 * both >= percent * either).select("a", "b")


def _links(held: DataFrame, percent: int) -> DataFrame:
    """Links that join the classes into the same components as all links do."""
    entries = held.select("class_id", "n_shingles", "matches", F.explode(F.arrays_zip("prefix", "places")).alias("entry"))
    entries = entries.select("class_id", "n_shingles", "matches", F.col("entry.prefix").alias("shingle"), F.col("entry.places").alias("place"))
    left = _between_components(entries.withColumn("component_id", F.col("class_id")), percent).checkpoint()
    links, before, size = [], math.inf, left.count()
    while size < _WORTH_ANOTHER * before:
        joined = smallest_reachable(_similar(_likely_partners(left, percent, len(links)), held, percent))
        links.append(joined)
        left = _between_components(_relabelled(left, joined), percent).checkpoint()
        before, size = size, left.count()
    left = left.join(left.groupBy("shingle").agg(F.count("*").alias("n_texts")), "shingle").checkpoint()
    crowded = left.where(F.col("n_texts") > _CROWD)
    per_text = crowded.groupBy("class_id").agg(F.count("*").alias("n_crowded"))
    others = left.where(F.col("n_texts") <= _CROWD).drop("n_texts").join(per_text, "class_id", "left").fillna(0, ["n_crowded"])
    pairs = _all_partners(others, percent)
    crowds = _linked_in_crowds(crowded, held, percent)
    return reduce(DataFrame.union, [*links, _similar(pairs, held, percent), crowds])


def _relabelled(entries: DataFrame, joined: DataFrame) -> DataFrame:
    """Index entries with the components that theirs have become part of."""
    moved = joined.select(F.col("a").alias("component_id"), F.col("b").alias("joined_id"))
    known = entries.drop("largest").join(moved, "component_id", "left")
    return known.withColumn("component_id", F.coalesce("joined_id", "component_id")).drop("joined_id")


def _between_components(labelled: DataFrame, percent: int) -> DataFrame:
    """Index entries that can still lead to a link between two components, with the largest one of their shingle."""
    smallest = labelled.groupBy("shingle").agg(F.min("n_shingles").alias("smallest"))
    useful = _early(F.col("n_shingles"), F.col("smallest"), F.col("place"), F.col("matches"), percent)
    labelled = labelled.join(smallest, "shingle").where(useful).drop("smallest")
    counts = labelled.groupBy("shingle", "component_id").agg(F.count("*").alias("n"))
    largest = counts.groupBy("shingle").agg(F.count("*").alias("components"), F.max_by("component_id", F.struct("n", "component_id")).alias("largest"))
    return labelled.join(largest.where("components > 1").select("shingle", "largest"), "shingle")


def _early(size: Column, other: Column, place: Column, matches: Column, percent: int) -> Column:
    """Whether a shingle at this place counts among the matches asked for.

    Similar sets of these sizes share percent * (size + other) / (100 + percent) shingles or more. So the
    first k shared ones leave at least that many, less k - 1, from the last of them on. A text whose
    leading shingles are its own thus drops out before it meets the large group that it resembles.
    """
    return percent * (size + other) <= (100 + percent) * (size - place + matches - 1)


def _can_link(one: str, other: str, percent: int) -> Column:
    """Whether two entries of a shingle count for the pair of their texts; one and other prefix the columns."""
    x, y = F.col(f"{one}n_shingles"), F.col(f"{other}n_shingles")
    asked = F.least(f"{one}matches", f"{other}matches")
    sizes = 100 * F.least(x, y) >= percent * F.greatest(x, y)
    return sizes & _early(x, y, F.col(f"{one}place"), asked, percent) & _early(y, x, F.col(f"{other}place"), asked, percent)


def _likely_partners(entries: DataFrame, percent: int, turn: int) -> DataFrame:
    """For each class the one of another component that leads most of its shingles."""
    lead = F.struct(F.xxhash64(F.lit(turn), "class_id").alias("rank"), "class_id", "n_shingles", "matches", "place")
    leaders = entries.where("component_id = largest").groupBy("shingle").agg(F.min(lead).alias("lead"))
    pairs = entries.where("component_id <> largest").join(leaders, "shingle").where(_can_link("", "lead.", percent))
    ends = F.min("component_id").alias("a"), F.min("largest").alias("b")
    counts = pairs.groupBy(F.col("class_id").alias("one"), F.col("lead.class_id").alias("other")).agg(F.count("*").alias("n"), *ends)
    best = counts.groupBy("one").agg(F.max(F.struct("n", "other", "a", "b")).alias("best"))
    return best.select("one", "best.other", "best.a", "best.b")


def _all_partners(entries: DataFrame, percent: int) -> DataFrame:
    """Every pair between components that may share as many entries as the less demanding of the two asks for.

    Crowded shingles are not among the entries. A pair may share as many of them as each of its texts has
    (n_crowded), so these count as shared. Pairs that share only crowded ones meet in _linked_in_crowds.
    """
    one = entries.where("component_id <> largest").drop("largest")
    one = one.select("shingle", *(F.col(c).alias(f"_{c}") for c in one.columns if c != "shingle"))
    once = (F.col("component_id") == F.col("largest")) | (F.col("_class_id") < F.col("class_id"))
    pairs = one.join(entries, "shingle").where((F.col("_component_id") != F.col("component_id")) & once & _can_link("_", "", percent))
    texts = F.least("_class_id", "class_id").alias("one"), F.greatest("_class_id", "class_id").alias("other")
    ends = F.min(F.least("_component_id", "component_id")).alias("a"), F.min(F.greatest("_component_id", "component_id")).alias("b")
    shared = F.count("*") + F.min(F.least("_n_crowded", "n_crowded"))
    found = pairs.groupBy(*texts).agg(shared.alias("n"), F.min(F.least("_matches", "matches")).alias("asked"), *ends)
    return found.where("n >= asked").select("one", "other", "a", "b")


def _linked_in_crowds(entries: DataFrame, held: DataFrame, percent: int) -> DataFrame:
    """Links between components among texts that share a common shingle, found in blocks of texts.

    The first shingle that two similar sets share is early enough to count as their only match, so just
    the shingles for which that holds bring texts together. Where the first one is not crowded, the pair
    is among those of _all_partners. Shingles of the same texts form one crowd, in which each text is
    compared once.
    """
    smallest = entries.groupBy("shingle").agg(F.min("n_shingles").alias("smallest"))
    first = entries.join(smallest, "shingle").where(_early(F.col("n_shingles"), F.col("smallest"), F.col("place"), F.lit(1), percent))
    members = first.join(_crowds(first), "shingle").select("crowd", "class_id", "component_id").distinct().checkpoint()
    sizes = members.groupBy("crowd").agg(F.count("*").alias("n_texts"), F.count_distinct("component_id").alias("n_components"))
    members = members.join(sizes.where("n_components > 1"), "crowd")
    blocks = F.ceil(F.col("n_texts") / _CROWD_BLOCK)
    block = F.pmod(F.xxhash64("class_id"), blocks)
    meetings = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.struct(F.least(other, block).alias("low"), F.greatest(other, block).alias("high"), block.alias("own")))
    dealt = members.select("crowd", "class_id", "component_id", F.explode(meetings).alias("at")).select("crowd", "at.*", "class_id", "component_id")

    def compare(rows: pa.Table) -> pa.Table:
        own, low, high = (rows[c].to_numpy() for c in ("own", "low", "high"))
        components = rows["component_id"].to_numpy()
        sets = rows["shingles"].combine_chunks()
        sizes = np.diff(sets.offsets.to_numpy())
        _, place = np.unique(sets.flatten().to_numpy(), return_inverse=True)
        ends = np.append(0, np.cumsum(sizes))
        present = np.zeros(int(place.max()) + 1, np.int32)
        found = set()
        for i in np.flatnonzero(own == low).tolist():
            mine = place[ends[i] : ends[i + 1]]
            present[mine] = 1
            both = np.add.reduceat(present[place], ends[:-1])
            present[mine] = 0
            linked = (100 * both >= percent * (sizes + sizes[i] - both)) & (components != components[i]) & (own == high)
            found.update((int(components[i]), j) for j in np.unique(components[linked]).tolist())
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    together = dealt.join(held.select("class_id", "shingles"), "class_id")
    return together.groupBy("crowd", "low", "high").applyInArrow(compare, "a long, b long")


def _crowds(entries: DataFrame) -> DataFrame:
    """The crowd of each common shingle: that of the most common shingle which leads two thirds of its texts.

    Texts of one template share dozens of common shingles, and would meet at each of them.
    """
    leads = entries.groupBy("class_id").agg(F.max(F.struct("n_texts", "shingle")).getField("shingle").alias("lead"))
    votes = entries.join(leads, "class_id").groupBy("shingle", "lead").agg(F.count("*").alias("n"))
    chosen = votes.groupBy("shingle").agg(F.max(F.struct("n", "lead")).alias("most"), F.sum("n").alias("all"))
    return chosen.select("shingle", F.when(3 * F.col("most.n") >= 2 * F.col("all"), F.col("most.lead")).otherwise(F.col("shingle")).alias("crowd"))
