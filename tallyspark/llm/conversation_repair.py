"""Repair the structure of conversations with the cheapest edits, found by an auction for shortest paths.

A repaired conversation is empty, or an optional system turn followed by pairs of user and assistant.
Its edits are a path through a lattice: a node is the number of rows read and the role written last, and
an arc keeps, re-labels or deletes the next row, or inserts a turn. Costs are small whole numbers.

The auction gives every node a price that never exceeds its distance to the end. A path grows
from a node along the arc that promises the least cost; where that arc costs more than the node's price,
the price rises and the path draws back one step. Nodes are served from the last row to the first, and a
node already served counts as a destination, so paths stay short. Once all prices have converged, exactly
the arcs of cheapest repairs are tight, and the first of them by letter is followed from the start.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, RELABEL, DELETE, INSERT = "K", "R", "D", "I"
_COST = {KEEP: 0, RELABEL: 3, DELETE: 4, INSERT: 3}
_TRUNCATED = 3
#: Role written last, and the roles that may follow; a repair ends where none or an assistant was last.
_NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
_STATES = tuple(_NEXT)
_ROLES = {"u": "user", "a": "assistant"}
_MUST_GO = "-"
_AT_ONCE = 500

_WRITTEN = re.compile(r"[^\x20\t-\r]")
_LAST_WRITTEN = re.compile(r"([^\x20\t-\r])[\x20\t-\r]*\Z")
_REPAIRED = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_NUMBERS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def repair_conversations(
    turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """Faults of every conversation and its cheapest repair.

    Rows are read by turn, those without one first; rows of the same turn by role and text. A row is
    blank if its text holds no character other than blanks, else a duplicate if role and text occurred
    before, else truncated if it does not end with a full stop, an exclamation or a question mark. Blank
    and duplicate rows must be deleted. Keeping a row costs 0, re-labelling it as user or assistant 3,
    deleting it 4, inserting an empty turn 3, and a truncated row that stays 3 more.

    Returns per conversation: its id, gaps (turn numbers missing between the first and the last), blank,
    duplicate, truncated, illegal (neighbouring rows whose roles may not follow each other), cost, audit
    (a letter for each edit: D, I, K or R; of equally cheap repairs the first by letter) and repaired
    (role and text of each turn left).

    conversations: a table with the same id column; those without any turns are returned as well, with
    zeros and an empty repair. A null role or text is empty; rows without an id are one conversation.
    Repeated rows are duplicates, other columns are ignored. A conversation is one record here, and its
    repair one value, so each has to fit into a worker's memory; there may be any number of them.
    """
    turn = F.struct(
        F.col(turn_column).cast("long").alias("turn"),
        F.coalesce(F.col(role_column).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
    )
    rows = turns.select(F.col(id_column).alias("id"), turn.alias("row"))
    if conversations is not None:
        rows = conversations.select(F.col(id_column).alias("id"), F.lit(None).cast(rows.schema["row"].dataType).alias("row")).union(rows)
    grouped = rows.groupBy("id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    kind = grouped.schema["id"].dataType.simpleString()
    names = [id_column, *_NUMBERS, "audit", "repaired"]

    def repair(batches):
        for batch in (batch.slice(start, _AT_ONCE) for batch in batches for start in range(0, batch.num_rows, _AT_ONCE)):
            found = [_repaired(rows) for rows in batch["rows"].to_pylist()]
            numbers = [pa.array([row[i] for row in found], pa.int64()) for i in range(len(_NUMBERS))]
            texts = [pa.array([row[-2] for row in found], pa.string()), pa.array([row[-1] for row in found], _REPAIRED)]
            yield pa.RecordBatch.from_arrays([batch["id"], *numbers, *texts], names=names)

    schema = ", ".join(f"{name} long" for name in _NUMBERS)
    return grouped.mapInArrow(repair, f"`{id_column}` {kind}, {schema}, audit string, repaired array<struct<role:string,text:string>>")


def _repaired(rows: list[dict]) -> tuple:
    """Counts of faults, cost, audit and repaired turns of one conversation."""
    seen, code, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for row in rows:
        fault = _fault(row, seen)
        seen.add((row["role"], row["text"]))
        initial = row["role"][:1]
        initial = initial if initial in ("s", "u", "a") else "x"
        if fault:
            faults[fault] += 1
            initial = initial.upper() if fault == "truncated" else _MUST_GO
        code.append(initial)
    numbers = {row["turn"] for row in rows} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a["role"][:1] + b["role"][:1] not in ("su", "ua", "au") for a, b in pairwise(rows))
    cost, audit = cheapest_edits("".join(code))
    return gaps, *faults.values(), illegal, cost, audit, _edited(rows, audit)


def _fault(row: dict, seen: set) -> str | None:
    if not _WRITTEN.search(row["text"]):
        return "blank"
    if (row["role"], row["text"]) in seen:
        return "duplicate"
    return None if _LAST_WRITTEN.search(row["text"])[1] in ".!?" else "truncated"


def _edited(rows: list[dict], audit: str) -> list[dict]:
    """The turns that the edits leave."""
    out, rest, last = [], iter(rows), ""
    for edit in audit:
        row = None if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        last = row["role"][:1] if edit == KEEP else "a" if last == "u" else "u"
        out.append({"role": row["role"] if edit == KEEP else _ROLES[last], "text": row["text"] if row else ""})
    return out


def _arcs(code: str, node: tuple[int, str]) -> list[tuple[str, int, tuple[int, str]]]:
    """Edits at a node in order of their letters: (letter, cost, next node)."""
    read, last = node
    written = [role for role in _NEXT[last].values() if role in _ROLES]
    arcs = [(INSERT, _COST[INSERT], (read, role)) for role in written]
    if read < len(code):
        row = code[read]
        arcs.append((DELETE, _COST[DELETE], (read + 1, last)))
        if row != _MUST_GO:
            more = _TRUNCATED if row.isupper() else 0
            if row.lower() in _NEXT[last]:
                arcs.append((KEEP, _COST[KEEP] + more, (read + 1, row.lower())))
            arcs += [(RELABEL, _COST[RELABEL] + more, (read + 1, role)) for role in written]
    return sorted(arcs)


@lru_cache(maxsize=100_000)
def cheapest_edits(code: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair; of several, the first by letter.

    code has one character for each row: s, u or a for its role, x for any other, as a capital if the row
    is truncated, and "-" if it must be deleted.
    """
    price = {(read, last): 0 for read in range(len(code) + 1) for last in _STATES}
    arcs = {node: _arcs(code, node) for node in price}
    served = {(len(code), ""), (len(code), "a")}  # here a repair may end
    for read in range(len(code), -1, -1):
        if read < len(code):  # no way through the next row costs less than the best place behind it
            price.update(dict.fromkeys(((read, last) for last in _STATES), min(price[read + 1, last] for last in _STATES)))
        for last in _STATES:
            _serve((read, last), price, arcs, served)
    node, letters = (0, ""), []
    while node[0] < len(code) or price[node]:
        letter, _, node = next(arc for arc in arcs[node] if arc[1] + price[arc[2]] == price[node])
        letters.append(letter)
    return price[0, ""], "".join(letters)


def _serve(origin: tuple[int, str], price: dict, arcs: dict, served: set) -> None:
    """Grow a path from origin until it ends at a node served before; the prices on it are then distances."""
    path = [origin]
    while path[-1] not in served:
        node = path[-1]
        least, best = min((cost + price[target], target) for _, cost, target in arcs[node])
        if price[node] < least:
            price[node] = least
            if len(path) > 1:
                path.pop()
        else:
            path.append(best)
    served.update(path)
