"""Judge URLs by a list of host and path rules, held as a sorted array of digests."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Applies to host and its subdomains, where the path begins with path."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


class DigestArray:
    """Rules behind a memory-mapped array of sorted 64-bit digests.

    Only pages of the array that a search touches are read. Every hit is confirmed against the stored
    text, so rules whose digests collide cannot be mistaken for each other.
    """

    def __init__(self, rules: Iterable[Rule]):
        unique = {rule.text: rule for rule in rules}
        ranked = sorted(unique.values(), key=lambda rule: (xxhash.xxh3_64_intdigest(rule.text), rule.text))
        self.texts = np.array([rule.text for rule in ranked], dtype=object)
        self.verdicts = np.array([rule.verdict for rule in ranked], dtype=object)
        self.path_lengths = sorted({len(rule.path) for rule in ranked})
        with tempfile.TemporaryFile() as file:
            file.write(np.array([xxhash.xxh3_64_intdigest(t) for t in self.texts], np.uint64).tobytes())
            file.flush()
            self.digests = np.memmap(file, np.uint64, "r") if len(ranked) else np.zeros(0, np.uint64)

    def find(self, texts: np.ndarray) -> np.ndarray:
        """Place of each text among the rules, or -1."""
        digests = np.array([xxhash.xxh3_64_intdigest(t) for t in texts], np.uint64)
        place = np.searchsorted(self.digests, digests)
        found = np.full(len(texts), -1)
        open_ = np.flatnonzero(place < len(self.digests))
        while len(open_):
            open_ = open_[self.digests[place[open_]] == digests[open_]]
            same = self.texts[place[open_]] == texts[open_]
            found[open_[same]] = place[open_[same]]
            open_ = open_[~same]  # another text with this digest; look at the next one
            place[open_] += 1
            open_ = open_[place[open_] < len(self.digests)]
        return found


def judge_urls(
    pages: DataFrame, rules: Iterable[Rule], id_column: str = "page_id", url_column: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """Return page_id, host, path, rule and verdict for every row of pages.

    The host is what follows the first "://", up to "/", "?" or "#", with A to Z in lower case; the path
    follows up to "?" or "#". Both are empty where the url is null or has no "://". A rule fits its host
    and all subdomains if the path begins with the rule's path; the longest fitting rule gives the
    verdict, and otherwise holds where none fits (rule is then null). Rules should name hosts in lower
    case. They travel with the tasks, so a list should fit a worker's memory several times over.
    Repeated rows are judged each; other columns are ignored; no rows or no rules are fine.
    """
    rules = list(rules)
    url = F.col(url_column).cast("string")
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url_column}`, instr(`{url_column}`, '://') + 3)")).otherwise("")
    host = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^/?#]*", 0)
    path = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    split = pages.select(F.col(id_column).alias("page_id"), F.translate(host, upper, lower).alias("host"), path.alias("path"))

    def judge(batches):
        known = DigestArray(rules)
        for batch in batches:
            hosts, paths = batch["host"].to_pylist(), batch["path"].to_pylist()
            rows, probes = [], []
            for row, (host, path) in enumerate(zip(hosts, paths, strict=True)):
                beginnings = [path[:n] for n in known.path_lengths if n <= len(path)]
                while beginnings:
                    probes += [host + beginning for beginning in beginnings]
                    rows += [row] * len(beginnings)
                    _, dot, host = host.partition(".")
                    if not dot:
                        break
            texts = np.array([*probes, ""], dtype=object)[:-1]
            place = known.find(texts)
            hit = np.flatnonzero(place >= 0)
            hit = hit[np.argsort([len(texts[i]) for i in hit], kind="stable")]
            best = np.full(len(hosts), -1)
            best[np.array(rows, np.int64)[hit]] = place[hit]  # the longest is written last
            names = [known.texts[i] if i >= 0 else None for i in best]
            verdicts = [known.verdicts[i] if i >= 0 else otherwise for i in best]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(verdicts, pa.string())], names=["page_id", "host", "path", "rule", "verdict"])

    kind = split.schema["page_id"].dataType.simpleString()
    return split.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string")
