"""A ledger of quality rules: measured once, judged by any number of policies.

Everything here is a DataFrame expression, so no text leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """Fails a document where the SQL condition over the ledger's measurements holds."""

    name: str
    fails: str


#: A rule's place is its bit. Append new rules; never reorder or remove any, or old ledgers change meaning.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_words", "n_words > 1000000"),
    Rule("short_words", "word_chars < 2 * n_words"),
    Rule("long_words", "word_chars > 20 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "n_lines >= 4 and 10 * n_dup_lines > 3 * n_lines"),
)

#: Versioned policies: the rules that a document must pass.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(rule.name for rule in RULES),
    "v2": tuple(rule.name for rule in RULES if rule.name != "many_words"),  # length alone is no fault
    "corpus": ("repeated_words", "short_words", "long_words", "symbols", "repeated_lines"),
}


def bits(names: tuple[str, ...]) -> int:
    """Bitmask of the named rules."""
    places = {rule.name: i for i, rule in enumerate(RULES)}
    return sum(1 << places[name] for name in names)


def rule_ledger(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words and failed_rules.

    Words are runs of characters other than the six ASCII blanks. n_lines counts lines with a word,
    n_dup_lines those equal to an earlier one, and n_repeat_words the words inside runs of three words
    that occur twice or more in the text. failed_rules has a bit for each rule of RULES. A null text
    has no words, so it fails few_words. Columns of the input with these names are replaced.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "failed_rules"]
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in added]
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    words = words_of(text)
    size = F.char_length(text)
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    counted = _with(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeat_words(w).alias("n_repeat_words")))
    repeated = _with(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    measured = documents.select(
        *kept,
        counted.alias("_words"),
        repeated.alias("_lines"),
        F.char_length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        (size - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    ).select(*kept, "_words.*", "word_chars", "n_symbols", "_lines.*")
    failed = sum((F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(RULES)), F.lit(0).cast("long"))
    return measured.withColumn("failed_rules", failed)


def words_of(text: Column) -> Column:
    """Runs of characters other than the six ASCII blanks."""
    return F.array_remove(F.split(F.translate(text, BLANKS, " " * len(BLANKS)), " "), "")


def word_count(text: Column) -> Column:
    return F.size(words_of(F.coalesce(text, F.lit(""))))


def _with(value: Column, use) -> Column:
    """Compute value once and use it many times within one expression."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """Words inside 3-word runs that occur at least twice, found by sorting the runs."""
    last = F.size(words) - 2
    runs = F.transform(
        F.slice(words, 1, F.greatest(last, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("run"), i.alias("at")),
    )

    def covered(ranked: Column) -> Column:
        same = lambda x, i: (x.run == F.get(ranked, i - 1).run) | (x.run == F.get(ranked, i + 1).run)
        starts = F.sort_array(F.transform(F.filter(ranked, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["at"]))
        return _with(starts, lambda s: F.aggregate(F.transform(s, lambda at, i: F.least(F.coalesce(F.get(s, i + 1) - at, F.lit(3)), F.lit(3))), F.lit(0).cast("long"), lambda total, n: total + n))

    return F.when(last > 1, _with(F.sort_array(runs), covered)).otherwise(F.lit(0).cast("long"))


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes every rule of a policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(bits(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents that fail it, fail only it, and would pass without it.

    Works on the counts of distinct bitmasks, so the documents are read once for all rules.
    """
    mask = bits(POLICIES[policy])
    failed = F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("failed")
    counts = ledger.groupBy(failed).agg(F.count("*").alias("documents"))
    rules = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(bits((name,))).cast("long").alias("bit")) for name in POLICIES[policy]))
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    count = lambda where: F.coalesce(F.sum(F.when(where, F.col("documents"))), F.lit(0))
    return (
        counts.withColumn("r", F.explode(rules))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(count(hit).alias("n_failed"), count(F.col("failed") == F.col("r.bit")).alias("n_failed_only_this"), count((F.col("failed") == 0) | (F.col("failed") == F.col("r.bit"))).alias("n_kept_without"))
    )
