"""The corpus operations over a folder of Parquet tables, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import quality_rules as quality
from tallyspark.llm.embedding_dedup import near_duplicate_vectors
from tallyspark.llm.language_model import score_texts
from tallyspark.llm.license_scan import find_licenses
from tallyspark.llm.license_templates import NAMES, NOTICES
from tallyspark.llm.mixing import mix_to_targets
from tallyspark.llm.packing import pack
from tallyspark.llm.passage_dedup import remove_repeated_passages
from tallyspark.llm.personal_data import KINDS, remove_personal_data
from tallyspark.llm.substring_dedup import remove_repeated_strings
from tallyspark.llm.text_near_dedup import near_duplicate_texts
from tallyspark.llm.tokens import token_pieces
from tallyspark.llm.url_filter import Rule, judge_urls
from tallyspark.session import ship_package

SEQUENCE_TOKENS = 2048

URL_RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)

#: Every language, source and topic has the square root of its measured share of words as target, before they
#: are made to sum to 1. Three fifths of the words stay in any case, and rare cells worth a twentieth may fall short.
MIX_TARGETS = {"lang": None, "source": None, "topic": None}
MIX_POWER, MIX_SHORT, MIX_LEAST_KEPT = 0.5, 0.05, 0.6


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    pieces = token_pieces(_table(spark, folder, "documents"), tokenizer_path(), SEQUENCE_TOKENS)
    return pack(pieces, SEQUENCE_TOKENS)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the current policy for every document."""
    ledger = quality.rule_ledger(_table(spark, folder, "documents").select("doc_id", "text"))
    base_failed = ~quality.passes("base")
    return ledger.drop("text").select("*", base_failed.alias("base_failed"), (~base_failed & quality.passes("v2")).alias("kept"))


def linked_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents: four-word shingles, Jaccard similarity of 0.85 or more."""
    return near_duplicate_texts(_table(spark, folder, "documents"), words=4, percent=85)


def mix_attributes() -> dict[str, Column]:
    words = quality.word_count(F.col("text"))
    return {"topic": F.when(F.instr("text", " | ") > 0, "table").when(words < 100, "note").otherwise("prose")}


def mix(documents: DataFrame) -> DataFrame:
    """A sample of the documents whose words are spread more evenly over languages, sources and topics.

    Tables are texts laid out with bars, notes have fewer than 100 words.
    """
    words = quality.word_count(F.col("text"))
    return mix_to_targets(documents, words, MIX_TARGETS, ["doc_id"], mix_attributes(), power=MIX_POWER, short=MIX_SHORT, least_kept=MIX_LEAST_KEPT)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A sample of the documents whose words meet the target shares of language, source and topic."""
    return mix(_table(spark, folder, "documents")).select("doc_id", "lang", "source", "sampling_probability", mix_attributes()["topic"].alias("topic"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding with a cosine of 0.9 or more."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learnt from six sevenths of them."""
    return score_texts(_table(spark, folder, "documents"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier document holds."""
    found = remove_repeated_strings(_table(spark, folder, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = remove_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("personal_spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda chosen: F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select(
        "doc_id",
        *(count(kind) for kind in KINDS),
        F.sha2(listed(F.filter(spans, lambda s: s.kind != "term")), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the url of every page."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without runs of 35 words that occur anywhere else."""
    found = remove_repeated_passages(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names or quotes, and the share of its words that do so."""
    found = find_licenses(_table(spark, folder, "documents"), [*NAMES, *NOTICES])
    named = F.filter("matches", lambda m: m.template < len(NAMES))
    starts = F.transform(named, lambda m: m.start)
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.label))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.when(F.col("n_words") > 0, F.col("n_licensed_words") / F.col("n_words")).otherwise(0.0).alias("score"),
    )
