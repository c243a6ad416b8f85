"""Turn raw documents into packed training sequences, one written stage after the other."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import quality_rules as quality
from tallyspark.llm.packing import pack
from tallyspark.llm.personal_data import remove_personal_data
from tallyspark.llm.queries import SEQUENCE_TOKENS, mix, tokenizer_path
from tallyspark.llm.text_near_dedup import near_duplicate_texts
from tallyspark.llm.tokens import token_pieces
from tallyspark.session import shared_dir, ship_package
from tallyspark.streaming.store import remove_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a rule on repetition, symbols or word lengths. Short ones may stay."""
    return quality.rule_ledger(docs).where(quality.passes("corpus")).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near copies (five words, 0.8 or more), that with the smallest id.

    Rows are told apart by their place in the files, so ids may repeat or be missing. Texts without words stay.
    """
    ship_package(spark)
    placed = docs.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_row"))
    groups = near_duplicate_texts(placed.select("_row", "text"), "_row").select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = groups.join(placed.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    return placed.join(kept, "_row", "left_semi").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts and count their characters anew."""
    ship_package(spark)
    return remove_personal_data(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to the target shares of language, source and topic."""
    return mix(docs).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    ship_package(spark)
    return pack(token_pieces(docs, tokenizer_path(), SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("personal data", without_personal_data),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each is written to the shared folder and read again.

    A stage's table is removed once the next one is written, so that raw texts don't stay behind.
    """
    folder = f"{shared_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if number:
            remove_folder(spark, f"{folder}/{number - 1}")
    return docs
