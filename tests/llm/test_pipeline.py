"""Stages of the corpus pipeline over small files."""

from __future__ import annotations

from corpus_pipeline import keep_one_of_near_copies


def test_near_copies_are_removed_by_row(spark, tmp_dir):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(1, text("a")), (2, text("a") + " more"), (2, text("b")), (3, text("c")), (3, text("c")), (None, text("c")), (4, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_dir}/docs")
    kept = keep_one_of_near_copies(spark, spark.read.parquet(f"{tmp_dir}/docs"), tmp_dir).collect()
    assert sorted(map(tuple, kept)) == [(1, text("a")), (2, text("b")), (3, text("c")), (4, "")]
