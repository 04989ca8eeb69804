"""The corpus pipeline from end to end, on a small table."""

from __future__ import annotations

import random

import corpus_pipeline
from natscope.llm import parity_join
from tests.conftest import data_root


def test_stages_pass_documents_on(spark, tmp_path):
    folder = str(data_root() / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs.count()
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        if name != "packing":
            assert docs.columns == columns and 0.7 * before < docs.count() <= before, name
    assert docs.count() > 0


def test_near_copies_are_the_same_rows_when_files_are_split_anew(spark, tmp_path, monkeypatch):
    rng = random.Random(2)
    rows = [(i, " ".join(str(rng.random()) for _ in range(30))) for i in range(60)]
    rows += [(100 + i, text) for i, text in rows[:20]]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(str(tmp_path / "docs"))
    find, one_split = parity_join.near_copies, {"spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}

    def then_split_anew(*args):
        found = find(*args)
        for name, value in one_split.items():
            spark.conf.set(name, value)
        return found

    monkeypatch.setattr(parity_join, "near_copies", then_split_anew)
    try:
        kept = corpus_pipeline.one_of_each_group(spark, spark.read.parquet(str(tmp_path / "docs")), "").collect()
    finally:
        for name in one_split:
            spark.conf.unset(name)
    assert sorted(r.text for r in kept) == sorted(text for _, text in rows[:60])
