"""The whole pipeline, clashing column names, and targets and texts that once went wrong."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import decontaminate, mixing, neardup, pii, warc


def test_names_of_other_columns_do_not_matter(spark):
    names = ["_gone", "_mix", "_block", "size", "row", "id", "_again", "_draw", "shard", "target"]
    rows = [(i, f"text {i} " + " ".join(f"w{i}x{j}" for j in range(30)), "s", *[i] * len(names)) for i in range(12)] + [(1, "text again", "s", *[1] * len(names))]
    documents = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    benchmark = spark.createDataFrame([(1, " ".join(f"w3x{j}" for j in range(30)))], "item_id long, text string")
    clean = decontaminate.without_leaks(documents, benchmark)
    assert clean.columns == documents.columns and {r["doc_id"] for r in clean.collect()} == set(range(12)) - {3}
    assert neardup.one_of_each(documents).columns == documents.columns
    mixed = mixing.mixed(documents).collect()
    assert all(r[n] == r["doc_id"] for r in mixed for n in names)


def test_a_very_long_document_does_not_keep_a_source_from_its_target(spark):
    sizes = [(0, "a", 3_000_000), *[(i, "a", 1000) for i in range(1, 4000)], *[(i, "b", 1000) for i in range(4000, 9000)]]
    documents = spark.createDataFrame(sizes, "doc_id long, source string, size long")
    for seed in (1, 2, 3):
        taken = mixing.mix(documents, weights=(2, 5), share=0.8, seed=seed)
        for r in taken.groupBy("source", "target").agg(F.sum(F.size("mix_shards") * F.col("size")).alias("taken")).collect():
            assert abs(r["taken"] - r["target"]) <= 1001, r


def test_long_runs_of_digits_are_searched_in_linear_time():
    started = time.monotonic()
    assert pii.pattern_spans("7" * 300_000 + " 10.0.0.1")[-1][2] == "ip"
    assert time.monotonic() - started < 20


def test_the_pipeline_keeps_clean_documents_and_drops_the_rest(spark, data_root):
    folder = f"{data_root}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    shards = corpus_pipeline.run(spark, folder)
    assert shards.columns[:len(documents.columns)] == documents.columns
    ids = np.array([r[0] for r in shards.select("doc_id").collect()])
    assert len(np.unique(ids)) > 0.3 * documents.count() and np.unique(ids, return_counts=True)[1].max() <= 2


def test_archives_are_read_from_folders_with_any_name_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "TASK_BYTES", 200_000)
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.lit("http://x.example/").alias("url"),
                                     F.concat(F.lit("<p>"), F.repeat(F.col("id").cast("string"), 60)).alias("html"))
    folder = f"file://{tmp_path}/a folder +1%"
    warc.write_archives(pages, folder)
    read = warc.read_archives(spark, folder)
    assert read.count() == 3000 and read.select(F.spark_partition_id()).distinct().count() > 1
