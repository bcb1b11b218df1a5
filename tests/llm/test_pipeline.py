"""The corpus pipeline on the small documents table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, data_root):
    tables = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:2]:
        after = stage(spark, docs, tables)
        assert after.columns == docs.columns, name
    packed = corpus_pipeline.run(spark, tables)
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(packed.columns)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 0.5 * docs.count() < len(ids) <= docs.select("doc_id").distinct().count()


def test_documents_without_any_language_label_stay(spark):
    rows = [(1, "some words", None), (2, None, None), (3, "12 !?", None), (4, "\n\nслово", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {1, 4}


def test_only_wanted_languages_stay_and_missing_labels_are_filled(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).filter("lang in ('en', 'de') and n_chars > 500")
    unlabelled = docs.withColumn("lang", F.when(F.col("doc_id") % 3 > 0, F.col("lang")))
    for wanted in (["de"], None):
        kept = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, unlabelled, "", wanted).collect()}
        assert kept == {r.doc_id: r.lang for r in docs.collect() if r.lang in (wanted or ("en", "de"))}
