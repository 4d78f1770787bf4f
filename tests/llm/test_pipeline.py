"""The corpus pipeline, stage by stage, on small tables and on odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bevmart.llm import queries
from bevmart.llm.common import stored, table

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_every_stage_keeps_the_columns_and_takes_effect(spark, small_root):
    docs = table(spark, small_root, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, small_root), "stage")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0
    result = corpus_pipeline.STAGES[-1][1](spark, docs, small_root)
    assert result.count() == counts[-1]
    assert sorted(map(tuple, corpus_pipeline.run(spark, small_root).collect())) == sorted(map(tuple, result.collect()))


def test_every_stage_takes_odd_and_empty_tables(spark, small_root):
    rows = [(1, None, None), (1, None, None), (None, "some plain words here", "a"), (2, "", "a"), (3, "word " * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns(
        {name: F.lit("x") for name in ("score", "size", "copies", "held", "extra", "fingerprint", "lang", "n_chars")})
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_root).count() >= 0, name
        assert stage(spark, docs.where("false"), small_root).count() == 0, name


def test_quality_on_documents_held_out(spark, mid_root):
    scores = queries.quality_scores(spark, mid_root).where("held_out")
    judged = scores.join(table(spark, mid_root, "labels"), "doc_id")
    right, all_ = judged.agg(F.count_if(F.col("predicted") == F.col("quality")), F.count(F.lit(1))).first()
    assert all_ > 50 and right / all_ >= 0.9
