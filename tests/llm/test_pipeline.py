"""Every filtering stage of the corpus pipeline returns documents as they were, whatever their columns are called."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_dir
from dbpulse.llm.storage import read_table, stored

CLASHES = ("n_words", "class", "signature", "contamination", "accepted", "expected_grade", "component_id", "_first", "a.b")


def test_stages_keep_clashing_columns(spark):
    folder = data_dir("sf0.001")
    docs = read_table(spark, folder, "documents").select("*", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in CLASHES])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, folder), "stage")
        assert kept.columns == docs.columns, name
        before, after = ({tuple(row) for row in table.collect()} for table in (docs, kept))
        assert after and after <= before, name
        docs = kept
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() >= docs.count()
