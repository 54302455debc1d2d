"""Corpus operators keep columns of their input that have the names of results or of steps."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dbpulse.llm import decontaminate, near_duplicates, quality_model, quality_rules, shards, url_filter

TEXT = "the same few words stand in every text of this small table and they go on until there are more than twenty of them"
ITEMS = "item_id int, text string"


def grades(docs):
    return quality_model.grade_documents(docs, quality_model.fit([], np.array([])))


def passages(docs):
    return decontaminate.find_passages(docs, docs.sparkSession.createDataFrame([(1, "few words stand in")], ITEMS))


def verdicts(docs):
    labelled = docs.select(F.col("text").alias("url"), F.lit(True).alias("rejected"))
    return url_filter.judge_urls(docs.withColumn("url", F.lit("http://example.net/en/1")), url_filter.mine_rules(labelled))


def shares(docs):
    return shards.balanced_shards(docs.withColumn("size", F.lit(1).cast("long")), "doc_id", "size", 2)


@pytest.mark.parametrize(
    ("job", "results", "steps"),
    [
        (near_duplicates.near_duplicates, {"n_shingles": 20, "component_id": 1}, ["class", "signature", "_first", "_file"]),
        (quality_rules.rule_ledger, {"n_words": 24, "failed_rules": 0}, ["_words", "_windows"]),
        (grades, {"accepted": True}, ["_tail"]),
        (passages, {"contamination": None}, ["passages"]),
        (verdicts, {"host": "example.net", "rule": "example.net/en/", "verdict": "allow"}, ["_fixed", "_rejected"]),
        (shares, {"shard": None, "slot": None}, ["_group", "_bundle", "_rows"]),
    ],
    ids=["near duplicates", "quality rules", "grades", "passages", "URLs", "shards"],
)
def test_own_columns(spark, job, results, steps):
    docs = spark.createDataFrame([(1, TEXT), (2, TEXT)], "doc_id long, text string")
    docs = docs.select("*", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in [*results, *steps, "a.b"]])
    rows = job(docs).collect()
    assert len(rows) == 2
    for row in rows:
        assert row.text == TEXT
        assert all(row[f"own_{name}"] == f"{name} {row.doc_id}" for name in results)
        assert all(row[name] == f"{name} {row.doc_id}" for name in [*steps, "a.b"])
        assert all(value is None or row[name] == value for name, value in results.items())


def test_accepted_keeps_columns(spark):
    docs = spark.createDataFrame([(1, TEXT, 7), (2, "short", 8)], "doc_id long, text string, n_words int")
    assert [tuple(row) for row in quality_rules.accepted(docs).collect()] == [(1, TEXT, 7)]
