"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before kept and returns those it
keeps, with unchanged columns. The last returns the packed sequences. Between stages the rows are
written as Parquet, so a stage can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dbpulse.llm import decontaminate, near_duplicates, packing, quality_model, quality_rules
from dbpulse.llm.storage import apart, read_table, stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that fail no rule of the current policy."""
    return quality_rules.accepted(docs)


def apply_quality_grades(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are likely to have the top grade, by a model of the labelled ones among all documents."""
    ratings = quality_model.label_grades(read_table(spark, folder, "labels"))
    model = quality_model.train(read_table(spark, folder, "documents"), ratings)
    return apart(docs, lambda texts: quality_model.grade_documents(texts, model).where("accepted"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return apart(docs, lambda texts: near_duplicates.near_duplicates(texts).where("first_of_group"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    items = read_table(spark, folder, "benchmark")
    return apart(docs, lambda texts: decontaminate.find_passages(texts, items).where("contamination.n_hit = 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's pieces in sequences of 4096 tokens."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_grades),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
