"""Ranked lexical search over a length-stratified index.

A term's score in a document depends on how often it occurs (tf) and on the
document's length, through a whole number m. Documents with equal m form a
stratum. Within one, a term's score depends on tf alone, so it is computed once per tf
and not per document. The best score a stratum can give bounds its documents: strata
are visited from the highest bound down, until no later one can enter an
item's list.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dbpulse.llm.decontaminate import words_of
from dbpulse.llm.storage import read_table, stored
from dbpulse.llm.workers import share_package

# Words of items that are searched together. More items take several passes over the documents.
WORDS_PER_PASS = 200_000

COUNTED = "doc_id bigint, n bigint, terms array<int>, tfs array<int>"
RANKED = "item_id {kind}, doc_id bigint, score bigint"


@dataclass
class Items:
    """Some items as numbered terms with their repeats."""

    ids: list
    terms: list[Counter[int]]
    numbers: dict[bytes, int]


def item_groups(items: DataFrame) -> Iterator[Items]:
    """The items that have terms, in groups of bounded size. There is always a first group."""
    group, size = Items([], [], {}), 0
    for item_id, text in items.where("text IS NOT NULL").select("item_id", F.col("text").cast("binary")).toLocalIterator():
        words = words_of(bytes(text))
        if size and size + len(words) > WORDS_PER_PASS:
            yield group
            group, size = Items([], [], {}), 0
        if words:
            group.ids.append(item_id)
            group.terms.append(Counter(group.numbers.setdefault(word, len(group.numbers)) for word in words))
            size += len(words)
    yield group


def count_terms(docs: DataFrame, items: Items) -> DataFrame:
    """Every document's length in terms, and how often it has each term of the items."""
    shared = docs.sparkSession.sparkContext.broadcast(items.numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            lengths, terms, tfs = [], [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                found = Counter(map(number, words))
                found.pop(None, None)
                lengths.append(len(words))
                terms.append(list(found))
                tfs.append(list(found.values()))
            columns = [batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(tfs, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "tfs"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(count, COUNTED)


def stratum(total_docs: int, total_terms: int) -> Column:
    """The length normaliser m of a document with n terms."""
    return F.lit(75) + F.expr(f"(25L * n * {total_docs}L) DIV {max(total_terms, 1)}L")


class Stratum:
    """Documents with equal m: for each term the documents by tf, and the score of each tf."""

    def __init__(self, m: int, doc_ids: np.ndarray, owners: np.ndarray, terms: np.ndarray, tfs: np.ndarray):
        order = np.lexsort((tfs, terms))
        self.doc_ids, self.owners = doc_ids, owners[order]
        terms, tfs = terms[order], tfs[order].astype(np.int64)
        starts = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (tfs[1:] != tfs[:-1])]) if len(terms) else np.empty(0, int)
        impacts = 1_000_000_000 * tfs[starts] // (1000 * tfs[starts] + 12 * m)
        ends = np.r_[starts[1:], len(terms)]
        self.postings: dict[int, list[tuple[int, int, int]]] = {}
        for term, start, end, impact in zip(terms[starts].tolist(), starts.tolist(), ends.tolist(), impacts.tolist(), strict=True):
            self.postings.setdefault(term, []).append((start, end, impact))

    def bound(self, item: list[tuple[int, int]]) -> int:
        """No document here scores more: each term with its highest tf, which comes last."""
        return sum(weight * self.postings[term][-1][2] for term, weight in item if term in self.postings)

    def best(self, item: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """The ``k`` best (negative score, doc_id) above 0."""
        scores = np.zeros(len(self.doc_ids), np.int64)
        for term, weight in item:
            for start, end, impact in self.postings.get(term, ()):
                scores[self.owners[start:end]] += weight * impact
        if len(scores) > k:
            chosen = np.flatnonzero(scores >= max(np.partition(scores, -k)[-k], 1))
        else:
            chosen = np.flatnonzero(scores)
        return sorted(zip((-scores[chosen]).tolist(), self.doc_ids[chosen].tolist(), strict=True))[:k]


def read_strata(batches: Iterator[pa.RecordBatch]) -> list[Stratum]:
    """The strata of one task, whose rows are sorted by m."""
    table = pa.Table.from_batches(batches, schema=pa.schema([("m", pa.int64()), ("doc_id", pa.int64()), ("terms", pa.list_(pa.int32())), ("tfs", pa.list_(pa.int32()))]))
    m = table.column("m").to_numpy()
    edges = np.r_[np.flatnonzero(np.r_[True, m[1:] != m[:-1]]), len(m)] if len(m) else [0]
    strata = []
    for first, end in zip(edges[:-1], edges[1:], strict=True):
        rows = table.slice(first, end - first).combine_chunks()
        terms, tfs = rows.column("terms").combine_chunks(), rows.column("tfs").combine_chunks()
        owners = np.repeat(np.arange(len(rows)), terms.value_lengths().to_numpy())
        strata.append(Stratum(int(m[first]), rows.column("doc_id").to_numpy(), owners, terms.flatten().to_numpy(), tfs.flatten().to_numpy()))
    return strata


def search_strata(strata: list[Stratum], item: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
    """The best documents of one item, visiting strata by falling bounds."""
    best: list[tuple[int, int]] = []
    for bound, place in sorted(((part.bound(item), -place) for place, part in enumerate(strata)), reverse=True):
        if bound <= 0 or (len(best) == k and bound < -best[-1][0]):
            break
        best = sorted(best + strata[-place].best(item, k))[:k]
    return best


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring documents for each item, from ``doc_id`` and ``text``, ``item_id`` and ``text``.

    Returns item_id, rank from 1, doc_id and score; equal scores go by doc_id.
    Null and empty texts have no terms and are never found. An item without
    terms, or whose terms no document has, gets no row. Repeated rows of either
    table count each, though an item_id's list never holds more than ``k`` rows.
    """
    spark = docs.sparkSession
    share_package(spark)
    schema = RANKED.format(kind=items.schema["item_id"].dataType.simpleString())
    ranked = spark.createDataFrame([], schema)
    for group in item_groups(items):
        ranked = ranked.unionByName(stored(search_group(docs, group, k, schema), "ranked-documents"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search_group(docs: DataFrame, items: Items, k: int, schema: str) -> DataFrame:
    """Each task's best documents for the items of one pass."""
    spark = docs.sparkSession
    counted = stored(count_terms(docs, items), "term-counts").where("n > 0")
    total_docs, total_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row per term of the items at most.
    frequencies = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {term: math.floor(1000 * math.log((2 * total_docs + 2) / (2 * df + 1))) for term, df in frequencies.items()}
    weighted = [[(term, repeats * weight[term]) for term, repeats in terms.items() if weight.get(term)] for terms in items.terms]
    shared = spark.sparkContext.broadcast((items.ids, weighted))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strata = read_strata(batches)
        rows = [(item_id, doc_id, -negated) for item_id, item in zip(*shared.value, strict=True) for negated, doc_id in search_strata(strata, item, k)]
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(("item_id", "doc_id", "score"), row, strict=True)) for row in rows])

    # A range of m and doc_id also splits a stratum that holds much of the table.
    strata = counted.where(F.size("terms") > 0).select(stratum(total_docs, total_terms).alias("m"), "doc_id", "terms", "tfs")
    return strata.repartitionByRange("m", "doc_id").sortWithinPartitions("m", "doc_id").mapInArrow(search, schema)


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
