"""Vector search, clustering and ranked search against plain Python.

The vectors and texts are made up for the tests, with nulls, repeated rows and
values of odd length among them.
"""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest

from dbpulse.llm import clustering, ranked_search, vector_search

VECTORS = "vec_id bigint, embedding array<float>, rank int"


def points(seed: int, count: int, components: int) -> list[list[float]]:
    pick = random.Random(seed)
    return [[round(pick.gauss(0, 0.2) * 64) / 64 for _ in range(components)] for _ in range(count)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Vectors of 64 components with copies and ties, and some that take no part."""
    vectors = points(1, 150, 64)
    vectors += vectors[:60] + [vectors[0]] * 20
    odd = [None, [], [None] * 64, [float("nan")] * 64, [float("inf")] + [0.5] * 63, [0.25, -0.5]]
    return [(i, vector, -i) for i, vector in enumerate(vectors + odd)] + [(None, vectors[0], 0)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("vectors")
    spark.createDataFrame(rows, VECTORS).repartition(5).write.parquet(f"{path}/embeddings.parquet")
    return str(path)


def whole(rows: list[tuple], scale: int) -> dict[int, list[int]]:
    usable = [(i, v) for i, v, _ in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    return {i: [math.floor(scale * x) for x in v] for i, v in usable}


@pytest.mark.parametrize("block_rows, queries_per_pass", [(1 << 14, 1 << 13), (64, 2)])
def test_top_products(spark, folder, rows, monkeypatch, block_rows, queries_per_pass):
    monkeypatch.setattr(vector_search, "QUERIES_PER_PASS", queries_per_pass)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", block_rows)
    vectors, expected = whole(rows, 256), []
    for query in (i for i in vectors if i % 50 == 0):
        others = [i for i in vectors if i != query and len(vectors[i]) == len(vectors[query])]
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], vectors[i], strict=True)), i) for i in others)
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, vector_search.nearest_embeddings(spark, folder).collect())) == sorted(expected)


def test_fewer_candidates_than_asked(spark):
    vectors = vector_search.quantised(spark.createDataFrame([(0, [1.0], 0), (50, [-1.0], 0), (51, [0.0], 0)], VECTORS), "vec_id", "embedding", 256)
    found = vector_search.top_products(vectors, vectors.where("id = 0"), 5).collect()
    assert [tuple(row) for row in found] == [(0, 1, 51, 0), (0, 2, 50, -65536)]
    assert vector_search.top_products(vectors.limit(0), vectors.limit(0), 5).count() == 0


def test_clusters(spark, folder, rows, monkeypatch):
    monkeypatch.setattr(clustering, "CHUNK_ROWS", 30)
    vectors = {i: v for i, v in whole(rows, 1024).items() if len(v) == 64}
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:8]]

    def assign() -> dict[int, tuple[int, int]]:
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids)) for i, v in vectors.items()}

    for _ in range(10):
        chosen = assign()
        for k in range(8):
            members = [vectors[i] for i in vectors if chosen[i][1] == k]
            centroids[k] = [sum(column) // len(members) for column in zip(*members, strict=True)] if members else centroids[k]
    final = assign()
    inertia = collections.Counter()
    for distance, k in final.values():
        inertia[k] += distance
    checksums = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    expected = [(i, k, distance, inertia[k], sum(inertia.values()), checksums[k]) for i, (distance, k) in final.items()]
    assert sorted(map(tuple, clustering.embedding_clusters(spark, folder).collect())) == sorted(expected)


def test_a_round_runs_as_many_jobs_on_many_partitions(spark):
    vectors, jobs = spark.createDataFrame([(i, [i, -i]) for i in range(20)], "id bigint, vector array<bigint>"), []
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        for rounds in (0, 1):
            spark.sparkContext.setJobGroup(f"rounds-{rounds}", "k-means")
            clustering.column_sharded_kmeans(vectors, np.array([[0, 0], [9, -9]]), rounds)
            jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"rounds-{rounds}")))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for key, value in before.items():
            spark.conf.set(key, value)
    assert 0 < jobs[1] - jobs[0] < 10


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([(1, None, 0)], VECTORS).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert clustering.embedding_clusters(spark, str(tmp_path)).count() == 0
    assert vector_search.nearest_embeddings(spark, str(tmp_path)).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def ranking(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counted = [(doc_id, collections.Counter(terms(text))) for doc_id, text in docs if terms(text)]
    total = sum(sum(c.values()) for _, c in counted)
    df = collections.Counter(term for _, c in counted for term in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            m = 75 + 25 * sum(c.values()) * len(counted) // total
            weigh = lambda t: math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * df[t] + 1)))
            scores.append((-sum(weigh(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t]), doc_id))
        out += [(item_id, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("words_per_pass", [200_000, 10])
def test_ranked_documents(spark, monkeypatch, words_per_pass):
    monkeypatch.setattr(ranked_search, "WORDS_PER_PASS", words_per_pass)
    pick = random.Random(5)
    words = ["Öl", "the", "THE", "river", "mill-7", "bridge", "a_b", "x" * 300, "Straße", "42"]
    texts = [" ".join(pick.choices(words, weights=range(1, 11), k=pick.choice([1, 3, 8, 40, 2000]))) for _ in range(120)]
    docs = list(enumerate(texts + texts[:30] + [texts[3]] * 40 + [None, "", " -_- ", "the"]))
    items = [(1, "The river and the MILL"), (2, "straße 42"), (3, None), (4, ""), (5, "unknown words"), (6, "the the the öl"), (7, "x" * 300)]
    table = spark.createDataFrame([(i, t, "kept", 1) for i, t in docs], "doc_id bigint, text string, item_id string, n int")
    found = ranked_search.rank_documents(table, spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted(map(tuple, found.collect())) == ranking(docs, items, 20)


def test_ranking_of_nothing(spark):
    docs, items = (spark.createDataFrame([(1, None)], f"{key} bigint, text string") for key in ("doc_id", "item_id"))
    assert ranked_search.rank_documents(docs, items).count() == 0
