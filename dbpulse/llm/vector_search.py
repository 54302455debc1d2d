"""Exact top-k inner products over a bit-sliced index.

The index keeps blocks of rows as bitmaps: one bitmap per component and binary
place. For a query, every component is multiplied by its weight and added to
the others with bitwise operations, which score all rows of a block at once.
The best rows are then read off the slices of the sum, from the most
significant downward. Rows still equal after the last slice go by their ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dbpulse.llm.storage import read_table, stored
from dbpulse.llm.workers import share_package

# Rows of an index block: its bitmaps then take 2 KB each and stay in a core's cache.
BLOCK_ROWS = 1 << 14
# Queries that are sent to the executors at once. More queries take several passes over the index.
QUERIES_PER_PASS = 1 << 13
# Scores of components below this bound fit a 64-bit integer.
LARGEST_COMPONENT = float(1 << 20)

INDEX = "components int, ids array<bigint>, places int, slices binary"
HITS = "query_id bigint, vec_id bigint, score bigint"


def quantised(rows: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id`` and ``vector``, each component x as floor(scale * x) in double arithmetic.

    Rows without an id, a vector or components take no part, nor do vectors
    with a component that is null, not finite or a million or more.
    """
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST_COMPONENT, F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    return rows.where(F.col(key).isNotNull() & (F.size(vector) > 0) & usable).select(F.col(key).cast("bigint").alias("id"), whole.alias("vector"))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def bit_slices(block: np.ndarray, places: int) -> np.ndarray:
    """Bitmaps over the rows for every (component, binary place), in words of 64 rows.

    Half the range is added first, so that no number is negative.
    """
    shifted = (block + (1 << (places - 1))).T
    bits = ((shifted[:, None, :] >> np.arange(places)[None, :, None]) & 1).astype(np.uint8)
    packed = np.packbits(bits, axis=2, bitorder="little")
    return np.pad(packed, ((0, 0), (0, 0), (0, -packed.shape[2] % 8))).view(np.uint64)


def index_blocks(places: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index rows of one task's vectors; vectors of different lengths never share a block."""

    def block(components: int, ids: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(ids, kind="stable")
        slices = bit_slices(rows[order], places).tobytes()
        columns = [pa.array([components], pa.int32()), pa.array([ids[order]], pa.list_(pa.int64())), pa.array([places], pa.int32()), pa.array([slices], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["components", "ids", "places", "slices"])

    waiting: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        ids, vectors = batch.column(0).to_numpy(), batch.column(1)
        lengths = vectors.value_lengths().to_numpy()
        for components in np.unique(lengths).tolist():
            chosen = lengths == components
            more = ids[chosen], matrix(vectors.filter(pa.array(chosen)))
            ready = [np.concatenate(pair) for pair in zip(waiting[components], more, strict=True)] if components in waiting else list(more)
            while len(ready[0]) >= BLOCK_ROWS:
                yield block(components, ready[0][:BLOCK_ROWS], ready[1][:BLOCK_ROWS])
                ready = [part[BLOCK_ROWS:] for part in ready]
            waiting[components] = ready[0], ready[1]
    for components, (ids, rows) in waiting.items():
        if len(ids):
            yield block(components, ids, rows)


def bit_sliced_index(vectors: DataFrame) -> DataFrame:
    """The stored index of ``vectors`` (from ``quantised``). Small partitions are merged to fill the blocks."""
    spark = vectors.sparkSession
    rows, largest = vectors.agg(F.count(F.lit(1)), F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()
    places = int(largest or 0).bit_length() + 1
    tasks = max(spark.sparkContext.defaultParallelism, rows // BLOCK_ROWS)
    return stored(vectors.coalesce(tasks).mapInArrow(lambda batches: index_blocks(places, batches), INDEX), "bit-sliced-index")


@dataclass
class Weights:
    """A query's weights as signed binary digits: which bitmaps to add at each place of the sum."""

    query_id: int
    vector: np.ndarray

    def bitmaps(self, places: int) -> tuple[list[np.ndarray], int]:
        """Numbers of the bitmaps to add per place, and what the sum exceeds the score by.

        Bitmaps of the complements follow those of the components. Negative
        digits add complements, which are the largest number minus the component.
        """
        negative, size = self.vector < 0, len(self.vector)
        rest = np.abs(self.vector)
        chosen: list[list[np.ndarray]] = []
        excess = (int(self.vector.sum()) << places) >> 1
        shift = 0
        while rest.any():
            # An odd rest ending in binary 11 becomes a digit of -1, which leaves fewer digits than plain binary.
            digit = np.where(rest & 1, 2 - (rest & 3), 0)
            rest = (rest - digit) >> 1
            component = np.flatnonzero(digit)
            minus = (digit[component] < 0) ^ negative[component]
            excess += int(minus.sum()) * ((1 << places) - 1) << shift
            first = (component + minus * size) * places
            chosen += [[] for _ in range(shift + places - len(chosen))]
            for place in range(places):
                chosen[shift + place].append(first + place)
            shift += 1
        return [np.concatenate(numbers) if numbers else np.empty(0, int) for numbers in chosen], excess


def weighted_sum(bitmaps: np.ndarray, chosen: list[np.ndarray]) -> np.ndarray:
    """Slices of the sum of every row, least significant first.

    At each place three bitmaps become one, and one carry for the next place.
    """
    total, carries, place = [], [], 0
    while place < len(chosen) or carries:
        numbers = chosen[place] if place < len(chosen) else np.empty(0, int)
        column, carries = np.concatenate([bitmaps[numbers], *carries]), []
        while len(column) > 2:
            third = len(column) // 3
            a, b, c = column[:third], column[third : 2 * third], column[2 * third : 3 * third]
            odd = a ^ b
            carries.append((a & b) | (odd & c))
            column = np.concatenate([odd ^ c, column[3 * third :]])
        if len(column) == 2:
            carries.append(column[:1] & column[1:])
            column = column[:1] ^ column[1:]
        total.append(column[0] if len(column) else np.zeros(bitmaps.shape[1], np.uint64))
        place += 1
    return np.array(total, np.uint64).reshape(-1, bitmaps.shape[1])


def rows_of(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def best_rows(total: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Rows with the ``k`` largest sums. Of rows with equal sums, the first ones are taken."""
    sure, undecided = np.zeros_like(candidates), candidates
    missing = k
    for bits in total[::-1]:
        larger = undecided & bits
        count = int(np.bitwise_count(larger).sum())
        if count > missing:
            undecided = larger
        else:
            sure, undecided, missing = sure | larger, undecided & ~bits, missing - count
            if not missing:
                return rows_of(sure)
    return np.concatenate([rows_of(sure), rows_of(undecided)[:missing]])


def search_block(ids: np.ndarray, slices: np.ndarray, places: int, queries: list[Weights], k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Query number, ids and scores of each query's best rows in one block."""
    bitmaps = np.concatenate([slices, ~slices])
    everyone = np.packbits(np.arange(slices.shape[1] * 64) < len(ids), bitorder="little").view(np.uint64)
    for number, query in enumerate(queries):
        chosen, excess = query.bitmaps(places)
        total = weighted_sum(bitmaps, chosen)
        candidates = everyone.copy()
        for row in range(*np.searchsorted(ids, [query.query_id, query.query_id + 1])):
            candidates[row >> 6] &= ~np.uint64(1 << (row & 63))
        rows = best_rows(total, candidates, k)
        bits = (total[:, rows >> 6] >> (rows & 63).astype(np.uint64)) & np.uint64(1)
        yield number, ids[rows], (bits.astype(np.int64) << np.arange(len(total))[:, None]).sum(axis=0) - excess


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each query.

    Both tables come from ``quantised``. Returns query_id, rank from 1, vec_id
    and score; equal scores go by the smaller vec_id. A query never finds rows
    with its own id, nor vectors of another length. With fewer than ``k``
    candidates all are returned, and nothing with none. Repeated rows are each
    a candidate; a repeated query counts once.
    """
    spark = vectors.sparkSession
    share_package(spark)
    index = bit_sliced_index(vectors)
    waiting = queries.groupBy("id").agg(F.min("vector").alias("vector")).toLocalIterator()
    found = spark.createDataFrame([], HITS)
    while block := [Weights(row.id, np.array(row.vector, np.int64)) for row in islice(waiting, QUERIES_PER_PASS)]:
        found = found.unionByName(stored(index.mapInArrow(searcher(spark, block, k), HITS), "search-hits"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def searcher(spark: SparkSession, block: list[Weights], k: int):
    """The search of one pass: each task returns its best rows of every query."""
    shared = spark.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[int, int]]] = {}
        for batch in batches:
            for components, ids, places, slices in zip(*batch.columns, strict=True):
                queries = [query for query in shared.value if len(query.vector) == components.as_py()]
                bitmaps = np.frombuffer(slices.as_buffer(), np.uint64).reshape(components.as_py() * places.as_py(), -1)
                for number, vec_ids, scores in search_block(ids.values.to_numpy(), bitmaps, places.as_py(), queries, k):
                    pairs = best.get(queries[number].query_id, []) + list(zip((-scores).tolist(), vec_ids.tolist(), strict=True))
                    best[queries[number].query_id] = sorted(pairs)[:k]
        hits = [(query_id, vec_id, -negated) for query_id, pairs in best.items() for negated, vec_id in pairs]
        columns = list(zip(*hits, strict=True)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["query_id", "vec_id", "score"])

    return search


def nearest_embeddings(spark: SparkSession, folder: str, k: int = 5, every: int = 50, scale: int = 256) -> DataFrame:
    """The nearest vectors of every row of ``embeddings`` whose vec_id is divisible by ``every``."""
    vectors = quantised(read_table(spark, folder, "embeddings"), "vec_id", "embedding", scale)
    return top_products(vectors, vectors.where(F.col("id") % every == 0), k)
