"""K-means with integer arithmetic, sharded by columns.

The table is cut into cells: some rows by some columns. A cell's task knows
only its own columns of the centroids. It computes exact partial distances,
which are added per row to choose the nearest centroid. The choices go back to
the cells, and each shard of columns moves its own part of the centroids. What
travels is thus one number per row, centroid and shard, and never the vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbpulse.llm.storage import read_table, stored
from dbpulse.llm.vector_search import matrix, quantised
from dbpulse.llm.workers import share_package

CHUNK_ROWS = 1 << 14
SHARD_COLUMNS = 32

CELL = "chunk bigint, shard int, rows int, ids binary, numbers binary"
PARTIAL = "chunk bigint, rows int, partial binary"
CHOICE = "chunk bigint, clusters binary, distances binary"
MOVED = "shard int, cluster int, rows bigint, sums array<bigint>"


def narrowed(numbers: np.ndarray) -> bytes:
    """Numbers above their minimum, in as few bytes each as the largest needs, low bytes first.

    Bytes of one place stand together, which compresses them well.
    """
    low = int(numbers.min(initial=0))
    above = (numbers - low).astype("<u8")
    width = (int(above.max(initial=0)).bit_length() + 7) // 8
    planes = above.reshape(-1, 1).view(np.uint8)[:, :width].T
    return low.to_bytes(8, "little", signed=True) + planes.tobytes()


def widened(content: pa.BinaryScalar, rows: int, columns: int) -> np.ndarray:
    planes = np.frombuffer(content.as_buffer(), np.uint8, offset=8).reshape(-1, rows * columns)
    above = np.zeros((rows * columns, 8), np.uint8)
    above[:, : len(planes)] = planes.T
    low = int.from_bytes(content.as_py()[:8], "little", signed=True)
    return above.view("<i8").reshape(rows, columns) + low


def record(schema: str, *columns: list) -> pa.RecordBatch:
    """Rows of a schema above, from one list per column."""
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}
    fields = [field.split(" ") for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, kinds[kind]) for column, (_, kind) in zip(columns, fields, strict=True)], [name for name, _ in fields])


def shard_columns(components: int) -> list[slice]:
    return [slice(first, min(first + SHARD_COLUMNS, components)) for first in range(0, components, SHARD_COLUMNS)]


def cut_cells(components: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells of one task's vectors. The task's number makes those of its chunks unique."""
    first = TaskContext.get().partitionId() << 32
    ids, rows = np.empty(0, np.int64), np.empty((0, components), np.int64)

    def cells(chunk: int, ids: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        shards = shard_columns(components)
        numbers = [narrowed(rows[:, columns]) for columns in shards]
        return record(CELL, [chunk] * len(shards), list(range(len(shards))), [len(ids)] * len(shards), [ids.tobytes()] + [None] * (len(shards) - 1), numbers)

    for batch in batches:
        ids, rows = np.concatenate([ids, batch.column(0).to_numpy()]), np.concatenate([rows, matrix(batch.column(1))])
        while len(ids) >= CHUNK_ROWS:
            yield cells(first, ids[:CHUNK_ROWS], rows[:CHUNK_ROWS])
            first, ids, rows = first + 1, ids[CHUNK_ROWS:], rows[CHUNK_ROWS:]
    if len(ids):
        yield cells(first, ids, rows)


def partial_distances(centroids: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Squared distances of a cell's rows to all centroids over the cell's columns."""
    shards = shard_columns(centroids.shape[1])
    for batch in batches:
        for chunk, shard, size, numbers in zip(*(batch.column(name) for name in ("chunk", "shard", "rows", "numbers")), strict=True):
            part = centroids[:, shards[shard.as_py()]]
            rows = widened(numbers, size.as_py(), part.shape[1])
            distances = (rows**2).sum(axis=1)[:, None] - 2 * rows @ part.T + (part**2).sum(axis=1)
            yield record(PARTIAL, [chunk.as_py()], [size.as_py()], [narrowed(distances)])


def nearest(count: int, parts: pa.Table) -> pa.Table:
    """The nearest of ``count`` centroids for every row of a chunk; the smaller number wins a tie."""
    distances = sum(widened(part, parts.column("rows")[0].as_py(), count) for part in parts.column("partial"))
    clusters = distances.argmin(axis=1)
    least = np.take_along_axis(distances, clusters[:, None], axis=1)
    return pa.Table.from_batches([record(CHOICE, [parts.column("chunk")[0].as_py()], [narrowed(clusters)], [narrowed(least)])])


def cluster_sums(components: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows and column sums of each cluster, over one task's cells."""
    shards = shard_columns(components)
    for batch in batches:
        for shard, size, numbers, clusters in zip(*(batch.column(name) for name in ("shard", "rows", "numbers", "clusters")), strict=True):
            columns = shards[shard.as_py()]
            rows, chosen = widened(numbers, size.as_py(), columns.stop - columns.start), widened(clusters, size.as_py(), 1)[:, 0]
            present = np.unique(chosen).tolist()
            members = [rows[chosen == cluster] for cluster in present]
            yield record(MOVED, [shard.as_py()] * len(present), present, list(map(len, members)), [m.sum(axis=0) for m in members])


def column_sharded_kmeans(vectors: DataFrame, start: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Clusters of ``vectors`` after ``rounds`` moves of the centroids ``start``, and the final centroids.

    ``vectors`` has ``id`` and ``vector``, whole numbers of one length. Returns
    one row per vector with id, cluster and squared distance. A centroid moves
    to the floor of its vectors' mean; one without vectors stays. Ties go to
    the smaller cluster number, and repeated rows count each.
    """
    spark = vectors.sparkSession
    share_package(spark)
    count, components = start.shape
    parallel = spark.sparkContext.defaultParallelism
    # Small partitions are merged to fill the chunks.
    merged = vectors.coalesce(max(parallel, vectors.count() // CHUNK_ROWS))
    cells = stored(merged.mapInArrow(lambda batches: cut_cells(components, batches), CELL), "column-cells")
    # Placed once, so that only choices travel to them. A lost executor's cells are read again from the stored table.
    tasks = max(parallel, cells.count() // 16)
    placed = cells.select("chunk", "shard", "rows", "numbers").repartition(tasks, "chunk", "shard")
    placed.persist(StorageLevel.MEMORY_AND_DISK)
    shards = F.explode(F.sequence(F.lit(0), F.lit(len(shard_columns(components)) - 1))).alias("shard")

    def choices(centroids: np.ndarray) -> DataFrame:
        parts = cells.mapInArrow(lambda batches: partial_distances(centroids, batches), PARTIAL)
        return parts.groupBy("chunk").applyInArrow(lambda table: nearest(count, table), CHOICE)

    centroids = start.copy()
    for _ in range(rounds):
        chosen = choices(centroids).select("chunk", shards, "clusters")
        sums = placed.join(chosen, ["chunk", "shard"]).coalesce(tasks).mapInArrow(lambda batches: cluster_sums(components, batches), MOVED)
        total = sums.select("shard", "cluster", "rows", F.posexplode("sums").alias("column", "value"))
        # At most one row per centroid and column, fetched in one job: an iterator would run one for every partition.
        for shard, cluster, column, value, rows in total.groupBy("shard", "cluster", "column").agg(F.sum("value"), F.sum("rows")).collect():
            centroids[cluster, shard * SHARD_COLUMNS + column] = value // rows
    final = choices(centroids).join(cells.where("shard = 0").select("chunk", "ids"), "chunk")
    assigned = stored(final.mapInArrow(unpacked, "id bigint, cluster int, distance bigint"), "clusters")
    placed.unpersist()
    return assigned, centroids


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, clusters, distances in zip(*(batch.column(name) for name in ("ids", "clusters", "distances")), strict=True):
            numbers = np.frombuffer(ids.as_py(), np.int64)
            yield record("id bigint, cluster int, distance bigint", numbers, *(widened(column, len(numbers), 1)[:, 0] for column in (clusters, distances)))


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 together with ``seed``, smallest first."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return np.array([row.vector for row in vectors.orderBy(order, "vector").limit(count).collect()], np.int64)


def embedding_clusters(
    spark: SparkSession, folder: str, clusters: int = 8, rounds: int = 10, components: int = 64, scale: int = 1024, seed: int = 3
) -> DataFrame:
    """Clusters of all vectors of ``embeddings`` with ``components`` components.

    Each comes with its squared distance, the summed distances of its cluster
    and of all, and a checksum of its centroid. Other vectors, and those that
    ``quantised`` leaves out, get no row.
    """
    table = read_table(spark, folder, "embeddings")
    vectors = quantised(table.where(F.size("embedding") == components), "vec_id", "embedding", scale)
    start = first_centroids(vectors, clusters, seed)
    if not len(start):
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    assigned, centroids = column_sharded_kmeans(vectors, start, rounds)
    sums = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    checksums = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    known = [(cluster, inertia, sum(sums.values()), checksums[cluster]) for cluster, inertia in sums.items()]
    summary = spark.createDataFrame(known, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.withColumnRenamed("id", "vec_id").join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
