"""Token ids in Parquet files, in document order.

One row per document holds its ids as a list column. Parquet keeps them as dictionary codes
(a vocabulary fits one dictionary page) under zstd, in row groups of bounded
size with a page index. Readers can therefore fetch the counts without the
ids, or the ids of a few documents without the rest of a file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dbpulse.llm.encoding import vocabulary_path, word_ids
from dbpulse.llm.storage import read_table
from dbpulse.llm.workers import share_package
from dbpulse.session import work_folder

ROWS_AT_ONCE = 512
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(1 << 20),
    "parquet.page.row.count.limit": "1000",
}


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Write the ids of ``docs`` (doc_id, text) to the new folder ``path``, in ascending doc_id order.

    Each text is followed by ``end_id``; a null or empty text has just that.
    Null doc_ids come first. Rows that repeat a doc_id are all written, and may
    be spread over several files. ``shard_start`` counts the ids before a document in its
    file, ``shard`` is the file's place in the order.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end, start = word_ids(vocabulary), np.uint32(end_id).tobytes(), 0
        shard = TaskContext.get().partitionId()
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(first, ROWS_AT_ONCE)
                ids = [ids_of.encode(text) + end for text in rows["text"].to_pylist()]
                offsets = np.cumsum([0, *(len(x) // 4 for x in ids)])
                tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(ids))]))
                columns = [pa.array([shard] * len(rows), pa.int32()), rows["doc_id"], pa.array(start + offsets[:-1]), pa.array(np.diff(offsets)), tokens]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "doc_id", "shard_start", "n_tokens", "ids"])
                start += int(offsets[-1])

    share_package(docs.sparkSession)
    # The source partition splits a doc_id that very many rows share.
    ordered = (
        docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.spark_partition_id().alias("_part"))
        .repartitionByRange("doc_id", "_part")
        .sortWithinPartitions("doc_id", "_part")
    )
    tokens = ordered.drop("_part").mapInArrow(encode, "shard int, doc_id long, shard_start long, n_tokens long, ids array<int>")
    tokens.write.options(**FILE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids."""
    files = spark.read.parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.groupBy("shard").agg(F.sum("n_tokens").alias("_size"))  # one row per file
    starts = sizes.select("shard", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    return files.join(F.broadcast(starts), "shard").select("doc_id", (F.col("_start") + F.col("shard_start")).alias("start"), "n_tokens", "ids")


def ids_checksum(ids: pa.Array) -> pa.Array:
    """crc32 of each list of ids as little-endian unsigned 32-bit integers."""
    values, offsets = memoryview(ids.values.to_numpy().astype("<i4", copy=False)).cast("B"), ids.offsets.to_numpy() * 4
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.int64())


def document_tokens(spark: SparkSession, folder: str, end_id: int = 2) -> DataFrame:
    """Write all documents' token files, then report what they hold, read back from them."""
    path = work_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, vocabulary_path(), end_id)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.arrow_udf(ids_checksum, "long")("ids").alias("ids_crc32"))
