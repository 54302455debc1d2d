"""Balanced shards of a corpus whose equal texts stay together.

Longest-processing-time scheduling: the groups, largest first, each go to the
shard with the least bytes so far, which a heap keeps at hand.

A corpus has too many groups for one heap, so the heap takes *units*. Every
group of at least 1/256 of an even shard is a unit of its own; there can be no
more than 256 of them per shard. Smaller groups are merged by their hash into
256 units per shard. The number of units thus depends on the number of shards
and never on the corpus, and the last unit placed is small enough to leave
the shards nearly equal. A group larger than an even shard fills one alone.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbpulse.llm.storage import beside, numbered, read_table, stored, with_place

UNITS_PER_SHARD = 256
ROW_OVERHEAD_BYTES = 8


def schedule(units: Iterable[tuple[tuple[str, int], int]], shards: int) -> dict[tuple[str, int], int]:
    """Shard of each (unit, size): largest first, to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for unit, size in sorted(units, key=lambda u: (-u[1], u[0])):
        load, shard = heapq.heappop(loads)
        placed[unit] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def bundle_of(key: Column, count: int) -> Column:
    """The merged unit of a small group."""
    return F.pmod(F.xxhash64(key), F.lit(count)).alias("_bundle")


def balanced_shards(rows: DataFrame, group: str, size: str, shards: int) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless within the shard).

    ``group`` is a 64-bit key, and rows with the same key share a shard;
    ``size`` is a non-negative long. Null keys form one group and null sizes count as 0. An empty
    table gives an empty result. All columns of ``rows`` are kept; one that is
    called ``shard`` or ``slot`` becomes ``own_shard`` or ``own_slot``. Only
    ``group`` and ``size`` themselves may not have these names.
    """
    return beside(rows, [group, size], lambda keyed: placed_in_shards(keyed, group, size, shards))


def placed_in_shards(rows: DataFrame, group: str, size: str, shards: int) -> DataFrame:
    spark = rows.sparkSession
    table = stored(rows, "shard-rows")
    count = shards * UNITS_PER_SHARD
    key = F.coalesce(F.col(group), F.lit(0))
    bytes_held = F.sum(F.coalesce(F.col(size), F.lit(0))).alias("_size")
    total = table.agg(bytes_held).first()[0] or 0
    groups = table.groupBy(key.alias("_group")).agg(bytes_held)
    groups = groups.select("_group", "_size", bundle_of(F.col("_group"), count), (F.col("_size") >= max(total, 1) / count).alias("_large"))
    large = {row["_group"]: row["_size"] for row in groups.where("_large").collect()}
    small = {row["_bundle"]: row["_size"] for row in groups.where("NOT _large").groupBy("_bundle").agg(F.sum("_size").alias("_size")).collect()}
    placed = schedule([(("group", g), s) for g, s in large.items()] + [(("bundle", b), s) for b, s in small.items()], shards)
    of_group = spark.createDataFrame([(k, s) for (kind, k), s in placed.items() if kind == "group"], "_group long, _own int")
    of_bundle = spark.createDataFrame([(k, s) for (kind, k), s in placed.items() if kind == "bundle"], "_bundle long, _shared int")
    # Both lookups have at most UNITS_PER_SHARD rows per shard.
    placed_rows = (
        with_place(table)
        .withColumns({"_group": key, "_bundle": bundle_of(key, count)})
        .join(F.broadcast(of_group), "_group", "left")
        .join(F.broadcast(of_bundle), "_bundle", "left")
        .withColumn("shard", F.coalesce("_own", "_shared"))
        .drop("_group", "_bundle", "_own", "_shared")
    )
    return numbered(placed_rows, ["shard"], "slot")


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Every document's shard, with shards of nearly equal bytes.

    A null text counts as an empty one: 8 bytes, checksum 0, and one group with
    the empty texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return balanced_shards(rows, "text_hash", "size", shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
