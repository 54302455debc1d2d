"""Where restored databases came from, through copies of copies.

A restore's predecessor is the last restore into its source database before
the backup was taken. Each restore finds it in one ordered pass over the
restores of that database. Chains are then followed by doubling: every round joins a
restore's known stretch with the stretch that begins where it ends, so a chain of a
thousand copies takes ten rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbpulse.session import checkpoint_root

RESTORE = ["server_id", "restore_history_id"]


def latest_restores(restore_events: DataFrame, restore_sources: DataFrame) -> DataFrame:
    """Each restore once, with both tables' values at the latest capture that lists it."""

    def latest(table: DataFrame, *columns: str) -> DataFrame:
        return table.groupBy(*RESTORE).agg(F.max_by(F.struct(*columns), "captured_at").alias("v")).select(*RESTORE, "v.*")

    sources = latest(restore_sources, "source_server_name", "source_database_name", "backup_finished_at")
    return latest(restore_events, "destination_database_name", "restore_date").join(sources, RESTORE, "left")


def predecessors(restores: DataFrame) -> DataFrame:
    """The restore that each restore's source database came from; restores without one get no row."""
    itself = F.struct(*RESTORE)
    made = restores.where("destination_database_name IS NOT NULL AND restore_date IS NOT NULL").select(
        F.col("server_id").alias("server"), F.lower("destination_database_name").alias("database"),
        F.col("restore_date").alias("at"), F.lit(1).alias("order"), F.lit(None).cast(restores.select(itself.alias("r")).schema["r"].dataType).alias("of"), itself.alias("restore"),
    )
    # At equal times the question comes first: only earlier restores count.
    asked = restores.where(
        "source_server_name IS NOT NULL AND source_database_name IS NOT NULL AND backup_finished_at IS NOT NULL AND restore_date IS NOT NULL"
    ).select(
        F.col("source_server_name").alias("server"), F.lower("source_database_name").alias("database"),
        F.least("backup_finished_at", "restore_date").alias("at"), F.lit(0).alias("order"), itself.alias("of"), F.lit(None).cast(made.schema["restore"].dataType).alias("restore"),
    )
    before = Window.partitionBy("server", "database").orderBy("at", "order", "restore.restore_history_id").rowsBetween(Window.unboundedPreceding, 0)
    found = made.unionByName(asked).withColumn("last", F.last("restore", ignorenulls=True).over(before))
    return found.where("of IS NOT NULL AND last IS NOT NULL").select("of.*", "last")


def database_copy_lineage(restore_events: DataFrame, restore_sources: DataFrame) -> DataFrame:
    """Every restore with its source, and the origin of its data at the end of the chain."""
    checkpoint_root(restore_events.sparkSession)
    restores = latest_restores(restore_events, restore_sources)
    # A stretch runs from a restore to just before ``last``: its length, and the source of its end.
    stretches = restores.join(predecessors(restores), RESTORE, "left").select(
        "*", F.lit(1).cast("bigint").alias("hops"), F.col("source_server_name").alias("origin_server_name"), F.col("source_database_name").alias("origin_database_name")
    ).checkpoint()
    while not stretches.where("last IS NOT NULL").isEmpty():
        following = stretches.select(
            F.struct(*RESTORE).alias("last"), F.col("last").alias("_last"), F.col("hops").alias("_hops"),
            F.struct("origin_server_name", "origin_database_name").alias("_origin"),
        )
        reached = F.col("_hops").isNotNull()
        stretches = stretches.join(following, "last", "left").select(
            *[c for c in stretches.columns if c not in ("last", "hops", "origin_server_name", "origin_database_name")],
            F.col("_last").alias("last"), (F.col("hops") + F.coalesce("_hops", F.lit(0))).alias("hops"),
            *[F.when(reached, F.col(f"_origin.{c}")).otherwise(F.col(c)).alias(c) for c in ("origin_server_name", "origin_database_name")],
        ).checkpoint()
    names = ("source_server_name", "source_database_name", "destination_database_name")
    known = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in names))
    itself = (F.col("source_server_name") == F.col("server_id")) & (F.lower("source_database_name") == F.lower("destination_database_name"))
    return stretches.select(
        *RESTORE, "destination_database_name", "restore_date", "source_server_name", "source_database_name",
        F.when(known, itself).alias("in_place"), "hops", "origin_server_name", "origin_database_name",
    )
