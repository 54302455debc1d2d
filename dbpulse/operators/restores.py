"""What restores did to the indexes of a database."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DATABASE = ["server_id", "database_id"]
NAMED = ["schema_name", "table_name", "index_name"]


def restored_databases(snapshot: DataFrame) -> DataFrame:
    """Each capture that first shows a database of unchanged name in a later generation, with the capture before it."""
    captures = snapshot.groupBy(*DATABASE, "captured_at").agg(
        F.max("database_name").alias("database_name"), F.max("generation_at").alias("generation_at")
    )
    in_order = Window.partitionBy(*DATABASE).orderBy("captured_at")
    before = {f"previous_{c}": F.lag(c).over(in_order) for c in ("captured_at", "database_name", "generation_at")}
    return captures.withColumns(before).where(
        "database_name = previous_database_name AND generation_at > previous_generation_at"
    ).drop("previous_database_name", "previous_generation_at")


def restored_index_audit(snapshot: DataFrame) -> DataFrame:
    """Indexes kept, changed, lost or new at each restore, with both scripts and when the old one was back.

    Indexes are matched by name, as a restore may change their ids. Only the captures on both
    sides of a restore meet the few restores in a join. When an old script returns is read off
    the index's own rows: it is the next capture that has the same script.
    """
    script = F.min_by(F.struct("create_statement"), F.struct("object_id", "index_id"))
    indexes = snapshot.where(F.col("index_name").isNotNull()).groupBy(*DATABASE, "captured_at", *NAMED).agg(script.alias("script"))
    same_script = Window.partitionBy(*DATABASE, *NAMED, "script").orderBy("captured_at")
    indexes = indexes.withColumn("again_at", F.lead("captured_at").over(same_script)).withColumnRenamed("captured_at", "seen_at")

    restores = restored_databases(snapshot)
    sides = restores.withColumn("seen_at", F.explode(F.array("previous_captured_at", "captured_at")))
    old = F.col("seen_at") < F.col("captured_at")
    audited = indexes.join(sides, [*DATABASE, "seen_at"]).groupBy(*DATABASE, "captured_at", *NAMED).agg(
        *[F.first(c).alias(c) for c in ("database_name", "previous_captured_at", "generation_at")],
        F.first(F.when(old, F.col("script")), ignorenulls=True).alias("old"),
        F.first(F.when(~old, F.col("script")), ignorenulls=True).alias("new"),
        F.max(F.when(old, F.col("again_at"))).alias("again_at"),
    )
    outcome = (
        F.when(F.col("new").isNull(), "lost").when(F.col("old").isNull(), "new")
        .when(F.col("old.create_statement").eqNullSafe(F.col("new.create_statement")), "kept").otherwise("changed")
    )
    return audited.withColumn("outcome", outcome).select(
        *DATABASE, "captured_at", *NAMED, "database_name", "previous_captured_at", "generation_at", "outcome",
        F.col("old.create_statement").alias("old_statement"), F.col("new.create_statement").alias("new_statement"),
        F.when(F.col("outcome").isin("lost", "changed"), F.col("again_at")).alias("back_at"),
    )
