"""Index lineage: identities that are one index across renames, redefinitions and restores.

Nodes are (server, index_key). Two kinds of groups link them: the physical
slot (database id, object id, index id, partition number) and the name
(database, schema, table, non-null index name). Lineages are the connected
components of nodes through shared groups.

Components are found by label propagation over group memberships, never by
listing node pairs: each round every group takes the smallest label of its
members and every node the smallest label of its groups. Labels only fall,
so the rounds stop when no label changes; each round is two aggregations,
and its result is checkpointed to the shared checkpoint folder to keep the
plan short and survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbpulse.functions.identity import NULL_MARK, UNIT_SEPARATOR
from dbpulse.session import checkpoint_root


def _group_key(kind: str, *cols: str) -> F.Column:
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_MARK)) for c in cols]
    return F.concat_ws(UNIT_SEPARATOR, F.lit(kind), *parts)


def lineage_memberships(snapshot: DataFrame) -> DataFrame:
    """(server_id, group, index_key) for the slot and name groups of each node."""
    slots = snapshot.select(
        "server_id",
        _group_key("slot", "database_id", "object_id", "index_id", "partition_number").alias("group"),
        "index_key",
    )
    names = snapshot.filter(F.col("index_name").isNotNull()).select(
        "server_id",
        _group_key("name", "database_name", "schema_name", "table_name", "index_name").alias("group"),
        "index_key",
    )
    return slots.unionByName(names).distinct()


def connected_labels(memberships: DataFrame) -> DataFrame:
    """(server_id, index_key, label): label is the smallest index_key of the node's component."""
    spark = memberships.sparkSession
    checkpoint_root(spark)
    members = memberships.checkpoint()
    labels = members.select("server_id", "index_key", F.col("index_key").alias("label")).distinct().checkpoint()
    while True:
        group_min = (
            members.join(labels, ["server_id", "index_key"])
            .groupBy("server_id", "group")
            .agg(F.min("label").alias("group_label"))
        )
        new = (
            members.join(group_min, ["server_id", "group"])
            .groupBy("server_id", "index_key")
            .agg(F.min("group_label").alias("label"))
            .checkpoint()
        )
        changed = (
            new.alias("n")
            .join(labels.alias("o"), ["server_id", "index_key"])
            .filter(F.col("n.label") < F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = new
        if changed == 0:
            return labels


def index_lineage(snapshot: DataFrame) -> DataFrame:
    """One row per node: its lineage (smallest index_key of its component) and the lineage size."""
    labels = connected_labels(lineage_memberships(snapshot))
    sizes = labels.groupBy("server_id", "label").agg(F.count(F.lit(1)).cast("bigint").alias("lineage_size"))
    return labels.join(sizes, ["server_id", "label"]).select(
        "server_id", "index_key", F.col("label").alias("lineage_id"), "lineage_size"
    )
