"""Which databases and index types a collection covers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbpulse.functions.selector import ALL_TYPES, STANDARD_TYPES, resolve_index_types

SYSTEM_DATABASE_MAX_ID = 4


def select_databases(
    database_list: DataFrame,
    purpose: str = "index",
    only: Iterable[str] | None = None,
    exclude: Iterable[str] | None = None,
) -> DataFrame:
    """Databases a collection covers at each capture.

    Online (state 0) and not a snapshot (no source database); for index
    collection also not a system database (id above 4). Name lists compare
    exactly and an exclusion wins. One row per (server_id, captured_at,
    database_id); given the raw export, the filters reach the Parquet scan
    and re-sent copies collapse afterwards.
    """
    if purpose not in ("index", "file"):
        raise ValueError("purpose must be 'index' or 'file'")
    cond = (F.col("state") == 0) & F.col("source_database_id").isNull()
    if purpose == "index":
        cond = cond & (F.col("database_id") > SYSTEM_DATABASE_MAX_ID)
    if only is not None:
        cond = cond & F.col("database_name").isin(list(only))
    if exclude:
        cond = cond & ~F.col("database_name").isin(list(exclude))
    keys = ["server_id", "captured_at", "database_id"]
    return database_list.filter(cond).groupBy(*keys).agg(
        F.max_by("database_name", "landed_at").alias("database_name")
    )


def filter_index_types(df: DataFrame, selector: str | None = "ALL") -> DataFrame:
    """Rows whose ``index_type`` the selector keeps (see ``resolve_index_types``)."""
    return df.filter(F.col("index_type").isin(list(resolve_index_types(selector))))


def policy_index_types(policy: DataFrame) -> DataFrame:
    """(database_name, index_type) pairs kept by a per-database selector table.

    ``policy`` has one row per database name with a ``selector`` string
    (same rules as ``resolve_index_types``). Tokens are split and resolved
    in Spark: ``split`` and ``explode`` give one row per token, exclusions
    are gathered per database and win over inclusions.
    """
    token = F.regexp_replace(F.col("token"), r"^\s+|\s+$", "")
    negative = token.startswith("-")
    bare = F.regexp_replace(token, "^-", "")
    name = F.upper(F.regexp_replace(F.trim(F.regexp_replace(bare, "_", " ")), r"\s+", " "))
    expanded = (
        F.when(name == "ALL", F.array(*[F.lit(t) for t in STANDARD_TYPES]))
        .when(name.isin(*ALL_TYPES), F.array(name))
        .otherwise(F.array().cast("array<string>"))
    )
    tokens = policy.select("database_name", F.explode(F.split("selector", ",")).alias("token"))
    resolved = tokens.select("database_name", negative.alias("excluded"), F.explode(expanded).alias("index_type"))
    return (
        resolved.groupBy("database_name", "index_type")
        .agg(F.max("excluded").alias("excluded"))
        .filter(~F.col("excluded"))
        .select("database_name", "index_type")
    )


def filter_index_types_by_policy(df: DataFrame, policy: DataFrame) -> DataFrame:
    """Rows whose (database_name, index_type) the per-database policy keeps; unlisted databases drop."""
    return df.join(policy_index_types(policy), ["database_name", "index_type"], "left_semi")
