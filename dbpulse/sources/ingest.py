"""Landing capture exports: schema check, de-duplication and quarantine.

Each export file must carry exactly the declared columns and types; a file
that does not is rejected before anything is written. Rows are then
classified in one pass:

* identical rows collapse to one kept row (the others count as repeated);
  rows are dealt by their identifying columns first, so copies and conflicts
  are found in one shuffle,
* a row with a null in a column the export promises to fill is quarantined,
* rows that share a table's identifying columns but differ anywhere else are
  all quarantined: nothing says which one is right. Rows landed by earlier
  exports count too; what was kept then stays kept.

Identifying columns start with (server_id, captured_at), so every conflict
lies within one poll, and classifying a set of polls needs only their rows.
That is what lets the streaming form classify each arriving poll again with
the rows landed so far.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbpulse.plans import store
from dbpulse.schemas import CAPTURE_TABLES, FILLED, KEYS
from dbpulse.session import work_folder
from dbpulse.sources.captures import table_path
from dbpulse.streaming.arrivals import anti_null_safe, semi_null_safe

COPIES = "_copies"
REASON = "reason"
DATE_PARTITION = "capture_date"


class SchemaMismatch(ValueError):
    """An export file's columns or types differ from the declared schema."""


def check_schema(spark: SparkSession, path: str, table: str) -> None:
    """Reject a Parquet export whose column names or types differ from the declaration."""
    found = [(f.name.lower(), f.dataType.simpleString()) for f in spark.read.parquet(path).schema.fields]
    declared = [(f.name, f.dataType.simpleString()) for f in CAPTURE_TABLES[table].fields]
    if found != declared:
        raise SchemaMismatch(f"{path}: columns {found} do not match the declared {declared}")


def classify(rows: DataFrame, table: str, landed: DataFrame | None = None) -> DataFrame:
    """Distinct rows of ``table`` with their copy count and a quarantine reason (null when kept).

    Rows also conflict with those of ``landed``, which are not returned.
    """
    columns = [f.name for f in CAPTURE_TABLES[table].fields]
    distinct = rows.repartition(*KEYS[table]).groupBy(*columns).agg(F.count(F.lit(1)).cast("bigint").alias(COPIES))
    known = distinct.select(*columns)
    if landed is not None:
        known = known.unionByName(landed.select(*columns)).distinct()
    variants = known.groupBy(*KEYS[table]).agg(F.count(F.lit(1)).alias("_variants"))
    missing = F.coalesce(
        *[F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in FILLED[table]], F.lit(None).cast("string")
    )
    return (
        distinct.join(variants, list(KEYS[table]), "left")
        .withColumn(
            REASON,
            F.coalesce(missing, F.when(F.col("_variants") > 1, F.lit("conflicting rows for one key"))),
        )
        .select(*columns, COPIES, REASON)
    )


def counts(classified: DataFrame, table: str) -> DataFrame:
    """rows_read = rows_kept + rows_repeated + rows_quarantined for one table."""
    kept = F.col(REASON).isNull()
    zero = F.lit(0).cast("bigint")
    return classified.agg(
        F.coalesce(F.sum(COPIES), zero).cast("bigint").alias("rows_read"),
        F.count(F.when(kept, 1)).cast("bigint").alias("rows_kept"),
        F.coalesce(F.sum(F.when(kept, F.col(COPIES) - 1)), zero).cast("bigint").alias("rows_repeated"),
        F.coalesce(F.sum(F.when(~kept, F.col(COPIES))), zero).cast("bigint").alias("rows_quarantined"),
    ).select(F.lit(table).alias("table_name"), "*")


def _landed(spark: SparkSession, landing: str, table: str) -> DataFrame | None:
    """All rows of ``table`` landed so far, kept or quarantined; None before the first."""
    roots = [root for root in (f"{landing}/{table}/kept", f"{landing}/{table}/quarantine") if store.committed_batches(spark, root)]
    return reduce(DataFrame.unionByName, [store.read_batches(spark, root, CAPTURE_TABLES[table]) for root in roots]) if roots else None


def _append_new(rows: DataFrame, root: str, match: list[str]) -> None:
    """Append rows not already stored under ``root`` as a new batch.

    Rows match on ``match`` with nulls equal, so a quarantined row with a
    null identifying column is not stored twice either.
    """
    spark = rows.sparkSession
    fresh = rows
    if store.committed_batches(spark, root):
        existing = store.read_batches(spark, root, rows.schema).select(*match).distinct().alias("e")
        cond = reduce(lambda a, b: a & b, [F.col(f"n.{c}").eqNullSafe(F.col(f"e.{c}")) for c in match])
        fresh = rows.alias("n").join(existing, cond, "left_anti")
    if not fresh.isEmpty():
        store.append_batch(fresh.withColumn(DATE_PARTITION, F.to_date("captured_at")), root, [DATE_PARTITION])


def ingest_capture_exports(
    spark: SparkSession, source: str, landing: str | None = None, tables: tuple[str, ...] | None = None
) -> DataFrame:
    """Land the capture exports under ``source`` into ``landing``; return per-table counts.

    Kept rows go to ``<landing>/<table>/kept`` and quarantined rows, with
    their reason, to ``<landing>/<table>/quarantine``, both partitioned by
    capture date. A rerun over the same files writes nothing new.
    """
    landing = (landing or work_folder(spark, "landing")).rstrip("/")
    per_table = []
    for table in tables or tuple(CAPTURE_TABLES):
        path = table_path(source, table)
        check_schema(spark, path, table)
        classified = classify(spark.read.schema(CAPTURE_TABLES[table]).parquet(path), table, _landed(spark, landing, table))
        columns = [f.name for f in CAPTURE_TABLES[table].fields]
        if store.committed_batches(spark, f"{landing}/{table}/kept"):
            kept = store.read_batches(spark, f"{landing}/{table}/kept", CAPTURE_TABLES[table])
            again = semi_null_safe(classified, kept, columns).withColumn(REASON, F.lit(None).cast("string"))
            classified = anti_null_safe(classified, kept, columns).unionByName(again)
        # Written as Parquet, where the repeated values of nightly captures take little room.
        path = work_folder(spark, f"classified-{table}")
        classified.write.parquet(path)
        classified = spark.read.schema(classified.schema).parquet(path)
        _append_new(classified.filter(F.col(REASON).isNull()).select(*columns), f"{landing}/{table}/kept", columns)
        _append_new(
            classified.filter(F.col(REASON).isNotNull()).select(*columns, COPIES, REASON),
            f"{landing}/{table}/quarantine",
            columns,
        )
        per_table.append(counts(classified, table))
    return reduce(DataFrame.unionByName, per_table)
