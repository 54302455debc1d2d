"""Tables written between stages, and gapless numbers within groups.

A stored table lies in the session's shared checkpoint folder. Later stages
read it instead of computing it again, so a lost executor costs one reread.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dbpulse.session import work_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written once and read back."""
    path = work_folder(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def apart(docs: DataFrame, job: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``job`` returns, with all columns as they were.

    The job sees only doc_id and text. The other columns pass through it inside
    one struct, so whatever columns it adds or replaces cannot touch them.
    """
    places = {column: f"c{place}" for place, column in enumerate(docs.columns) if column not in ("doc_id", "text")}
    carried = [docs[f"`{column}`"].alias(place) for column, place in places.items()] or [F.lit(None).alias("nothing")]
    kept = job(docs.select("doc_id", "text", F.struct(*carried).alias("_carried")))
    return kept.select(*[F.col(f"_carried.{places[column]}").alias(column) if column in places else column for column in docs.columns])


def beside(docs: DataFrame, needed: Sequence[str], job: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` with the columns that ``job`` adds to it.

    The job sees only the ``needed`` columns; the others pass through it inside
    one struct. A column of ``docs`` with the name of a result keeps its values
    as ``own_<name>``, with more such prefixes until the name is free.
    """
    places = {column: f"c{place}" for place, column in enumerate(docs.columns) if column not in needed}
    carried = [F.struct(*[docs[f"`{column}`"].alias(place) for column, place in places.items()]).alias("_carried")] if places else []
    result = job(docs.select(*needed, *carried))
    added = [column for column in result.columns if column not in (*needed, "_carried")]
    taken = {column.lower() for column in (*added, *needed)}
    kept = []
    for column in docs.columns:
        name = column
        while column in places and name.lower() in taken:
            name = f"own_{name}"
        taken.add(name.lower())
        kept.append(F.col(f"_carried.{places[column]}").alias(name) if column in places else F.col(column))
    return result.select(*kept, *added)


def with_place(table: DataFrame) -> DataFrame:
    """A stored table with the file and the row number of each row (``_file``, ``_row``)."""
    return table.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def numbered(rows: DataFrame, group: Sequence[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, as column ``name``.

    ``rows`` come from ``with_place``. Rows are numbered within each file and
    group, and each file starts where the files before it end. A group with
    most of the table's rows is thus spread over as many tasks as there are
    files. Repeated rows get numbers of their own.
    """
    files = Window.partitionBy(*group).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*group, "_file").agg(F.count(F.lit(1)).alias("_rows"))
    starts = counts.select(*group, "_file", F.coalesce(F.sum("_rows").over(files), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*group, "_file").orderBy("_row")
    return (
        rows.withColumn("_within", F.row_number().over(within) - 1)
        .join(starts, [*group, "_file"])
        .withColumn(name, (F.col("_start") + F.col("_within")).cast("long"))
        .drop("_start", "_within", "_file", "_row")
    )
