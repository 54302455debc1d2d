"""The nightly run: collect what is new, then publish all reports as one set of tables.

A run writes every report as a new version beside the old one. Last it writes
the list of published reports under the same number. Readers follow the newest
list, so they see either the whole old set or the whole new one, also when a
run stops halfway.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbpulse.operators import files, reports, usage
from dbpulse.plans import store
from dbpulse.plans.warehouse import FileWarehouse, IndexWarehouse
from dbpulse.session import work_folder
from dbpulse.sources.captures import latest_capture, load_captures


def stored_reports(index: IndexWarehouse, file: FileWarehouse) -> dict[str, DataFrame]:
    """Every published report, computed from the stored histories as of the latest stored poll."""
    landed = index.captures()
    history, log, polls, space, now = index.history(), index.snapshot_log(), landed.instance_polls, file.history(), latest_capture(landed)
    return {
        "index_totals": reports.index_totals(history),
        "current_index_usage": reports.current_index_usage(history, polls),
        "current_index_details": reports.current_index_details(history, polls),
        "rarely_used_indexes": reports.rarely_used_indexes(history, polls),
        "index_scripts": reports.index_scripts(history, polls, now),
        "index_usage_trend": usage.index_usage_trend(usage.index_usage_deltas(log), now),
        "unused_indexes": reports.unused_indexes(history, polls),
        "index_definition_changes": usage.index_definition_changes(log),
        "current_file_sizes": files.current_file_sizes(space),
        "file_growth": files.file_growth(space),
        "low_free_space_files": files.low_free_space_files(space),
        "file_capacity_forecast": files.file_capacity_forecast(space, now),
    }


def published_report(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """The table of one report in the newest complete set."""
    found = store.latest_version(spark, f"{warehouse.rstrip('/')}/published")
    if found is None:
        raise LookupError(f"no reports have been published under {warehouse}")
    return spark.read.parquet(f"{warehouse.rstrip('/')}/reports/{name}/v={found[0]}")


def publish_fleet_reports(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Collect the captures under ``source`` that ``warehouse`` lacks, then publish all reports from it.

    Returns the rows of each report per server. One run over everything, one
    run per night and a run after a stopped one leave equal tables. ``warehouse``
    defaults to a new folder under the session's checkpoint folder.
    """
    root = (warehouse or work_folder(spark, "fleet-warehouse")).rstrip("/")
    cat, index, file = load_captures(spark, source), IndexWarehouse(spark, root), FileWarehouse(spark, root)
    index.merge(cat)
    file.collect(cat)
    tables = stored_reports(index, file)
    number = max(store.next_number(spark, folder, "v") for folder in (f"{root}/published", *(f"{root}/reports/{name}" for name in tables)))
    counted = []
    for name, table in tables.items():
        path = store.write_version(table, f"{root}/reports/{name}", number=number)
        written = spark.read.schema(table.schema).parquet(path)
        counted.append(written.groupBy("server_id").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "server_id", "rows"))
    return spark.read.parquet(store.write_version(reduce(DataFrame.unionByName, counted).coalesce(1), f"{root}/published", number=number))
