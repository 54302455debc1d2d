"""The six reports as temporary views, so analysts can query them with ``spark.sql``.

Views are lazy: each query of a view runs its plan over the given history
DataFrames, which are usually the stored history versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbpulse.operators import files, reports

REPORT_VIEWS = (
    "index_totals", "current_index_usage", "current_index_details", "rarely_used_indexes", "index_scripts",
    "current_file_sizes",
)


def register_report_views(
    index_history: DataFrame,
    instance_polls: DataFrame,
    file_history: DataFrame,
    as_of: dt.datetime | Column | None = None,
    prefix: str = "",
) -> tuple[str, ...]:
    """Create or replace the report views; returns their names.

    ``as_of`` (for the scripts view) defaults to the latest instance poll.
    """
    moment = as_of if as_of is not None else instance_polls.select(F.max("captured_at")).scalar()
    frames = {
        "index_totals": reports.index_totals(index_history),
        "current_index_usage": reports.current_index_usage(index_history, instance_polls),
        "current_index_details": reports.current_index_details(index_history, instance_polls),
        "rarely_used_indexes": reports.rarely_used_indexes(index_history, instance_polls),
        "index_scripts": reports.index_scripts(index_history, instance_polls, moment),
        "current_file_sizes": files.current_file_sizes(file_history),
    }
    for name, df in frames.items():
        df.createOrReplaceTempView(prefix + name)
    return tuple(prefix + n for n in REPORT_VIEWS)
