"""Report views answer spark.sql like the DataFrame reports."""

from __future__ import annotations

from dbpulse.operators import reports
from dbpulse.operators.views import register_report_views
from dbpulse.plans.file_jobs import file_history_of
from dbpulse.plans.index_jobs import history_of
from dbpulse.sources.captures import load_captures
from rows import spark_rows


def test_views_match_reports(spark, sf_small):
    cat = load_captures(spark, sf_small)
    history = history_of(spark, cat)
    names = register_report_views(history, cat.instance_polls, file_history_of(cat))
    assert len(names) == 6
    got = spark.sql("SELECT * FROM rarely_used_indexes WHERE index_type = 'NONCLUSTERED'")
    want = reports.rarely_used_indexes(history, cat.instance_polls).filter("index_type = 'NONCLUSTERED'")
    assert spark_rows(got) == spark_rows(want)
    for name in names:
        assert spark.sql(f"SELECT count(*) AS n FROM {name}").first().n >= 0
