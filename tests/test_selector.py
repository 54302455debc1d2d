"""Index type selectors: the Python resolver and the per-database policy table agree."""

from __future__ import annotations

from dbpulse.functions.selector import STANDARD_TYPES, resolve_index_types
from dbpulse.operators.scope import policy_index_types

SELECTORS = {
    "a": "ALL",
    "b": "ALL,-HEAP",
    "c": " clustered_columnstore , xml ",
    "d": "-ALL",
    "e": "HEAP,-HEAP",
    "f": "bogus, NONCLUSTERED",
    "g": "ALL\n,-NONCLUSTERED\n",
    "h": None,
    "i": "spatial,Heap",
    "j": "",
}


def test_resolver_rules():
    assert resolve_index_types("ALL") == STANDARD_TYPES
    assert resolve_index_types("-ALL") == ()
    assert resolve_index_types("HEAP,-HEAP") == ()
    assert resolve_index_types(None) == ()
    assert resolve_index_types(" clustered_columnstore , xml ") == ("CLUSTERED COLUMNSTORE", "XML")


def test_policy_table_matches_resolver(spark):
    policy = spark.createDataFrame(list(SELECTORS.items()), "database_name string, selector string")
    got = {}
    for r in policy_index_types(policy).collect():
        got.setdefault(r.database_name, set()).add(r.index_type)
    want = {db: set(resolve_index_types(sel)) for db, sel in SELECTORS.items() if resolve_index_types(sel)}
    assert got == want


def test_snapshot_with_policy(spark, sf_small):
    from pyspark.sql import functions as F

    from dbpulse.operators.snapshot import index_snapshot
    from dbpulse.sources.captures import load_captures

    cat = load_captures(spark, sf_small)
    full = index_snapshot(cat)
    names = [r[0] for r in full.select("database_name").distinct().orderBy("database_name").limit(2).collect()]
    policy = spark.createDataFrame([(names[0], "HEAP"), (names[1], "ALL,-HEAP")], "database_name string, selector string")
    got = index_snapshot(cat, policy=policy)
    want = full.filter(
        ((F.col("database_name") == names[0]) & (F.col("index_type") == "HEAP"))
        | ((F.col("database_name") == names[1]) & (F.col("index_type") != "HEAP"))
    )
    from rows import spark_rows

    assert got.count() > 0
    assert spark_rows(got) == spark_rows(want)
