"""Index lineage against a union-find over the same memberships."""

from __future__ import annotations

from collections import Counter

from dbpulse.operators.lineage import connected_labels, index_lineage
from dbpulse.operators.snapshot import index_snapshot
from dbpulse.sources.captures import load_captures


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for node, group in pairs:
        find(node)
        if group in groups:
            a, b = find(node), find(groups[group])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            groups[group] = node
    return {n: find(n) for n in parent}


def test_lineage_matches_union_find(spark, sf_small):
    snap = index_snapshot(load_captures(spark, sf_small))
    got = {(r.server_id, r.index_key): (r.lineage_id, r.lineage_size) for r in index_lineage(snap).collect()}
    from dbpulse.operators.lineage import lineage_memberships

    pairs = [((r.server_id, r.index_key), (r.server_id, r.group)) for r in lineage_memberships(snap).collect()]
    roots = _union_find(pairs)
    sizes = Counter(roots.values())
    want = {node: (root[1], sizes[root]) for node, root in roots.items()}
    assert got == want
    assert any(size > 1 for _, size in got.values())


def test_chain_needs_several_rounds(spark):
    # a made-up chain a-b-c-d-e linked through consecutive groups
    rows = [("s", f"g{i}", k) for i, pair in enumerate(zip("abcd", "bcde")) for k in pair]
    members = spark.createDataFrame(rows, "server_id string, group string, index_key string")
    labels = {r.index_key: r.label for r in connected_labels(members).collect()}
    assert labels == {k: "a" for k in "abcde"}
