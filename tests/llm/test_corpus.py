"""Corpus jobs on small tables that the tests build, against plain Python.

The texts are made up for the tests. Every job also meets null ids and texts,
empty and repeated rows, and an empty table.
"""

from __future__ import annotations

import collections
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from dbpulse.llm import (
    components,
    decontaminate,
    encoding,
    license_scan,
    near_duplicates,
    packing,
    quality_model,
    quality_rules,
    shards,
    token_counts,
    token_files,
    url_filter,
)

WORDS = [a + b for a in "ba ce di fo gu ha".split() for b in "lan mor tis".split()]
BENCHMARK = [(1, "Which river of the north runs past the old mill and the seven bridges?"), (2, "Short item"), (2, "Short item"), (3, None), (None, "lost words")]


def prose(seed: int, count: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=count))


def changed(text: str, seed: int, count: int) -> str:
    """The text with ``count`` words replaced by new ones."""
    words, pick = text.split(), random.Random(seed)
    for place in pick.sample(range(len(words)), count):
        words[place] = f"new{seed}x{place}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    base = prose(0, 120)
    rows = [(i, prose(i, 5 + 11 * i)) for i in range(1, 30)]
    rows += [(100 + i, changed(base, i, i % 9)) for i in range(40)]
    rows += [
        (200, None), (201, ""), (202, " \n\t "), (203, "one two"), (204, "ONE  two"), (205, "word " * 6000), (206, "x" * 30_000),
        (207, "Été naïve é ﬁ İstanbul don't <|endoftext|> 12,5 日本語 🙂"), (208, "the same line here\n" * 30), (None, "no id here"), (1, prose(1, 16)),
        (209, "He asks: WHICH river, of the north, runs past the old mill and the seven bridges -- a short   item."),
    ]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string").repartition(5)


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return encoding.vocabulary_path()


@pytest.fixture(scope="module")
def ids(texts, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return [(doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids) for doc_id, text in texts]


def some(value):
    return -1 if value is None else value


def checksum(values) -> int:
    return zlib.crc32(np.array(values, dtype="<u4").tobytes())


def test_shards_are_even_and_keep_groups(spark):
    rows = spark.createDataFrame([(i % 700, 10 + i % 50, "x") for i in range(3000)] + [(9999, 5000, "big"), (None, None, None)], "g long, n long, label string")
    placed = shards.balanced_shards(rows, "g", "n", 6).toPandas()
    assert len(placed) == 3002
    assert placed.groupby("g")["shard"].nunique().max() == 1
    loads = placed.groupby("shard")["n"].sum()
    assert len(loads) == 6 and loads.max() - loads.min() < 0.02 * loads.mean()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in placed.groupby("shard")["slot"])
    assert shards.balanced_shards(rows.limit(0), "g", "n", 6).count() == 0


def test_schedule_takes_the_largest_first():
    assert schedule_loads([7, 6, 5, 4, 3], 2) == [11, 14]


def schedule_loads(sizes: list[int], count: int) -> list[int]:
    placed, loads = shards.schedule([(("unit", i), size) for i, size in enumerate(sizes)], count), [0] * count
    for (_, unit), shard in placed.items():
        loads[shard] += sizes[unit]
    return sorted(loads)


def measured(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_measurements(docs, texts):
    ledger = quality_rules.rule_ledger(docs).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted((some(row.doc_id), *(row[name] for name in names)) for row in ledger) == sorted((some(doc_id), *measured(text)) for doc_id, text in texts)


def test_quality_policies_and_ablations(docs):
    ledger = quality_rules.rule_ledger(docs).cache()
    kept = {row.doc_id for row in quality_rules.accepted(docs).collect()}
    assert 20 in kept and not kept & {200, 201, 202, 203, 205, 208}
    effects = {row.rule: row for row in quality_rules.ablations(ledger).collect()}
    assert effects["few_words"].failed_rows == ledger.where("n_words < 20").count()
    assert all(row.failed_only_here <= row.failed_rows for row in effects.values())
    assert quality_rules.accepted(docs.limit(0)).columns == docs.columns


def test_best_fit_fills_gaps():
    counts = {7: 3, 5: 2, 3: 4, 2: 1, 1: 3}
    used: dict[int, set[int]] = collections.defaultdict(set)
    placed = collections.Counter()
    for p in packing.best_fit(counts, 10):
        for rank in range(p.first_rank, p.end_rank):
            start = p.offset + (rank - p.first_rank) % p.each * p.length
            places = set(range(start, start + p.length))
            sequence = used[p.sequence + (rank - p.first_rank) // p.each]
            assert not places & sequence and max(places) < 10
            sequence |= places
            placed[p.length] += 1
    assert placed == counts and len(used) == 5


def test_packed_sequences(docs, ids, vocabulary):
    pieces = packing.packed_documents(docs, vocabulary).toPandas()
    expected = [(some(doc_id), at // 4096, at, checksum((tokens + [1])[at : at + 4096])) for doc_id, tokens in ids for at in range(0, len(tokens) + 1, 4096)]
    assert sorted(pieces[["doc_id", "piece", "start", "ids_crc32"]].fillna(-1).astype(int).itertuples(index=False, name=None)) == sorted(expected)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 4096
    assert pieces.sequence_id.nunique() <= -(-pieces.length.sum() // 4096) + 1
    assert packing.packed_documents(docs.limit(0), vocabulary).count() == 0


def test_token_files_round_trip(spark, docs, ids, vocabulary, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "tokens"), vocabulary, end_id=2)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "tokens")).collect(), key=lambda row: row.start)
    assert [some(row.doc_id) for row in rows] == sorted(some(doc_id) for doc_id, _ in ids)
    assert [row.start for row in rows] == [0, *np.cumsum([row.n_tokens for row in rows])[:-1]]
    assert sorted((some(row.doc_id), row.ids) for row in rows) == sorted((some(doc_id), tokens + [2]) for doc_id, tokens in ids)


def test_token_counts(texts, ids, vocabulary):
    counts = token_counts.word_counts(vocabulary)
    assert [counts.count((text or "").encode()) for _, text in texts] == [len(tokens) for _, tokens in ids]


def test_grades_separate_held_out_texts(spark):
    def text(i: int) -> str:
        return prose(i, 60) + (" nastyone" if i % 3 == 1 else " junk ### ###" if i % 3 == 2 else "")

    docs = spark.createDataFrame([(i, text(i)) for i in range(900)] + [(None, None), (5000, "")], "doc_id long, text string")
    ratings = spark.createDataFrame([(i, 2 if i % 3 == 0 else 1) for i in range(600)] + [(None, 1), (1, None)], "doc_id long, grade int")
    graded = quality_model.grade_documents(docs, quality_model.train(docs, ratings)).where("doc_id >= 600 AND doc_id < 900").collect()
    assert all(row.accepted == (row.doc_id % 3 == 0) for row in graded)
    assert all(0 <= row.expected_grade <= 2 for row in graded)
    untaught = quality_model.grade_documents(docs, quality_model.train(docs, ratings.limit(0)))
    assert untaught.where("accepted").count() == 902


def test_url_rules(spark):
    rows = [(i, f"http://{'win-casino' if i % 4 == 0 else 'plain'}.example.com/en/{i}", i % 4 == 0) for i in range(400)]
    rules = url_filter.mine_rules(spark.createDataFrame(rows + [(None, None, None)], "page_id long, url string, rejected boolean"))
    urls = {
        "https://www.casino-win.example.com/en/5": ("block", None), "http://plain.example.com/en/7": ("allow", None),
        "HTTP://A.Example.NET/en/1": ("allow", "example.net/en/"), "http://a.example.net/fr/1": ("block", "net/"),
        "http://example.com/de/1?x": ("block", "example.com/de/"), "http://notexample.com/de/1": ("allow", None),
        "http://shop.net": ("allow", None), "no address": ("allow", None), None: ("allow", None),
    }
    judged = url_filter.judge_urls(spark.createDataFrame([(url,) for url in urls], "url string"), rules).collect()
    assert {row.url: (row.verdict, row.rule) for row in judged} == urls


def test_equal_urls_make_few_rules(spark):
    path = "/".join(WORDS[:17])
    rows = [(f"http://a.example.com/{path}/{i}", True) for i in range(60)] + [(f"http://b.example.com/{i}", False) for i in range(60)]
    mined = url_filter.mine_rules(spark.createDataFrame(rows, "url string, rejected boolean"))
    assert mined.rules.count() == 2  # what only the rejected URLs have, alone and with what all URLs have
    urls = [(f"http://c.org/{WORDS[3]}/1",), ("http://c.org/other/1",), ("http://b.example.com/2",)]
    assert [row.url for row in url_filter.rejected_urls(spark.createDataFrame(urls, "url string"), mined).collect()] == [urls[0][0]]


def groups(texts) -> list[tuple[int, int, int]]:
    """doc_id, shingles and smallest linked doc_id, by comparing all pairs."""
    sets = []
    for _, text in texts:
        words = (text or "").encode().lower().split()
        size = min(5, len(words))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set())
    group = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            common = len(one & sets[j])
            if common and 100 * common >= 75 * (len(one) + len(sets[j]) - common) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    least = {g: min((texts[i][0] for i, x in enumerate(group) if x == g and texts[i][0] is not None), default=-1) for g in set(group)}
    return sorted((some(texts[i][0]), len(one), least[group[i]]) for i, one in enumerate(sets))


@pytest.mark.parametrize("block", [2, near_duplicates.BLOCK])
def test_near_duplicates(docs, texts, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    found = near_duplicates.near_duplicates(docs).collect()
    assert sorted((some(row.doc_id), row.n_shingles, some(row.component_id)) for row in found) == groups(texts)
    firsts = [row for row in found if row.first_of_group]
    assert len(firsts) == len({row.component_id for row in found})


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, 40), (40, 50), (7, 7), (None, 3)]
    roots = {row.node: row.root for row in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**dict.fromkeys(range(31), 0), 40: 40, 50: 40}


def test_license_notices(spark):
    text = "Intro.\nThis work is licensed under the GNU General Public License, version 3.\nA licensed plumber came. Released  under the\nMIT License. End"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "No licence to speak of"), (4, "Licensed under CC BY-SA 4.0.")], "doc_id long, text string")
    found = license_scan.find_licenses(rows).orderBy("doc_id", "start").collect()
    assert [(row.doc_id, row.license, row.exact) for row in found] == [(1, "GPL-3.0", True), (1, "MIT", True), (4, "CC-BY-SA-4.0", True)]
    assert text[found[0].start : found[0].end].startswith("This work is licensed")


@pytest.mark.parametrize(("text", "licenses"), [
    ("Released under the\nMIT License.", ["MIT"]),
    (" * This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0.", ["MPL-2.0"]),
    ("Dedicated to the public\ndomain under CC0 1.0.", ["CC0-1.0"]),
    ("Released under the MIT License.\nLicensed under the Apache License, Version 2.0.", ["MIT", "Apache-2.0"]),
])
def test_wrapped_and_neighbouring_notices(text, licenses):
    assert [notice["license"] for notice in license_scan.templates().find(text)] == licenses


@pytest.mark.parametrize("words_per_pass", [200_000, 5])
def test_benchmark_passages(spark, docs, monkeypatch, words_per_pass):
    monkeypatch.setattr(decontaminate, "WORDS_PER_PASS", words_per_pass)
    benchmark = spark.createDataFrame(BENCHMARK, "item_id long, text string")
    found = {row.doc_id: row.contamination for row in decontaminate.find_passages(docs, benchmark).collect()}
    hit = {doc_id: row for doc_id, row in found.items() if row.n_hit}
    assert set(hit) == {209} and hit[209]["items"] == ["1", "2"] and hit[209].n_hit == 16
    text = b"He asks: WHICH river, of the north, runs past the old mill and the seven bridges -- a short   item."
    assert [text[p.start : p.end] for p in hit[209].passages] == [text[9:80], b"short   item"]
    assert found[200].n_words == 0
