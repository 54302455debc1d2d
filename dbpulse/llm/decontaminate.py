"""Passages of benchmark items inside documents.

A window is 10 consecutive words of an item; a shorter item is one window. One
Aho-Corasick automaton holds all windows as sequences of word numbers and reads
each document once, whatever the number of items. Matched words are merged
into passages, whose byte offsets point into the text as it was before words were normalised.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbpulse.llm.storage import beside, read_table
from dbpulse.llm.workers import share_package

WINDOW = 10
# Words of items in one automaton, at some 0.5 KB each. A larger benchmark is
# searched in several passes over the documents, one automaton a pass.
WORDS_PER_PASS = 200_000

# Bytes of words: digits, letters, and everything outside ASCII. Capitals become small letters.
WORD_BYTES = bytes(b for b in range(256) if b >= 0x80 or chr(b).isalnum())
TO_WORDS = bytes(b if b in WORD_BYTES else 0x20 for b in range(256)).lower()
WORD = re.compile(b"[0-9A-Za-z\x80-\xff]+")

FOUND = (
    "struct<n_words: bigint, n_hit: bigint, items: array<string>, "
    "passages: array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>>"
)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TO_WORDS).split()


class ItemWindows:
    """The windows of some items, as an automaton over word numbers."""

    def __init__(self, items: list[tuple[str, bytes]]):
        self.numbers: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            words = [self.numbers.setdefault(word, len(self.numbers) + 1) for word in words_of(text)]
            for at in range(max(len(words) - WINDOW, 0) + 1 if words else 0):
                windows.setdefault(tuple(words[at : at + WINDOW]), set()).add(item_id)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, item_ids in windows.items():
            self.automaton.add_word(window, (len(window), item_ids))
        self.automaton.make_automaton()
        self.empty = not windows

    def find(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Merged [first, end) ranges of matched words, and the items they come from."""
        ranges: list[list[int]] = []
        found: set[str] = set()
        if self.empty or not words:
            return ranges, found
        number = self.numbers.get
        for last, (length, item_ids) in self.automaton.iter(tuple([number(word, 0) for word in words])):
            found |= item_ids
            first = last + 1 - length
            while ranges and ranges[-1][1] >= first:
                first = min(first, ranges.pop()[0])
            ranges.append([first, last + 1])
        return ranges, found


def merged(ranges: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for first, end in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([first, end])
    return out


def passes(benchmark: DataFrame) -> Iterator[list[tuple[str, bytes]]]:
    """The items that have words, in groups small enough for one automaton."""
    group, size = [], 0
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL")
    for row in items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        words = len(words_of(row[1]))
        if group and size + words > WORDS_PER_PASS:
            yield group
            group, size = [], 0
        group.append((row[0], bytes(row[1])))
        size += words
    yield group


def search(items: list[tuple[str, bytes]], text: Column, found_before: Column) -> Column:
    """What the items' automaton finds in each text, joined with what an earlier pass found."""
    shared = SparkSession.active().sparkContext.broadcast(items)

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array, before: pa.Array) -> pa.Array:
        windows = item_windows(shared)
        return pa.array([found(windows, text.as_py(), old.as_py()) for text, old in zip(texts, before, strict=True)], before.type)

    return find(text.cast("binary"), found_before)


@lru_cache(maxsize=1)
def item_windows(shared: Broadcast) -> ItemWindows:
    """One automaton per Python worker, kept for its next tasks."""
    return ItemWindows(shared.value)


def found(windows: ItemWindows, text: bytes | None, before: dict | None) -> dict:
    words = words_of(text)
    ranges, items = windows.find(words)
    if before and before["passages"]:
        ranges = merged(ranges + [[old["first_word"], old["end_word"]] for old in before["passages"]])
        items |= set(before["items"])
    places = [match.span() for match in WORD.finditer(text)] if ranges else []
    return {
        "n_words": len(words),
        "n_hit": sum(end - first for first, end in ranges),
        "items": sorted(items),
        "passages": [{"first_word": first, "end_word": end, "start": places[first][0], "end": places[end - 1][1]} for first, end in ranges],
    }


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``contamination``: n_words, n_hit, the items found and the passages.

    Null and empty texts have no words. Rows that repeat an item_id count as one
    item, and items without id or words match nothing. With an empty benchmark
    nothing is hit. A column of ``docs`` called ``contamination`` is kept as
    ``own_contamination``.
    """
    share_package(docs.sparkSession)

    def find(texts: DataFrame) -> DataFrame:
        result = F.lit(None).cast(FOUND)
        for items in passes(benchmark):
            texts = texts.withColumn("contamination", search(items, F.col("text"), result))
            result = F.col("contamination")
        return texts

    return beside(docs, ["text"], find)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    result = find_passages(docs, read_table(spark, folder, "benchmark")).select("doc_id", "contamination.*")
    return result.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "passages",
    )
