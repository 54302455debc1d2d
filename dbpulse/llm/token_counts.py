"""Token counts by byte-pair merging, without making any ids.

A word starts as one symbol per byte in a linked list. A heap hands out the
adjacent pair with the lowest merge rank, leftmost first, until no pair can
merge. The count is the number of first symbols less the number of merges.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbpulse.llm.encoding import LONGEST_HELD, PIECES_HELD, PLAIN, WORDS_HELD, byte_symbols, vocabulary_path
from dbpulse.llm.storage import read_table
from dbpulse.llm.workers import share_package

SPACE = regex.compile(r"\s+")


class WordCounts(dict):
    """Tokens in a word (UTF-8 bytes without ASCII white space).

    Known words and runs are kept in tables that are emptied when full.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.pattern = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = regex.compile("|".join(regex.escape(token["content"]) for token in settings["added_tokens"]) or r"(?!)")
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(settings["model"]["merges"])}
        self.word_end = settings["model"]["end_of_word_suffix"]
        self.symbols = byte_symbols()
        self.runs: dict[str, int] = {}

    def __missing__(self, word: bytes) -> int:
        text = word.decode("utf-8", "replace")
        parts = self.special.split(text)
        count = len(parts) - 1 + sum(self.run(run) for part in parts for run in self.pattern.findall(normal(part)))
        if len(word) <= LONGEST_HELD:
            if len(self) >= WORDS_HELD:
                self.clear()
            self[word] = count
        return count

    def run(self, text: str) -> int:
        count = self.runs.get(text)
        if count is None:
            count = self.merged(text)
            if len(text) <= LONGEST_HELD:
                if len(self.runs) >= PIECES_HELD:
                    self.runs.clear()
                self.runs[text] = count
        return count

    def merged(self, text: str) -> int:
        """Symbols left when no adjacent pair of the run can merge."""
        symbols: list[str | None] = [self.symbols[byte] for byte in text.encode()]
        first_count, merges, rank_of = len(symbols), 0, self.ranks.get
        symbols[-1] += self.word_end
        after, before = list(range(1, first_count + 1)), list(range(-1, first_count - 1))
        heap = [(rank, at) for at in range(first_count - 1) if (rank := rank_of((symbols[at], symbols[at + 1]))) is not None]
        heapify(heap)
        while heap:
            rank, at = heappop(heap)
            left, other = symbols[at], after[at]
            # An entry is stale once either symbol has merged with another.
            if left is None or other == first_count or rank_of((left, symbols[other])) != rank:
                continue
            joined = symbols[at] = left + symbols[other]
            symbols[other] = None
            merges += 1
            follower = after[at] = after[other]
            if follower < first_count:
                before[follower] = at
                if (rank := rank_of((joined, symbols[follower]))) is not None:
                    heappush(heap, (rank, at))
            if (leader := before[at]) >= 0 and (rank := rank_of((symbols[leader], joined))) is not None:
                heappush(heap, (rank, leader))
        return first_count - merges

    def count(self, text: bytes | None) -> int:
        return sum(map(self.__getitem__, (text or b"").split()))


def normal(text: str) -> str:
    """Composed and in lower case, each character by itself."""
    if PLAIN.fullmatch(text):
        return text.lower()
    return "".join(map(str.lower, SPACE.sub(" ", unicodedata.normalize("NFC", text))))


@lru_cache(maxsize=1)
def word_counts(path: str) -> WordCounts:
    """One table of words per Python worker, shared by its tasks."""
    return WordCounts(path)


def token_count(text: Column, vocabulary: str) -> Column:
    """Tokens of each whole text; 0 for a null or empty one."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counts = word_counts(vocabulary)
        return pa.array([counts.count(text.as_py()) for text in texts], pa.int64())

    return count(F.coalesce(text, F.lit("")).cast("binary"))


def document_token_counts(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    share_package(spark)
    docs = read_table(spark, folder, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_count(F.col("text"), vocabulary_path()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
