"""Best-fit packing of documents into sequences of a fixed number of tokens.

Documents longer than a sequence are cut into sequence-long pieces and a rest.
Pieces are then placed longest first, each into the sequence whose free space
(gap) is the smallest that holds it.

The work goes in synchronous rounds, one per length. Pieces of equal length are
interchangeable, and so are sequences with equal gaps. A round therefore sweeps
gap sizes upwards from the length: the smallest gap that fits takes as many
pieces as its sequences hold, the next takes the rest, and new sequences open
when none is left. Pieces that compete for a gap are told apart by
their rank within the length. The gaps are updated, and the next round begins.

The sweeps need the number of pieces of each length only. Their result is a
table of ranges: pieces of one length with ranks from ``first_rank`` on go to
consecutive sequences. Spark ranks the pieces and looks up their range, so the
corpus is shuffled once and not once a round.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbpulse.llm.encoding import vocabulary_path, word_ids
from dbpulse.llm.storage import numbered, read_table, stored, with_place
from dbpulse.llm.workers import share_package

SEQUENCE_TOKENS = 4096


class Placement(NamedTuple):
    """Pieces of one length, by rank, in sequences from ``sequence`` on, ``each`` per sequence."""

    length: int
    first_rank: int
    end_rank: int
    sequence: int
    each: int
    offset: int


def best_fit(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Place ``counts`` (pieces per length, 1 to ``capacity``) longest first.

    A round splits at most one group of equal sequences, and a group's gap at least
    halves whenever it takes pieces. There are thus at most about
    2 * capacity * log2(capacity) placements, whatever the number of pieces.
    """
    placements, opened = [], 0
    sizes: list[int] = []  # gap sizes in use, ascending
    groups: dict[int, list[tuple[int, int]]] = {}  # gap size -> (first sequence, number of sequences)

    def free(gap: int, sequence: int, number: int) -> None:
        if gap and number:
            if gap not in groups:
                insort(sizes, gap)
            groups.setdefault(gap, []).append((sequence, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                number = -(-left // (capacity // length))
                free(capacity, opened, number)
                opened += number
                continue
            gap = sizes[at]
            sequence, number = groups[gap].pop()
            if not groups[gap]:
                del groups[gap], sizes[at]
            each = min(gap // length, left)
            filled = min(number, left // each)
            placements.append(Placement(length, rank, rank + filled * each, sequence, each, capacity - gap))
            free(gap - each * length, sequence, filled)
            free(gap, sequence + filled, number - filled)
            rank, left = rank + filled * each, left - filled * each
    return placements


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each in its sequence.

    ``pieces`` need a ``length`` of 1 to ``capacity``; all their columns are
    kept, repeated rows are placed one by one, and an empty table stays empty.
    """
    table = stored(pieces, "pieces")
    counts = {row["length"]: row["count"] for row in table.groupBy("length").count().collect()}
    placements = pieces.sparkSession.createDataFrame(
        best_fit(counts, capacity), "length long, _first long, _end long, _sequence long, _each long, _begin long"
    )
    ranked = numbered(with_place(table), ["length"], "_rank")
    # The placements' number is bounded by the capacity, see best_fit.
    placed = ranked.join(F.broadcast(placements), "length").where("_rank >= _first AND _rank < _end")
    return placed.select(
        *pieces.columns,
        F.expr("_sequence + (_rank - _first) DIV _each").alias("sequence_id"),
        F.expr("_begin + (_rank - _first) % _each * length").alias("offset"),
    )


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of every document's ids, ``end_id`` included: doc_id, piece, start, length, ids_crc32.

    A null or empty text has one piece with just the end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end, step = word_ids(vocabulary), np.uint32(end_id).tobytes(), 4 * capacity
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = memoryview(ids_of.encode(text.as_py()) + end)
                rows += [(doc_id, at // step, at // 4, len(ids[at : at + step]) // 4, zlib.crc32(ids[at : at + step])) for at in range(0, len(ids), step)]
            types = [batch["doc_id"].type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    share_package(docs.sparkSession)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def packed_documents(docs: DataFrame, vocabulary: str | None = None, end_id: int = 1) -> DataFrame:
    """The place of every piece of ``docs`` in the packed sequences."""
    return pack(token_pieces(docs, vocabulary or vocabulary_path(), end_id))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packed_documents(read_table(spark, folder, "documents"))
