"""Near-duplicate documents by MinHash bands, odd sketches and exact checks.

Documents are linked when their sets of five-word shingles have a Jaccard similarity of at
least 0.75. Texts with equal sets form one class from the start, so copies cost one class.

* 128 MinHash values give each class 32 band keys. Classes that share a key
  are candidates; a pair at the limit shares none in about 5 of a million cases.
* The same values are folded into an odd sketch: each flips one bit of a
  parity bitmap. The bits in which two sketches differ estimate the similarity, and
  candidates far below the limit end here.
* The rest are compared by their full shingle sets.

A band key with many classes does not become all pairs. First every class is
compared with one pivot of its key, then with a more central one. Links join classes to components, and only classes whose key
still holds several components are compared across components, by longer
odd sketches that tell similarities just below the limit apart. So a group of thousands of
near copies takes about one comparison each, and no link between components is missed.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbpulse.llm.components import components
from dbpulse.llm.storage import beside, read_table, stored, with_place
from dbpulse.llm.workers import share_package

SHINGLE = 5
MIN_PERCENT = 75
BANDS, BAND_ROWS = 32, 4
SKETCH_LONGS = 16
# Differing sketch bits of a pair at the limit: 60 expected, with a standard deviation of 9.5. This is four of them more.
MAX_DIFFERENT_BITS = 98
# The same for the longer sketch: 453 bits expected, with a standard deviation of 24.
LONG_SAMPLES, LONG_SKETCH_LONGS = 1024, 64
MAX_DIFFERENT_LONG_BITS = 551
# Classes of one band key that a task compares with those of other components.
BLOCK = 500

random = np.random.default_rng(5)
MASKS = random.integers(0, 1 << 63, LONG_SAMPLES, dtype=np.uint64)[:, None]
FACTORS = random.integers(0, 1 << 63, LONG_SAMPLES, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
PLACES = random.integers(0, 1 << 63, LONG_SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
HASHES_AT_ONCE = 1 << 18

SIGNATURE = "struct<class: binary, n_shingles: bigint, bands: array<bigint>, sketch: array<bigint>>"


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles, or of all words if there are fewer."""
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    if not size:
        return hashes
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for place in range(size):
        total += mixed(hashes[place : place + count] * PLACES[place])
    return np.unique(mixed(total))


def minhash_samples(found: np.ndarray, count: int) -> np.ndarray:
    """The least shingle hash under each of the first ``count`` hash functions, told apart by function."""
    least, step = np.full(count, np.iinfo(np.uint64).max), HASHES_AT_ONCE // count
    for at in range(0, len(found), step):
        np.minimum(least, ((found[at : at + step] ^ MASKS[:count]) * FACTORS[:count]).min(axis=1), out=least)
    return mixed(least * PLACES[:count])


def odd_sketch(samples: np.ndarray, longs: int) -> np.ndarray:
    """A bitmap in which each sample flips one bit."""
    bits = np.bincount((samples % np.uint64(64 * longs)).astype(np.int64), minlength=64 * longs) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def signature(text: bytes | None) -> dict:
    found = shingles(text)
    if not len(found):
        return {"class": None, "n_shingles": 0, "bands": None, "sketch": None}
    samples = minhash_samples(found, BANDS * BAND_ROWS)
    bands = mixed(samples.reshape(BANDS, BAND_ROWS).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
    sketch = odd_sketch(samples, SKETCH_LONGS)
    return {"class": xxhash.xxh3_128_digest(found.tobytes()), "n_shingles": len(found), "bands": bands.view(np.int64), "sketch": sketch}


def signatures(texts: pa.Array) -> pa.Array:
    kind = pa.struct([("class", pa.binary()), ("n_shingles", pa.int64()), ("bands", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64()))])
    return pa.array([signature(text.as_py()) for text in texts], kind)


def shingle_lists(texts: pa.Array) -> pa.Array:
    return pa.array([shingles(text.as_py()).view(np.int64) for text in texts], pa.list_(pa.int64()))


def long_sketches(texts: pa.Array) -> pa.Array:
    sketches = [odd_sketch(minhash_samples(shingles(text.as_py()), LONG_SAMPLES), LONG_SKETCH_LONGS) for text in texts]
    return pa.array(sketches, pa.list_(pa.int64()))


def similar(first: pa.Array, second: pa.Array) -> pa.Array:
    """Whether the full shingle sets of two texts are similar enough."""
    recent = lru_cache(maxsize=16)(shingles)  # neighbouring pairs often share a text

    def check(a: bytes, b: bytes) -> bool:
        one, other = recent(a), recent(b)
        common = len(np.intersect1d(one, other, assume_unique=True))
        return 100 * common >= MIN_PERCENT * (len(one) + len(other) - common)

    return pa.array([check(a.as_py(), b.as_py()) for a, b in zip(first, second, strict=True)], pa.bool_())


def different_bits(first: str, second: str) -> Column:
    """Population count of the XOR of two sketches."""
    return sum((F.bit_count(F.col(first)[i].bitwiseXOR(F.col(second)[i])) for i in range(SKETCH_LONGS)), start=F.lit(0))


def different_long_bits(first: str, second: str) -> Column:
    changes = F.zip_with(first, second, lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    return F.aggregate(changes, F.lit(0), lambda total, change: total + change)


def may_link() -> Column:
    """Whether two classes could be similar enough, given what each shares with any other.

    Two texts have no more shingles in common than either shares at all. The
    limit is exact. It leaves out the texts of a large group that were changed
    too much to be linked.
    """
    common = F.least("shared", "_shared")
    return 100 * common >= MIN_PERCENT * (F.col("size") + F.col("_size") - common)


class Candidates:
    """Classes that share band keys, and what is known about them so far."""

    def __init__(self, table: DataFrame):
        """``table``: stored rows with ``text`` and ``signature``."""
        place = F.struct("_file", "_row")
        rows = with_place(table).where("signature.class IS NOT NULL").select("signature.*", place.alias("place"))
        classes = rows.groupBy("class").agg(F.min("place").alias("place"), *[F.first(name).alias(name) for name in ("n_shingles", "bands", "sketch")])
        # Stored, a class keeps the number it gets here.
        self.classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "classes")

        entries = self.classes.select(F.explode("bands").alias("band"), "node")
        shared = entries.groupBy("band").agg(F.count(F.lit(1)).alias("_count")).where("_count > 1").select("band")
        self.members = stored(entries.join(shared, "band"), "band-members")
        wanted = self.members.select("node").distinct().join(self.classes, "node").select("node", "n_shingles", "sketch", "bands", "place.*")
        texts = with_place(table.select(F.col("text").cast("binary").alias("text")))
        self.texts = stored(texts.join(wanted, ["_file", "_row"]).select("node", "n_shingles", "sketch", "bands", "text"), "candidate-texts")
        self.roots: DataFrame | None = None
        self.checked: DataFrame | None = None
        self.limits: DataFrame | None = None

    def open_members(self) -> DataFrame:
        """(band, node, root) where the classes of a band key are not yet all in one component."""
        members = self.members.join(self.roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        several = members.groupBy("band").agg(F.min("root").alias("_first"), F.max("root").alias("_last")).where("_first <> _last")
        return stored(members.join(several.select("band"), "band"), "open-members")

    def first_pairs(self) -> DataFrame:
        """Every class with the first class of each of its band keys."""
        pivots = self.members.groupBy("band").agg(F.min("node").alias("b"))
        return self.members.join(pivots, "band").where("node <> b").select(F.col("node").alias("a"), "b")

    def central_pairs(self) -> DataFrame:
        """Every open class with the class of its band key that has the fewest shingles of its own.

        In a group of changed copies that is the one nearest to the original.
        """
        members = self.limited_members().drop("sketch", "bands", "long_sketch")
        order = F.struct(F.col("size") - F.col("shared"), "node")
        pivots = members.groupBy("band").agg(F.min_by(F.struct("node", "root", "size", "shared"), order).alias("_pivot"))
        pivots = pivots.select("band", *[F.col(f"_pivot.{name}").alias(f"_{name}") for name in ("node", "root", "size", "shared")])
        return members.join(pivots, "band").where((F.col("root") != F.col("_root")) & may_link()).select(F.col("node").alias("a"), F.col("_node").alias("b"))

    def shared_shingles(self, members: DataFrame) -> DataFrame:
        """How many of its shingles a class has in common with any other open class.

        Classes that share too few to be linked with anyone are left out; the
        others get a long sketch.
        """
        texts = self.texts.join(members.select("node").distinct(), "node")
        each = texts.select("node", F.explode(F.arrow_udf(shingle_lists, "array<long>")("text")).alias("shingle"))
        single = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("_count"), F.min("node").alias("node")).where("_count = 1")
        own = single.groupBy("node").agg(F.count(F.lit(1)).alias("_own"))
        counted = texts.join(own, "node", "left").withColumn("shared", F.col("n_shingles") - F.coalesce("_own", F.lit(0)))
        able = stored(counted.withColumnRenamed("n_shingles", "size").where(f"100 * shared >= {MIN_PERCENT} * size"), "linkable-texts")
        return able.select("node", "size", "shared", "sketch", "bands", F.arrow_udf(long_sketches, "array<long>")("text").alias("long_sketch"))

    def limited_members(self) -> DataFrame:
        """Open members that share enough shingles to be linked with anyone."""
        members = self.open_members()
        if self.limits is None:
            self.limits = stored(self.shared_shingles(members), "shared-shingles")
        return members.join(self.limits, "node")

    def crossing_pairs(self) -> DataFrame:
        """All classes of a band key outside its largest component, with those of other components.

        A pair with several keys in common comes from the first of them only.
        The classes of a crowded key are dealt into blocks, each compared in a task of its own.
        """
        members = self.limited_members()
        sizes = members.groupBy("band", "root").agg(F.count(F.lit(1)).alias("_count"))
        blocks = F.ceil(F.sum("_count") / BLOCK).alias("_blocks")
        largest = sizes.groupBy("band").agg(F.max_by("root", F.struct("_count", "root")).alias("_largest"), blocks)
        members = members.join(largest, "band")
        others = members.where("root <> _largest").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
        members = members.withColumn("block", F.pmod(F.xxhash64("node"), "_blocks")).drop("_largest", "_blocks")
        others = others.select("band", "block", *[F.col(name).alias(f"_{name}") for name in members.columns if name not in ("band", "block")])
        near = may_link() & (different_bits("sketch", "_sketch") <= MAX_DIFFERENT_BITS)
        once = F.array_min(F.array_intersect("bands", "_bands")) == F.col("band")
        near_at_length = different_long_bits("long_sketch", "_long_sketch") <= MAX_DIFFERENT_LONG_BITS
        return others.join(members, ["band", "block"]).where((F.col("root") != F.col("_root")) & near & once & near_at_length).select(F.col("_node").alias("a"), F.col("node").alias("b"))

    def compare(self, pairs: DataFrame) -> None:
        """Check new pairs, and join the components that they link."""
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        if self.checked is not None:
            pairs = pairs.join(self.checked, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        first = self.texts.select(F.col("node").alias("a"), F.col("sketch").alias("_sketch_a"), F.col("text").alias("_text_a"))
        second = self.texts.select(F.col("node").alias("b"), F.col("sketch").alias("_sketch_b"), F.col("text").alias("_text_b"))
        near = pairs.join(first.drop("_text_a"), "a").join(second.drop("_text_b"), "b").where(different_bits("_sketch_a", "_sketch_b") <= MAX_DIFFERENT_BITS)
        texts = near.select("a", "b").join(second.drop("_sketch_b"), "b").join(first.drop("_sketch_a"), "a")
        verdicts = texts.select("a", "b", F.arrow_udf(similar, "boolean")("_text_a", "_text_b").alias("linked"))
        links = stored(verdicts, "verdicts").where("linked").select("a", "b")
        self.checked = pairs if self.checked is None else self.checked.union(pairs)
        if self.roots is None:
            self.roots = stored(components(links), "roots")
            return
        roots = self.roots
        for end in ("a", "b"):
            named = roots.select(F.col("node").alias(end), F.col("root").alias("_root"))
            links = links.join(named, end, "left").withColumn(end, F.coalesce("_root", end)).drop("_root")
        joined = components(links).select(F.col("node").alias("root"), F.col("root").alias("_joined"))
        everyone = roots.union(joined.select("root", "root").join(roots.select("root"), "root", "left_anti").select(F.col("root").alias("node"), "root"))
        self.roots = stored(everyone.join(joined, "root", "left").select("node", F.coalesce("_joined", "root").alias("root")), "roots")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_shingles``, ``component_id`` and ``first_of_group``.

    ``component_id`` is the smallest doc_id that links lead to. ``first_of_group`` marks
    one row of each component, the first with that doc_id. A null or empty text
    has no shingles and a component of its own. A null doc_id never names a
    component unless all ids in it are null. All columns of ``docs`` are kept; one
    that has the name of a result becomes ``own_<name>``.
    """
    share_package(docs.sparkSession)
    return beside(docs, ["doc_id", "text"], grouped)


def grouped(docs: DataFrame) -> DataFrame:
    table = stored(docs.withColumn("signature", F.arrow_udf(signatures, SIGNATURE)(F.col("text").cast("binary"))), "signatures")
    candidates = Candidates(table)
    candidates.compare(candidates.first_pairs())
    candidates.compare(candidates.central_pairs())
    candidates.compare(candidates.crossing_pairs())

    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_file", "_row")
    rows = with_place(table).withColumns({"class": F.col("signature.class"), "n_shingles": F.col("signature.n_shingles"), "_order": order})
    firsts = rows.where("class IS NOT NULL").groupBy("class").agg(F.min("_order").alias("_first"))
    classes = firsts.join(candidates.classes.select("class", "node"), "class").join(candidates.roots, "node", "left")
    classes = classes.select("class", F.coalesce("root", "node").alias("root"), "_first")
    groups = classes.groupBy("root").agg(F.min("_first").alias("_first"))
    found = classes.drop("_first").join(groups, "root").drop("root")
    result = rows.join(found, "class", "left").withColumn("_first", F.coalesce("_first", "_order"))
    return result.select(*docs.columns, "n_shingles", F.col("_first.doc_id").alias("component_id"), (F.col("_first") == F.col("_order")).alias("first_of_group"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document; the one with the smallest doc_id is kept."""
    groups = near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
