"""Quality rules as a ledger of failure bits.

Every rule is evaluated once. The ledger stores what was measured and one bit
per failed rule. A policy is a versioned bit mask over the rules, so changing
a policy, or asking what one rule costs, reads the ledger and no text.

Everything runs as built-in column expressions. Texts are taken whole; a null
text has no words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbpulse.llm.storage import apart, beside, read_table

WINDOW = 8

# Rule name and its failure condition over the measurements. A rule's bit is its place here;
# add new rules at the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_dup_lines >= 10 AND 100 * n_dup_lines > 50 * n_lines",
    "capitals": "100 * n_capitals > 50 * word_chars",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}

# Policy version and the rules it applies.
POLICIES = {
    1: ("few_words", "repeated_passages"),
    2: ("few_words", "repeated_passages", "symbols", "repeated_lines", "capitals", "word_length"),
}
BASE_POLICY = 1
CURRENT_POLICY = 2


def mask(policy: int) -> int:
    """The bits of a policy's rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the measurements of every text.

    n_words, word_chars (code points in words), n_symbols, n_lines (lines with
    a word), n_dup_lines (those equal to an earlier one), n_capitals (A to Z)
    and n_repeat_words (words in 8-word windows that occur twice or more).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.withColumns(
        {
            "_words": words,
            "_lines": lines,
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_capitals": (F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))).cast("long"),
        }
    )
    counted = counted.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": F.transform("_words", lambda word: F.xxhash64(word)),
        }
    ).drop("_words", "_lines")
    # Hashes of 1 word make hashes of 2, then of 4, then of 8 words.
    for words_hashed in (1, 2, 4):
        later = F.slice("_windows", F.lit(words_hashed + 1), F.size("_windows"))
        counted = counted.withColumn("_windows", F.zip_with("_windows", later, lambda first, second: F.xxhash64(first, second)))
    counted = counted.withColumn("_windows", F.slice("_windows", F.lit(1), F.greatest(F.col("n_words") - (WINDOW - 1), F.lit(0)).cast("int")))
    return counted.withColumn("n_repeat_words", repeated_words("_windows")).drop("_windows")


def repeated_words(windows: str) -> Column:
    """Words covered by windows whose hash occurs more than once.

    Sorted by hash, repeated windows are neighbours. Their starts, sorted
    again, each add the words up to the next start, 8 at most. Wrapping a value in a
    one-element array evaluates it once for the lambda that uses it.
    """

    def repeated_starts(ordered: Column) -> Column:
        def twice(window: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(ordered, i - 1)["hash"])
            after = F.get(ordered, i + 1)["hash"]
            return F.coalesce(window["hash"] == before, F.lit(False)) | F.coalesce(window["hash"] == after, F.lit(False))

        return F.sort_array(F.transform(F.filter(ordered, twice), lambda window: window["start"]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda start, i: F.least(F.coalesce(F.get(starts, i + 1) - start, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    ordered = F.sort_array(F.transform(windows, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))))
    starts = F.transform(F.array(ordered), repeated_starts)
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
        F.get(F.transform(starts, covered), F.lit(0))
    )


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with measurements and ``failed_rules``, one bit per failed rule.

    A column of ``docs`` that has the name of one of these is kept as ``own_<name>``.
    """
    bits = [F.when(F.expr(condition), F.lit(1 << place)).otherwise(F.lit(0)) for place, condition in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return beside(docs, ["text"], lambda texts: measure(texts).withColumn("failed_rules", failed))


def passes(policy: int) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask(policy))) == 0


def accepted(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base and the current policy, with unchanged columns.

    A filter would be pushed below the measurements, and each of its many
    references to one would compute it again. Exploding an array of one or no
    element keeps the same rows and stays where it is.
    """
    kept = F.when(passes(BASE_POLICY) & passes(CURRENT_POLICY), F.array(F.lit(True)))
    return apart(docs, lambda texts: rule_ledger(texts).select(*texts.columns, F.explode(kept).alias("_kept")))


def ablations(ledger: DataFrame, policy: int = CURRENT_POLICY) -> DataFrame:
    """What each rule of a policy does: rows it fails, and rows that only it fails.

    Rows are counted per bit pattern first, so only a few patterns are compared
    with the rules.
    """
    patterns = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask(policy))).alias("failed")).agg(F.count(F.lit(1)).alias("rows"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << list(RULES).index(name)).alias("bit")) for name in POLICIES[policy]])
    each = patterns.select("failed", "rows", F.inline(rules))
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("rows")).otherwise(0)).alias("failed_rows"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("rows")).otherwise(0)).alias("failed_only_here"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger of all documents, with the verdicts of the base and the current policy."""
    ledger = rule_ledger(read_table(spark, folder, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE_POLICY)).alias("base_failed"),
        (passes(BASE_POLICY) & passes(CURRENT_POLICY)).alias("kept"),
        "failed_rules",
    )
