"""URL filtering: fixed host rules first, then association rules mined from labels.

Frequent-pattern growth finds combinations of URL tokens that mostly come with
a rejected label. Tokens that always occur together are mined as one item. A
mined rule is kept when enough labelled URLs support it and enough of those are rejected. An inverted index files each rule under its
rarest token, so a URL meets only the rules that share a rare token with it.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbpulse.llm.storage import beside, read_table, stored

# Host, path prefix and verdict. A rule holds for its host and all subdomains.
HOST_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

REJECTED = "=rejected"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """From the first :// to the path, with A to Z in lower case; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 2)


def host_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = HOST_RULES) -> Column:
    """The longest fitting rule as struct(rule, verdict), else null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda rule: len(rule[0] + rule[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(url: Column) -> Column:
    """Distinct words of the host and the path; numbers are left out, as they rarely repeat."""
    host = F.transform(F.split(host_of(url), r"[.\-]"), lambda word: F.concat(F.lit("host:"), word))
    path = F.transform(F.split(F.lower(path_of(url)), r"[^\p{L}]+"), lambda word: F.concat(F.lit("path:"), word))
    return F.array_except(F.array_distinct(F.concat(host, path)), F.array(F.lit("host:"), F.lit("path:")))


class MinedRules(NamedTuple):
    """Rules over items; an item stands for all tokens that occur in the same labelled URLs."""

    items: DataFrame  # token, item, urls
    rules: DataFrame  # items, key (the rarest of them), confidence, support


def token_items(tokens: DataFrame) -> DataFrame:
    """(token, item, urls) from ``tokens`` (row, token): tokens of exactly the same rows share an item.

    They say the same about a label, but as items of their own each would double
    the number of rules. Sets of rows are told apart by their size and the sums
    of two hashes of each row.
    """
    marks = [F.sum(F.xxhash64(F.lit(seed), "row").cast("decimal(38, 0)")).alias(f"_mark{seed}") for seed in (1, 2)]
    sets = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("urls"), *marks)
    names = sets.groupBy("urls", "_mark1", "_mark2").agg(F.min("token").alias("item"))
    return sets.join(names, ["urls", "_mark1", "_mark2"]).select("token", "item", "urls")


def mine_rules(labelled: DataFrame, min_urls: int = 30, min_support: float = 0.001, min_confidence: float = 0.8) -> MinedRules:
    """Rules that reject URLs, from ``labelled`` (url, rejected).

    A rule needs at least ``min_urls`` rejected URLs and the share ``min_support`` of
    all labelled ones. Rows with a null URL or label teach nothing; without
    enough rows there are no rules.
    """
    known = labelled.where("url IS NOT NULL AND rejected IS NOT NULL")
    rows = known.withColumn("row", F.monotonically_increasing_id())  # before the tokens, so that those of a URL share it
    rows = rows.select("row", "rejected", F.explode_outer(url_tokens(F.col("url"))).alias("token"))
    rows = stored(rows, "url-tokens")
    items = stored(token_items(rows.where("token IS NOT NULL")), "url-items")
    baskets = rows.join(items, "token", "left").groupBy("row", "rejected").agg(F.collect_set("item").alias("items"))
    label = F.when(F.col("rejected"), F.array(F.lit(REJECTED))).otherwise(F.array())
    baskets = stored(baskets.select(F.concat("items", label).alias("items")), "url-baskets")
    total = baskets.count()
    support = min(1.0, max(min_support, min_urls / max(total, 1)))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0] == REJECTED).where(F.col("support") * total >= min_urls)
    rules = rules.select(F.array_sort("antecedent").alias("items"), "confidence", "support")
    frequency = items.where("token = item").select(F.col("item").alias("key"), "urls")
    keyed = rules.withColumn("key", F.explode("items")).join(frequency, "key")
    keyed = keyed.groupBy("items", "confidence", "support").agg(F.min_by("key", F.struct("urls", "key")).alias("key"))
    return MinedRules(items, stored(keyed, "url-rules"))


def rejected_urls(urls: DataFrame, mined: MinedRules) -> DataFrame:
    """The distinct URLs of ``urls`` that any rule rejects. One token of an item is enough to have it."""
    used = mined.items.join(mined.rules.select(F.explode("items").alias("item")).distinct(), "item").select("token", "item")
    tokens = urls.where("url IS NOT NULL").select("url").distinct().select("url", F.explode(url_tokens(F.col("url"))).alias("token"))
    entries = tokens.join(used, "token").groupBy("url").agg(F.collect_set("item").alias("found"))
    entries = entries.select("url", "found", F.explode("found").alias("key"))
    return entries.join(mined.rules, "key").where(F.size(F.array_except("items", "found")) == 0).select("url").distinct()


def judge_urls(pages: DataFrame, mined: MinedRules) -> DataFrame:
    """``pages`` with host, path, rule and verdict (``allow`` or ``block``).

    A URL that no host rule and no mined rule fits is allowed, a null one too. A
    column of ``pages`` that has the name of a result is kept as ``own_<name>``.
    """

    def judge(urls: DataFrame) -> DataFrame:
        rejected = rejected_urls(urls, mined).withColumn("_rejected", F.lit(True))
        judged = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))}).withColumn("_fixed", host_rule(F.col("host"), F.col("path")))
        found = F.when(F.col("_rejected"), F.lit("block")).otherwise(F.lit("allow"))
        return (
            judged.join(rejected, "url", "left")
            .withColumns({"rule": F.col("_fixed.rule"), "verdict": F.coalesce("_fixed.verdict", found)})
            .drop("_fixed", "_rejected")
        )

    return beside(pages, ["url"], judge)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict on every page's URL.

    A page's path ends in the number of the document made from it, whose label
    is the page's: rejected when of low quality or toxic.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    labels = read_table(spark, folder, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("rejected"))
    document = F.expr(r"try_cast(regexp_extract(url, '://[^?#]*/([0-9]+)', 1) AS BIGINT)")
    labelled = pages.select("url", document.alias("doc_id")).join(labels, "doc_id")
    return judge_urls(pages, mine_rules(labelled)).select("page_id", "host", "path", "rule", "verdict")
