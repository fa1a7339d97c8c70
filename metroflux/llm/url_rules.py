"""URL verdicts: fixed host-and-path rules first, then rules mined from labelled pages.

FP-growth finds combinations of URL tokens that go with bad pages. Tokens that always occur together, such as
the words of one title, count as one item first: each of them stands for all, and their countless combinations
would add no verdict. Rules with enough support and
confidence are stored as an inverted index: each is filed under its rarest token, so a URL meets
only the rules that share that token, and is then tested for the rest. Everything runs as Spark's
own JVM operators.

Defined results: a NULL URL, or one without ``://``, has an empty host and path, meets no rule and
is allowed; repeated rows are judged alike; without labels only the fixed rules decide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.sources.sinks import materialize
from metroflux.sources.tables import read_table

#: (verdict, host, path): a rule covers its host and every subdomain, for paths that start with its path.
FIXED_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
BAD = "=bad"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    found = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct words of a URL after its scheme, sorted; numbers are left out, as they name single pages."""
    rest = F.translate(F.regexp_extract(url, r"(?s)://(.*)", 1), UPPER, LOWER)
    return F.sort_array(F.array_distinct(F.array_remove(F.split(F.coalesce(rest, F.lit("")), "[^a-z]+"), "")))


def fixed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = FIXED_RULES) -> Column:
    """The longest fixed rule that fits, as a struct (rule, verdict), or NULL."""
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
            for verdict, h, p in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    return F.coalesce(*fits)


def frequent_items(labelled: DataFrame, least: float) -> DataFrame:
    """(``token``, ``item``) for tokens on at least ``least`` pages; tokens on exactly the same pages share an item."""
    seen = labelled.select(F.xxhash64("tokens").cast("decimal(20,0)").alias("page"), F.explode("tokens").alias("token"))
    uses = seen.groupBy("token").agg(F.count("page").alias("n"), F.sum("page").alias("pages")).filter(F.col("n") >= least)
    return uses.join(uses.groupBy("n", "pages").agg(F.min("token").alias("item")), ["n", "pages"]).select("token", "item")


def with_items(token_sets: DataFrame, items: DataFrame) -> DataFrame:
    """(``tokens``, ``items``) for the distinct ``tokens`` arrays that hold any item."""
    each = token_sets.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token")).join(items, "token")
    return each.groupBy("tokens").agg(F.sort_array(F.collect_set("item")).alias("items"))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float = 0.8) -> DataFrame:
    """Combinations of items that mark bad pages, from rows (``items``, ``bad``).

    Returns (``rule_items``, ``key_item``, ``confidence``).
    """
    items = labelled.select(F.when(F.col("bad"), F.array_append("items", F.lit(BAD))).otherwise(F.col("items")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    rules = model.associationRules.filter(F.col("consequent") == F.array(F.lit(BAD))).select(
        F.sort_array("antecedent").alias("rule_items"), "confidence")
    counts = model.freqItemsets.filter(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("item"), "freq")
    keys = (rules.select("rule_items", F.explode("rule_items").alias("item")).join(counts, "item")
            .groupBy("rule_items").agg(F.min_by("item", "freq").alias("key_item")))
    return rules.join(keys, "rule_items")


def match_rules(item_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Of the (``tokens``, ``items``) rows, those that a rule fits, with the best ``confidence``."""
    near = item_sets.select("tokens", "items", F.explode("items").alias("key_item")).join(rules, "key_item")
    fits = near.filter(F.size(F.array_except("rule_items", "items")) == 0)
    return fits.groupBy("tokens").agg(F.max("confidence").alias("confidence"))


def judge_urls(pages: DataFrame, labelled: DataFrame, url: str = "url", min_support: float = 0.001, min_pages: int = 20) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and the mined rule's ``confidence``.

    ``labelled`` has a URL column of the same name and a boolean ``bad``. A mined rule must hold for ``min_support``
    of the labelled pages and at least ``min_pages`` of them, so small tables yield no chance rules.
    """
    spark = pages.sparkSession
    train = labelled.filter(F.col("bad").isNotNull()).select(url_tokens(F.col(url)).alias("tokens"), "bad").filter(F.size("tokens") > 0)
    train = materialize(spark, train, "labelled_urls")
    support = min(1.0, max(min_support, min_pages / max(1, train.count())))
    items = materialize(spark, frequent_items(train, support * train.count()), "url_items")
    known = train.join(with_items(train, items), "tokens", "left").select(F.coalesce("items", F.array().cast("array<string>")).alias("items"), "bad")
    rules = materialize(spark, mine_rules(known, support), "url_rules")
    judged = (pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url)), "tokens": url_tokens(F.col(url))})
              .withColumn("_fixed", fixed_rule(F.col("host"), F.col("path"))))
    open_urls = with_items(judged.filter(F.col("_fixed").isNull()), items)
    matched = materialize(spark, match_rules(open_urls, rules), "matched_urls")
    return (judged.join(matched, "tokens", "left")
            .withColumn("rule", F.col("_fixed.rule"))
            .withColumn("verdict", F.coalesce(F.col("_fixed.verdict"), F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")))
            .drop("_fixed", "tokens"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL.

    A page's path ends in the number of the document taken from it, which leads to that document's
    labels: low quality or toxic counts as bad.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    number = F.regexp_extract(url_path(F.col("url")), r"/([0-9]{1,18})(/|[.][a-z]+)?$", 1)
    labelled = pages.select("url", number.try_cast("long").alias("doc_id")).join(labels, "doc_id")
    return judge_urls(pages, labelled).select("page_id", "host", "path", "rule", "verdict", "confidence")
