"""Judge URLs by allow and block rules on hosts and path prefixes.

A rule covers its host, all subdomains, and every path that starts with its
own.  With the host's labels reversed, everything below a host is one interval of
sorted keys, and so is everything below a path; intervals are nested or apart.
URLs and rules are merged in key order, first by host and then by path.  Each rule carries
the stack of rules it lies in, so the last rule before a URL has every rule that can hold it.

All of it is built-in functions.  The merged order is cut into ranges of about equal size, which may
divide the URLs of a popular host; each range starts with the rule that the ranges before it end with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tminus.llm.staging import staged

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    """``a.example.org`` as ``org.example.a.``: the start of its subdomains' keys, and of no others."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def host_stacks(rules: DataFrame) -> DataFrame:
    """The ``key`` of every host with rules, and as its ``stack`` the keys of such hosts that it lies in, itself last."""
    hosts = rules.select(reversed_host(F.col("host")).alias("key")).distinct()
    labels = F.split(F.expr("left(key, length(key) - 1)"), r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(F.array_join(F.slice(labels, F.lit(1), n), "."), F.lit(".")))
    pairs = hosts.select(F.col("key").alias("below"), F.explode(above).alias("key"))
    return pairs.join(hosts, "key").groupBy(F.col("below").alias("key")).agg(F.sort_array(F.collect_list("key")).alias("stack"))


def path_stacks(rules: DataFrame) -> DataFrame:
    """Rules by reversed ``key`` and ``path``, each with the ``stack`` of rules on its host whose path starts its own.

    Of rules with the same host and path, a block stands.
    """
    own = rules.select(reversed_host(F.col("host")).alias("key"), "path", "host", "verdict")
    own = own.groupBy("key", "path", "host").agg(F.max("verdict").alias("verdict"))
    starts = F.transform(F.sequence(F.lit(0), F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    above = own.select("key", F.col("path").alias("below"), F.explode(starts).alias("path"))
    entry = F.struct(F.length("path").alias("depth"), "path", "host", "verdict", "key")
    return (
        above.join(own, ["key", "path"])
        .groupBy("key", F.col("below").alias("path"))
        .agg(F.sort_array(F.collect_list(entry)).alias("stack"))
    )


def swept(urls: DataFrame, stacks: DataFrame, order: list[str]) -> DataFrame:
    """``urls`` (``page_id``, ``url``, ``order``) with the ``stack`` of the last rule at or before each; null if none is.

    Ranges are cut by the data, between equal keys too, so none grows with a popular one.
    """
    both = urls.withColumn("turn", F.lit(1)).unionByName(stacks.withColumn("turn", F.lit(0)), allowMissingColumns=True)
    both = both.repartitionByRange(*order, "turn", F.xxhash64("page_id", "url")).withColumn("part", F.spark_partition_id())
    both = staged(both, "url-rules")

    # One row for each range: the last rule of those before it.
    ends = both.where("turn = 0").groupBy("part").agg(F.max_by("stack", F.struct(*order)).alias("end"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = both.select("part").distinct().join(ends, "part", "left")
    starts = starts.select("part", F.last("end", ignorenulls=True).over(earlier).alias("start"))

    upto = Window.partitionBy("part").orderBy(*order, "turn").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.coalesce(F.last("stack", ignorenulls=True).over(upto), F.col("start"))
    return both.join(starts, "part").withColumn("stack", latest).where("turn = 1").select(*urls.columns, "stack")


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` of every page by the longest rule that fits.

    ``pages`` has ``page_id`` and ``url``; ``rules`` has ``host``, ``path`` and
    ``verdict``.  ``rule`` is host and path together, null where none fits; the
    verdict is then ``otherwise``, also for null and malformed URLs.  Rows with the
    same id and URL are returned once.
    """
    pages = pages.select("page_id", "url")
    below = swept(pages.withColumn("key", reversed_host(host_of(F.col("url")))), host_stacks(rules), ["key"])
    hosts = F.filter("stack", lambda h: F.startswith(F.col("key"), h))
    below = below.select("page_id", "url", path_of(F.col("url")).alias("path"), F.explode(hosts).alias("key"))

    below = swept(below, path_stacks(rules), ["key", "path"])
    fits = F.filter("stack", lambda r: (r["key"] == F.col("key")) & F.startswith(F.col("path"), r["path"]))
    innermost = F.element_at("fits", -1)
    fits = below.withColumn("fits", fits).where("size(fits) > 0").select(
        "page_id", "url",
        F.struct(
            (F.length(innermost["host"]) + innermost["depth"]).alias("length"),
            innermost["verdict"].alias("verdict"),
            F.concat(innermost["host"], innermost["path"]).alias("rule"),
        ).alias("fit"),
    )
    # Every page also stays once without a rule, so none is lost.
    best = pages.withColumn("fit", F.lit(None).cast(fits.schema["fit"].dataType)).unionByName(fits)
    best = best.groupBy("page_id", "url").agg(F.max("fit").alias("fit"))
    return best.select(
        "page_id",
        host_of(F.col("url")).alias("host"),
        path_of(F.col("url")).alias("path"),
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.lit(otherwise)).alias("verdict"),
    )


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every URL of ``pages`` by the standing rules; pages without a rule are allowed."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge(spark.read.parquet(f"{root}/pages.parquet"), rules)
