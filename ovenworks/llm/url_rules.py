"""Judge URLs by a list of host and path prefixes, as a sorted sweep.

Hosts are compared from their last label: ``www.example.org`` gives the keys ``org.``,
``org.example.`` and ``org.example.www.``, and a rule for a host covers its subdomains because it
has one of these keys.  Under one key a rule's path prefix covers an interval of sorted paths, and
two intervals nest or lie apart.  Rules and URLs are sorted together and swept once: each rule
brings along the rules that enclose it, so the last rule passed tells all rules that can be open at
a URL, and the longest one that fits counts.

Equal URLs are judged once.  A key's URLs are dealt out over ``salts`` sweeps that each hold the
key's rules, so a host with a large share of all rows is no single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def host_key(labels: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("."))


def nested_rules(rules: DataFrame) -> DataFrame:
    """``key, path, open``: each rule with all rules of its key whose path encloses its own, itself included."""
    own = (
        rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
        .groupBy(host_key(reversed_labels(F.lower("host"))).alias("key"), "path")
        # If a rule is listed twice with different verdicts, blocking wins.
        .agg(F.max("verdict").alias("verdict"), F.min("host").alias("host"))
    )
    prefixes = own.select(
        "key", "path", F.explode(F.sequence(F.lit(0), F.length("path"))).alias("size")
    ).select("key", "path", F.expr("left(path, size)").alias("prefix"))
    enclosing = own.select("key", F.col("path").alias("prefix"), "host", "verdict")
    return (
        prefixes.join(enclosing, ["key", "prefix"])
        .groupBy("key", "path")
        .agg(F.array_sort(F.collect_list(F.struct(F.length("prefix").alias("size"), "prefix", "host", "verdict"))).alias("open"))
    )


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    salts: int = 64,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """One row per page: its id, the URL's ``host`` and ``path``, the longest fitting ``rule`` (null
    if none fits) and its ``verdict``, else ``default``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule with the longer host and path
    together wins; of equally long ones, the one for the longer host.  Null URLs, and text
    without ``://``, have an empty host and path, which no rule fits.  Rules with a null host or
    path are left out.  Repeated rows give repeated results.  Other columns are neither read nor
    returned.
    """
    judged = pages.select(F.col(id_column), url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"))
    nested = nested_rules(rules)

    # Each URL once per key that has a rule at all.
    urls = judged.select("host", "path").where(F.col("host") != "").distinct()
    labels = urls.withColumn("labels", reversed_labels(F.col("host")))
    keyed = labels.select(
        "host", "path", F.explode(F.expr("transform(sequence(1, size(labels)), n -> concat(array_join(slice(labels, 1, n), '.'), '.'))")).alias("key")
    ).join(nested.select("key").distinct(), "key", "left_semi")

    salt = F.pmod(F.xxhash64("host", "path"), F.lit(salts)).cast("int")
    starts = nested.select(
        "key", "path", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"), F.lit(None).cast("string").alias("host"), "open"
    )
    events = starts.unionByName(keyed.withColumn("salt", salt), allowMissingColumns=True)
    sweep = Window.partitionBy("key", "salt").orderBy("path", F.col("host").isNotNull())
    fits = (
        events.withColumn("open", F.last("open", ignorenulls=True).over(sweep.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("host").isNotNull())
        .withColumn("fit", F.expr("try_element_at(filter(open, r -> startswith(path, r.prefix)), -1)"))
        .where(F.col("fit").isNotNull())
        .groupBy("host", "path")
        .agg(
            F.max(
                F.struct(
                    (F.length("fit.host") + F.col("fit.size")).alias("size"),
                    F.length("fit.host").alias("host_size"),
                    F.concat("fit.host", "fit.prefix").alias("rule"),
                    "fit.verdict",
                )
            ).alias("best")
        )
    )
    return judged.join(fits, ["host", "path"], "left").select(
        id_column, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
