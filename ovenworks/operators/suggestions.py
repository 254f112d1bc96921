"""Which catalogue product an unknown product id was probably meant to be.

Texts that differ by at most ``k`` edits share one of ``k + 1`` parts of the other, moved by at most ``k``
places.  An index of the parts finds every such pair with one equi-join, so no text is compared with
the whole catalogue; the edit distance then decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenworks.functions.text import normalize_text


def similar_pairs(texts: DataFrame, candidates: DataFrame, max_edits: int = 2) -> DataFrame:
    """``text, candidate, edits`` for all pairs at most ``max_edits`` insertions, deletions and replacements of
    a character apart.  Both inputs have one column, without repeats and nulls."""
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    k = max_edits
    # Part number i of a text of n characters begins after i n / (k + 1) of them.
    numbered = candidates.toDF("candidate").withColumn("n", F.char_length("candidate"))
    parts = numbered.select(
        "candidate", "n", F.explode(F.sequence(F.lit(0), F.lit(k))).alias("part")
    ).withColumn("begin", F.expr(f"cast(part * n div {k + 1} AS int)"))
    index = parts.select(
        "candidate", "n", "part", F.expr(f"xxhash64(substring(candidate, begin + 1, cast((part + 1) * n div {k + 1} AS int) - begin))").alias("code")
    )
    lengths = F.expr(f"explode(sequence(greatest(0, char_length(text) - {k}), char_length(text) + {k}))").alias("n")
    places = (
        texts.toDF("text")
        .select("text", lengths)
        .select("text", "n", F.explode(F.sequence(F.lit(0), F.lit(k))).alias("part"))
        .withColumn("begin", F.expr(f"cast(part * n div {k + 1} AS int)"))
        .withColumn("size", F.expr(f"cast((part + 1) * n div {k + 1} AS int) - begin"))
        .withColumn("at", F.explode(F.sequence(F.col("begin") - k, F.col("begin") + k)))
        .where("at >= 0 AND at + size <= char_length(text)")
        .select("text", "n", "part", F.expr("xxhash64(substring(text, at + 1, size))").alias("code"))
        .distinct()
    )
    pairs = places.join(index, ["n", "part", "code"]).select("text", "candidate").distinct()
    return pairs.withColumn("edits", F.levenshtein("text", "candidate", k)).where("edits >= 0")


def product_suggestions(unknown_ids: DataFrame, raw_products: DataFrame, max_edits: int = 2) -> DataFrame:
    """Per unknown product id with its number of ``lines``: the nearest ids in the raw catalogue (``suggestions``,
    in order) and how many ``edits`` away they are.

    Products that cleaning rejects are suggested too; an id that is right but has no clean product is 0
    edits away.  Without an id within ``max_edits``, ``suggestions`` is empty and ``edits`` null.
    """
    catalogue = raw_products.select(normalize_text("pizza_id").alias("pizza_id")).dropna().distinct()
    near = similar_pairs(unknown_ids.select("pizza_id"), catalogue, max_edits)
    nearest = near.groupBy(F.col("text").alias("pizza_id"), "edits").agg(F.array_sort(F.collect_set("candidate")).alias("suggestions"))
    best = nearest.groupBy("pizza_id").agg(F.min(F.struct("edits", "suggestions")).alias("best"))
    return unknown_ids.join(best, "pizza_id", "left").select(
        "pizza_id",
        "lines",
        F.coalesce("best.suggestions", F.array().cast("array<string>")).alias("suggestions"),
        F.col("best.edits").alias("edits"),
    )
