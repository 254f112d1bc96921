"""Near-duplicate groups by SimHash, found by meeting in the middle.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of all word shingles.
If two fingerprints differ in at most ``d`` bits, some number lies within ``d / 2`` bits of both.
So every distinct fingerprint emits all numbers within ``d / 2`` bits of it, equal numbers meet in
a shuffle, and neighbours there are linked.  A number has a bounded set of fingerprints around it,
so no copy-rich text makes a large group, and no pair is missed.

Groups are the connected parts of these links.  They are found by turns of "large star" and "small
star" steps, which hang every node onto the smallest one in reach; rounds grow with the logarithm
of a part's width.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenworks.llm.batches import result_schema, slices, utf8_rows
from ovenworks.session import checkpoint_root

ASCII_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def simhash(text: bytes, shingle: int, seed: int = 42) -> int:
    """The fingerprint of a UTF-8 text, as an unsigned number; 0 for a text without words."""
    words = text.translate(ASCII_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, seed)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps[: len(words) - shingle] + 1).tolist()]
    ends = [*gaps[shingle - 1 :].tolist(), len(joined)]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], seed) for a, b in zip(starts, ends)]), np.uint8).reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[at : at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(starts)).tobytes(), "big")


def fingerprint_documents(documents: DataFrame, shingle: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``fingerprint`` (its 64 bits as a signed number) of every document, with its id."""

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            bits = np.array([simhash(t, shingle) for t in utf8_rows(batch.column(text_column))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(id_column), pa.array(bits.view(np.int64))], names=[id_column, "fingerprint"])

    return documents.select(id_column, text_column).mapInArrow(
        fingerprint, result_schema(documents.schema, id_column, "fingerprint bigint")
    )


def flips(bits: int) -> list[int]:
    """Signed 64-bit masks with at most ``bits`` bits set."""
    masks = [sum(1 << i for i in chosen) for n in range(bits + 1) for chosen in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links between distinct fingerprints that connect all those differing in ``max_bits`` bits or fewer.

    ``max_bits`` must be even: then all fingerprints around one number are within ``max_bits`` of
    each other, and linking each to the next connects them all.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    masks = F.array(*(F.lit(m).cast("bigint") for m in flips(max_bits // 2)))
    around = fingerprints.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("middle")
    )
    before = F.lag("fingerprint").over(Window.partitionBy("middle").orderBy("fingerprint"))
    return (
        around.withColumn("other", before)
        .where(F.col("other").isNotNull() & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_bits))
        .select(F.col("fingerprint").alias("a"), F.col("other").alias("b"))
        .distinct()
    )


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``: the smallest node connected to it.

    Runs until the links no longer change.  Each round is checkpointed to the session's shared
    checkpoint folder, so a lost executor costs no more than the current round.
    """
    checkpoint_root(links.sparkSession)

    def least_neighbours(both: DataFrame) -> DataFrame:
        return both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))

    def large_star(edges: DataFrame) -> DataFrame:
        both = edges.union(edges.select("b", "a"))
        return (
            both.join(least_neighbours(both), "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        ).where("a != b").distinct()

    def small_star(edges: DataFrame) -> DataFrame:
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = least_neighbours(down)
        hung = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return hung.union(least.toDF("a", "b")).where("a != b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = state(edges)
    while before[0]:
        edges = small_star(large_star(edges)).checkpoint()
        now = state(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicate_groups(
    documents: DataFrame, shingle: int = 3, max_bits: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id among all documents that links lead to, its own included.

    Documents link if their fingerprints differ in ``max_bits`` bits or fewer.  Null and empty
    texts have fingerprint zero and link like others.  Null ids take part but are never the
    smallest, unless a group has no other.  Repeated rows give repeated results.  Other columns
    are neither read nor returned.
    """
    checkpoint_root(documents.sparkSession)
    marked = fingerprint_documents(documents, shingle, id_column, text_column).checkpoint()
    classes = marked.groupBy("fingerprint").agg(F.min(id_column).alias("_least")).checkpoint()
    roots = smallest_reachable(near_links(classes, max_bits))
    grouped = classes.join(roots, classes.fingerprint == roots.node, "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("_group"), "_least"
    )
    named = grouped.groupBy("_group").agg(F.min("_least").alias("component_id"))
    components = grouped.join(named, "_group").select("fingerprint", "component_id")
    return marked.join(components, "fingerprint").select(
        id_column, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(
    documents: DataFrame, shingle: int = 3, max_bits: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One document of each near-duplicate group, with all its columns: that with the smallest id.

    Documents are told apart by id and text, so an id may stand for several texts.  Those without an
    id give way to those with one.  Of rows repeated with the same id and text, one stays.
    """
    key = F.struct(F.col(id_column).isNull(), F.col(id_column), F.xxhash64(text_column)).alias("key")
    groups = near_duplicate_groups(documents.select(key, text_column), shingle, max_bits, "key", text_column)
    chosen = groups.where("key = component_id").select("key").distinct()
    # Whole rows as one column, whose fields can't clash with the key.
    rows = documents.select(key, F.struct("*").alias("row"))
    return rows.join(chosen, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
