"""Find documents that hold benchmark items, in one piece or with their passages reordered.

Greedy string tiling: runs of words that a document and an item share are marked, longest first,
and no word is marked twice.  The share of the item's words that end up marked is its coverage.
Shared runs are located by rolling Karp-Rabin hashes of ``least_run`` words, over all documents of
a batch at once; only documents with such a seed are tiled.

The benchmark is taken in blocks of bounded size, each sent to every task once.  What a block yields is
written to the shared checkpoint folder before the driver fetches the next one, so neither its memory
nor the work of a single task grows with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenworks.llm.batches import result_schema, slices, stretches, utf8_rows
from ovenworks.llm.licenses import WORD_BYTES
from ovenworks.session import checkpoint_root

BASE = np.uint64(0x9E3779B97F4A7C15)
BREAK = b"\xff"  # never part of UTF-8


def window_hashes(tokens: np.ndarray, size: int) -> np.ndarray:
    """The Karp-Rabin hash of each run of ``size`` tokens."""
    count = len(tokens) - size + 1
    total = np.zeros(max(0, count), np.uint64)
    with np.errstate(over="ignore"):
        for i in range(size if count > 0 else 0):
            total = total * BASE + tokens[i : i + count]
    return total


def tile(matches: list[tuple[int, int, int]], least_run: int) -> list[tuple[int, int, int]]:
    """Non-overlapping tiles from common runs ``(document start, item start, words)``, longest first.

    A run that meets marked words is cut down to what is unmarked and waits for its turn again.
    """
    heap = [(-length, p, q) for p, q, length in matches]
    heap.sort()
    in_text: set[int] = set()
    in_item: set[int] = set()
    tiles = []
    while heap:
        length, p, q = heappop(heap)
        free, run, whole = [], 0, True
        for i in range(-length):
            if p + i in in_text or q + i in in_item:
                free.append((i - run, run))
                run, whole = 0, False
            else:
                run += 1
        if whole:
            tiles.append((p, q, -length))
            in_text.update(range(p, p - length))
            in_item.update(range(q, q - length))
            continue
        for at, size in [*free, (-length - run, run)]:
            if size >= least_run:
                heappush(heap, (-size, p + at, q + at))
    return tiles


class Tiler:
    """Seeds of a block of benchmark items: the hash of each run of ``least_run`` words, in order, with
    the item it is from and its place there."""

    def __init__(self, items: list[tuple], least_run: int):
        self.least_run = least_run
        self.ids = [i for i, _ in items]
        self.sizes, self.numbers, hashes = [], {}, []
        for _, text in items:
            words = (text or "").encode().translate(WORD_BYTES).split()
            self.sizes.append(len(words))
            tokens = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.uint64)
            hashes.append(window_hashes(tokens, least_run))
        counts = np.array([len(h) for h in hashes], np.int64)
        every = np.concatenate([np.zeros(0, np.uint64), *hashes])
        order = np.argsort(every, kind="stable")
        self.hashes = every[order]
        self.item = np.repeat(np.arange(len(items)), counts)[order]
        self.place = stretches(np.zeros_like(counts), counts)[order]

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """``(text, item, marked words, tiles)`` for each pair that shares a run."""
        words = (b" " + BREAK + b" ").join(texts).translate(WORD_BYTES).split()
        size = self.least_run
        count = len(words) - size + 1
        if count <= 0 or not len(self.hashes):
            return
        tokens = np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint64, len(words))
        # Runs of known words only: others can't be shared.
        known = np.cumsum(tokens == 0)
        at = np.flatnonzero(known[size - 1 :] == np.concatenate([[0], known[: count - 1]]))
        hashes = window_hashes(tokens, size)[at]
        first, last = (np.searchsorted(self.hashes, hashes, side) for side in ("left", "right"))
        seed = stretches(first, last)
        if not len(seed):
            return
        breaks = np.flatnonzero(np.fromiter((w == BREAK for w in words), bool, len(words)))
        p = np.repeat(at, last - first)
        text, item, shift = np.searchsorted(breaks, p), self.item[seed], p - self.place[seed]
        order = np.lexsort((p, shift, item, text))
        p, text, item, shift = p[order], text[order], item[order], shift[order]
        # Seeds that follow each other in the text and in the item are one longer run.
        joined = (np.diff(p) == 1) & (np.diff(shift) == 0) & (np.diff(item) == 0) & (np.diff(text) == 0)
        start = np.flatnonzero(np.concatenate([[True], ~joined]))
        length = np.diff(np.append(start, len(p))) + size - 1
        runs = zip(text[start].tolist(), item[start].tolist(), p[start].tolist(), (p - shift)[start].tolist(), length.tolist())
        for (t, k), matches in groupby(runs, key=lambda run: run[:2]):
            tiles = tile([run[2:] for run in matches], size)
            yield t, k, sum(n for _, _, n in tiles), len(tiles)


def benchmark_blocks(
    benchmark: DataFrame, id_column: str, text_column: str, block_chars: int
) -> Iterator[tuple[list[tuple], bool]]:
    """The items, each once, in blocks of about ``block_chars`` characters of text, and whether more follow."""
    items = benchmark.select(id_column, text_column).distinct()
    blocks = 1 + int(items.agg(F.sum(F.length(text_column))).first()[0] or 0) // block_chars
    part = F.pmod(F.xxhash64(id_column, text_column), F.lit(blocks))
    for n in range(blocks):
        yield [tuple(r) for r in items.where(part == n).collect()], n + 1 < blocks


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    least_run: int = 5,
    least_coverage: float = 0.5,
    block_chars: int = 16 << 20,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """One row for each document and benchmark item of which the document holds ``least_coverage``
    or more: both ids, ``coverage``, ``marked_words`` and ``tiles`` (in how many pieces).

    Words are compared in lower case without punctuation.  Items of fewer than ``least_run`` words
    can't be told from chance and are never reported; null and empty texts hold nothing.  Repeated
    documents give repeated results; an item repeated with the same id and text counts once.  Other columns are neither read nor returned.
    """
    item_type = benchmark.schema[item_column].dataType.simpleString()
    schema = result_schema(
        documents.schema, id_column, f"{item_column} {item_type}, coverage double, marked_words int, tiles int"
    )

    def overlap(items: list[tuple]):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tiler = Tiler(items, least_run)
            for batch in slices(batches, text_column):
                rows = [
                    (text, tiler.ids[k], marked / tiler.sizes[k], marked, tiles)
                    for text, k, marked, tiles in tiler.search(utf8_rows(batch.column(text_column)))
                    if marked >= least_coverage * tiler.sizes[k]
                ]
                if rows:
                    text, item, coverage, marked, tiles = map(list, zip(*rows))
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(id_column).take(pa.array(text)),
                            pa.array(item),
                            pa.array(coverage),
                            pa.array(marked, pa.int32()),
                            pa.array(tiles, pa.int32()),
                        ],
                        names=schema.names,
                    )

        return search

    checkpoint_root(documents.sparkSession)
    texts = documents.select(id_column, text_column)
    found = None
    for items, more in benchmark_blocks(benchmark, item_column, text_column, block_chars):
        part = texts.mapInArrow(overlap(items), schema)
        if more:
            part = part.checkpoint()
        found = part if found is None else found.union(part)
    return found


def without_benchmark(
    documents: DataFrame,
    benchmark: DataFrame,
    least_run: int = 5,
    least_coverage: float = 0.5,
    block_chars: int = 16 << 20,
    item_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """The documents that ``benchmark_overlap`` would not report, with all their columns."""

    def clean(items: list[tuple]):
        def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tiler = Tiler(items, least_run)
            for batch in slices(batches, text_column):
                keep = np.ones(batch.num_rows, bool)
                for text, k, marked, _ in tiler.search(utf8_rows(batch.column(text_column))):
                    keep[text] &= marked < least_coverage * tiler.sizes[k]
                yield batch.filter(pa.array(keep))

        return drop

    checkpoint_root(documents.sparkSession)
    for items, more in benchmark_blocks(benchmark, item_column, text_column, block_chars):
        documents = documents.mapInArrow(clean(items), documents.schema)
        if more:
            documents = documents.checkpoint()
    return documents
