"""Rank all documents for each of many short texts by the words they share, exactly.

A document is a sparse vector of the strength of its terms, a query one of their rarity, and the score
their inner product (BM25 in whole numbers).  Each task arranges its documents as a ball tree: every
node has a centroid and a radius, which bound the score of all documents below it.  A query visits the
nodes by their bounds, best first, and stops once no bound reaches the last score that it would
keep.  Bounds are floating-point numbers rounded upwards; scores at the leaves are exact integers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ovenworks.llm.batches import slices, stretches, utf8_rows
from ovenworks.session import work_dir

#: Terms are runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
#: How fast further occurrences of a term stop counting, and how much a text's length matters (of 1).
SATURATION, LENGTH_SHARE = 0.8, 0.9


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


class Counts(NamedTuple):
    """Terms of a vocabulary in some documents: ``size`` of each document (all its terms), then one entry
    for each document and term that it holds, in order."""

    size: np.ndarray
    document: np.ndarray
    term: np.ndarray
    times: np.ndarray


def count_terms(texts: list[bytes], vocabulary: pa.Array) -> Counts:
    found = [terms_of(text) for text in texts]
    size = np.array([len(t) for t in found], np.int64)
    flat = pa.array([t for own in found for t in own], pa.binary())
    place = pc.index_in(flat, value_set=vocabulary)
    known = np.flatnonzero(place.is_valid().to_numpy(zero_copy_only=False))
    term = place.drop_null().to_numpy().astype(np.int64)
    keys, times = np.unique(np.repeat(np.arange(len(size)), size)[known] * len(vocabulary) + term, return_counts=True)
    return Counts(size, keys // len(vocabulary), keys % len(vocabulary), times)


class Corpus(NamedTuple):
    """How many documents have a term, how many terms these have, and how many hold each one."""

    documents: int
    terms: int
    holding: np.ndarray

    def rarity(self) -> np.ndarray:
        """The weight of each term in a query."""
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * df + 1))) for df in self.holding.tolist()], np.int64)

    def strength(self, counts: Counts) -> np.ndarray:
        """The weight of each term in a document, less in long documents."""
        share = round(100 * LENGTH_SHARE)
        norm = 100 - share + share * counts.size * self.documents // self.terms
        return 1_000_000_000 * counts.times // (1000 * counts.times + round(10 * SATURATION) * norm[counts.document])


def corpus_statistics(documents: DataFrame, vocabulary: pa.Array, text_column: str) -> Corpus:
    """Count over all documents.  Each task sends a row for each term of the vocabulary at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # After the vocabulary's terms: documents with a term, and all their terms.
        total = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in slices(batches, text_column):
            counts = count_terms(utf8_rows(batch.column(text_column)), vocabulary)
            total += np.append(np.bincount(counts.term, minlength=len(vocabulary)), [(counts.size > 0).sum(), counts.size.sum()])
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "total"])

    total = np.zeros(len(vocabulary) + 2, np.int64)
    for row in documents.select(text_column).mapInArrow(count, "term bigint, total bigint").groupBy("term").agg(F.sum("total")).collect():
        total[row[0]] = row[1]
    return Corpus(int(total[-2]), int(total[-1]), total[:-2])


class BallTree:
    """Documents under balls.  Node ``i`` has the children ``2 i + 1`` and ``2 i + 2``; the last level holds the leaves.

    Beside its radius, a node knows its ``peak``: how far the documents reach in each term, centroid included.
    A query has few terms, and the radius along these alone is mostly the tighter bound.
    """

    def __init__(self, counts: Counts, strength: np.ndarray, terms: int, leaf: int = 8):
        n = len(counts.size)
        # Documents are split by their place along a few random directions; any split gives right results.
        signs = np.random.default_rng(0).choice([-1.0, 1.0], (8, terms))
        places = np.stack([np.bincount(counts.document, strength * s[counts.term], n) for s in signs])
        depth = max(0, math.ceil(math.log2(max(1, n / leaf))))
        self.order, edges = np.arange(n), np.array([0, n])
        for _ in range(depth):
            middles = (edges[:-1] + edges[1:]) // 2
            for low, middle, high in zip(edges.tolist(), middles.tolist(), edges[1:].tolist()):
                if high - low > 1:
                    along = places[:, self.order[low:high]]
                    widest = along[np.argmax(np.ptp(along, axis=1))]
                    self.order[low:high] = self.order[low:high][np.argpartition(widest, middle - low)]
            edges = np.sort(np.concatenate([edges, middles]))
        self.depth, self.edges, leaves = depth, edges, len(edges) - 1

        # Entries in the tree's order of documents.
        place = np.empty(n, np.int64)
        place[self.order] = np.arange(n)
        by = np.argsort(place[counts.document], kind="stable")
        row, self.term, self.strength = place[counts.document][by], counts.term[by], strength[by]
        self.begin = np.searchsorted(row, np.arange(n + 1))

        self.centroid, self.peak = np.zeros((2, 2 * leaves - 1, terms), np.float32)
        self.radius = np.zeros(2 * leaves - 1)
        leaf_of = np.repeat(np.arange(leaves), np.diff(edges))
        cell = leaf_of[row] * terms + self.term
        total = np.bincount(cell, self.strength, leaves * terms).reshape(leaves, terms)
        np.maximum.at(self.peak[leaves - 1 :].reshape(-1), cell, self.strength.astype(np.float32))
        size, square = np.diff(edges), np.bincount(row, self.strength.astype(float) ** 2, n)
        for up in range(depth + 1):
            first = (leaves >> up) - 1
            level = slice(first, 2 * first + 1)
            if up:
                total, size = total[::2] + total[1::2], size[::2] + size[1::2]
                self.peak[level] = np.maximum(self.peak[2 * first + 1 : 4 * first + 3 : 2], self.peak[2 * first + 2 : 4 * first + 3 : 2])
            self.centroid[level] = total / np.maximum(size, 1)[:, None]
            node = first + (leaf_of >> up)
            across = np.bincount(row, self.strength * self.centroid[node[row], self.term].astype(float), n)
            distance = square - 2 * across + np.einsum("nt,nt->n", self.centroid[level], self.centroid[level], dtype=float)[node - first]
            # Rounding can make a squared distance too small, by far less than this share.
            np.maximum.at(self.radius, node, np.sqrt(np.maximum(distance, 0) + 1e-9 * (square + 1)))

    def search(self, terms: np.ndarray, rarity: np.ndarray, least: int, keep: Callable[[np.ndarray, np.ndarray], int]) -> int:
        """Pass on documents with their scores, all that may matter; ``keep`` returns the score that further
        ones must reach.  Returns how many leaves were visited."""
        query = rarity[terms].astype(float)
        norm = math.sqrt(query @ query)
        nodes, bounds = np.zeros(1, np.int64), np.full(1, np.inf)
        for _ in range(self.depth):
            nodes = (2 * nodes[:, None] + [1, 2]).ravel()
            ball = self.centroid[nodes[:, None], terms] @ query + norm * self.radius[nodes]
            # Upwards by more than single precision can lose.
            bounds = np.minimum(ball, self.peak[nodes[:, None], terms] @ query) * (1 + 1e-5) + 1
            nodes, bounds = nodes[bounds >= least], bounds[bounds >= least]
        weight = np.zeros(len(rarity), np.int64)
        weight[terms] = rarity[terms]
        best_first = np.argsort(-bounds)
        leaves, bounds = nodes[best_first] - (len(self.edges) - 2), bounds[best_first]
        visited, some = 0, 4
        while visited < len(leaves) and bounds[visited] >= least:
            own = leaves[visited : visited + some][bounds[visited : visited + some] >= least]
            visited, some = visited + len(own), 2 * some
            rows = stretches(self.edges[own], self.edges[own + 1])
            size = self.begin[rows + 1] - self.begin[rows]
            entries = stretches(self.begin[rows], self.begin[rows + 1])
            total = np.append(0, np.cumsum(weight[self.term[entries]] * self.strength[entries]))
            ends = np.cumsum(size)
            scores = total[ends] - total[ends - size]
            good = scores >= least
            if good.any():
                least = keep(self.order[rows[good]], scores[good])
        return visited


class Queries(NamedTuple):
    """Texts to search for: their ids, and the numbers of their distinct terms in the vocabulary."""

    ids: pa.Array
    terms: list[np.ndarray]
    vocabulary: pa.Array


def read_queries(rows: pa.Table) -> Queries:
    """Rows with one id make up one text."""
    ids = rows.column(0).combine_chunks().dictionary_encode(null_encoding="encode")
    texts = utf8_rows(rows.column(1).combine_chunks())
    held: list[set[bytes]] = [set() for _ in range(len(ids.dictionary))]
    for place, text in zip(ids.indices.to_pylist(), texts):
        held[place].update(terms_of(text))
    vocabulary = sorted(set().union(*held))
    number = {term: i for i, term in enumerate(vocabulary)}
    terms = [np.array(sorted(number[t] for t in own), np.int64) for own in held]
    return Queries(ids.dictionary, terms, pa.array(vocabulary, pa.binary()))


def best_of_each_task(
    documents: DataFrame, queries: Queries, corpus: Corpus, schema: T.StructType, top: int, id_column: str, text_column: str, together: int
) -> DataFrame:
    """The ``top`` documents of each task for each query, with their scores."""
    rarity = corpus.rarity()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, bool, Any]]] = [[] for _ in queries.terms]
        for ids, counts in trees(batches):
            tree = BallTree(counts, corpus.strength(counts), len(rarity))
            for own, terms in zip(best, queries.terms):

                def keep(rows: np.ndarray, scores: np.ndarray) -> int:
                    own.extend((-score, ids[row] is None, ids[row]) for row, score in zip(rows.tolist(), scores.tolist()))
                    own.sort(key=lambda found: found if found[2] is not None else found[:2])
                    del own[top:]
                    return -own[-1][0] if len(own) == top else 1

                tree.search(terms, rarity, -own[-1][0] if len(own) == top else 1, keep)
        query = np.repeat(np.arange(len(best)), [len(b) for b in best])
        found = [f for own in best for f in own]
        yield pa.RecordBatch.from_arrays(
            [
                queries.ids.take(pa.array(query)),
                pa.array([f[2] for f in found], id_type),
                pa.array([-f[0] for f in found], pa.int64()),
            ],
            names=schema.names,
        )

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, Counts]]:
        """Some thousand documents at a time, fewer if they are long."""
        ids: list = []
        parts: list[Counts] = []
        for batch in slices(batches, text_column):
            parts.append(count_terms(utf8_rows(batch.column(text_column)), queries.vocabulary))
            ids += batch.column(id_column).to_pylist()
            if len(ids) >= together or sum(len(p.term) for p in parts) >= 500 * together:
                yield ids, merged(parts)
                ids, parts = [], []
        if ids:
            yield ids, merged(parts)

    id_type = to_arrow_type(schema[1].dataType)
    return documents.select(id_column, text_column).mapInArrow(find, schema)


def merged(parts: list[Counts]) -> Counts:
    """One after another."""
    before = np.cumsum([0, *(len(p.size) for p in parts)])
    shifted = [p._replace(document=p.document + n) for p, n in zip(parts, before.tolist())]
    return Counts(*(np.concatenate(column) for column in zip(*shifted)))


def rank_documents(
    documents: DataFrame,
    queries: DataFrame,
    top: int = 10,
    query_id: str = "item_id",
    query_text: str = "text",
    id_column: str = "doc_id",
    text_column: str = "text",
    block_chars: int = 1 << 20,
    together: int = 4096,
) -> DataFrame:
    """For each query its ``top`` documents: the query's id, ``rank`` from 1, the document's id and ``score``.

    Only documents with a score above 0 are listed.  Equal scores go by ascending id, null ids last.  Query
    rows with one id (or without an id) count as one text.  Null texts are empty; a query without terms
    finds nothing, and neither does any query in an empty table.  Repeated document rows are ranked
    one by one.  Other columns are neither read nor returned.

    Queries are searched in blocks of about ``block_chars`` characters, one pass over the documents each, so that
    no task holds more of them.
    """
    score = T.StructField("score", T.LongType())
    schema = T.StructType([queries.schema[query_id], documents.schema[id_column], score])
    asked = queries.select(query_id, query_text)
    chars = asked.agg(F.sum(F.length(query_text))).first()[0] or 0
    blocks, folder, found = -(-chars // block_chars) or 1, None, None
    for block in range(blocks):
        rows = asked if blocks == 1 else asked.where(F.pmod(F.xxhash64(query_id), F.lit(blocks)) == block)
        own = read_queries(rows.toArrow())
        corpus = corpus_statistics(documents, own.vocabulary, text_column)
        part = documents.sparkSession.createDataFrame([], schema)
        if corpus.documents and len(own.vocabulary):
            part = best_of_each_task(documents, own, corpus, schema, top, id_column, text_column, together)
        if blocks > 1:
            # Written at once, so that the plan needn't hold all blocks.
            folder = folder or work_dir(documents.sparkSession, "lexical_search")
            part.write.parquet(f"{folder}/block={block}")
        else:
            found = part
    found = found if blocks == 1 else documents.sparkSession.read.schema(schema).parquet(f"{folder}/*")
    best_first = Window.partitionBy(query_id).orderBy(F.desc("score"), F.asc_nulls_last(id_column))
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    return ranked.select(query_id, "rank", id_column, "score")
