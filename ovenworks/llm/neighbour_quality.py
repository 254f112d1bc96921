"""Score the quality of texts by their most similar labelled texts.

A text's terms are pairs of neighbouring characters, with capitals, digits and foreign bytes taken
as one kind each, foreign letters with what follows them, hashed to a fixed number of terms, and how
many words repeat the one before.  Counts are weighted by inverse document
frequency, and a truncated singular value decomposition of the labelled texts gives the latent
space.  Every document is projected there, its cosines with all labelled vectors are computed
exactly, block by block, and the nearest ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenworks.llm.batches import result_schema, slices, utf8_rows


def _kinds() -> np.ndarray:
    """The kind of each byte: capitals, digits and the two sorts of bytes in other characters share theirs."""
    kind = np.zeros(256, np.int64)
    for c in range(256):
        kind[c] = 1 if 65 <= c <= 90 else 2 if 48 <= c <= 57 else 3 if c >= 0xC0 else 4 if c >= 0x80 else 5 + c
    return np.unique(kind, return_inverse=True)[1]


KIND = _kinds()
KINDS = int(KIND.max()) + 1
#: From these shares on, words that repeat the one before count as a term each, as if it occurred 1000 times.
REPEATS = (0.05, 0.1, 0.2, 0.4)
#: Terms for foreign letters, a power of two.
LETTERS = 1024
TERMS = KINDS * KINDS + LETTERS + len(REPEATS)


def letter_terms(data: np.ndarray) -> np.ndarray:
    """A term for each character beyond ASCII, by the four bytes from its start on: two letters of
    most alphabets, or one ideograph and the start of the next."""
    at = np.flatnonzero(data >= 0xC0)
    padded = np.append(data, np.zeros(3, np.uint8)).astype(np.uint32)
    four = padded[at] << 24 | padded[at + 1] << 16 | padded[at + 2] << 8 | padded[at + 3]
    return (four * np.uint32(0x9E3779B1) >> np.uint32(33 - LETTERS.bit_length())).astype(np.int64)


def term_counts(text: bytes) -> np.ndarray:
    """How often each term occurs, for a text of any length."""
    data = np.frombuffer(text, np.uint8)
    kind = KIND[data]
    counts = np.bincount(kind[:-1] * KINDS + kind[1:], minlength=TERMS) if len(kind) > 1 else np.zeros(TERMS, np.int64)
    if not text.isascii():
        counts[KINDS * KINDS : -len(REPEATS)] = np.bincount(letter_terms(data), minlength=LETTERS)
    words = text.split()
    again = sum(map(eq, words, islice(words, 1, None)))
    counts[-len(REPEATS) :] = [1000 * (again >= max(3, share * len(words))) for share in REPEATS]
    return counts


def unit_rows(x: np.ndarray) -> np.ndarray:
    """Each row at length 1; rows of zeros stay."""
    length = np.linalg.norm(x, axis=1, keepdims=True)
    return np.divide(x, length, out=np.zeros_like(x), where=length > 0)


class QualityModel(NamedTuple):
    """The projection into the latent space, and the labelled vectors there (of unit length)."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def latent(self, counts: np.ndarray) -> np.ndarray:
        return unit_rows(np.log1p(counts, dtype=np.float32) @ self.projection)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 among the votes.  One vote is split as the labels are, so a text
        without terms gets the labelled texts' own share."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        prior = float(self.labels.mean())
        near = self.latent(counts) @ self.vectors.T
        k = min(self.neighbours, near.shape[1])
        chosen = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.clip(np.take_along_axis(near, chosen, axis=1), 0, None).astype(np.float64)
        return np.clip(((weight * self.labels[chosen]).sum(axis=1) + prior) / (weight.sum(axis=1) + 1.0), 0.0, 1.0)


def fit_model(
    counts: np.ndarray, labels: np.ndarray, terms: np.ndarray | None = None, dimensions: int = 32, neighbours: int = 15
) -> QualityModel:
    """Fit the latent space to the labelled texts' counts of ``terms`` (all terms if not given)."""
    if not counts.size:
        return QualityModel(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0), neighbours)
    terms = np.arange(TERMS) if terms is None else terms
    rarity = np.log((1.0 + len(counts)) / (1.0 + (counts > 0).sum(axis=0))).astype(np.float32)
    rows = np.log1p(counts, dtype=np.float32)
    weighted = rows * rarity
    # Rows of unit length, so that long texts don't decide the space alone.
    weighted /= np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)
    _, basis = np.linalg.eigh(weighted.T @ weighted)
    projection = np.zeros((TERMS, min(dimensions, len(terms))), np.float32)
    projection[terms] = rarity[:, None] * basis[:, ::-1][:, : projection.shape[1]]
    vectors = unit_rows(rows @ projection[terms])
    return QualityModel(projection, vectors, labels.astype(np.float64), neighbours)


def labelled_counts(
    documents: DataFrame, labels: DataFrame, label: str, per_label: int, id_column: str, text_column: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Term counts, labels and the terms that occur, of at most ``per_label`` texts of each label,
    chosen by a hash of the id."""
    usable = labels.where(F.col(label).isin(0, 1) & F.col(id_column).isNotNull()).groupBy(id_column).agg(F.min(label).alias("_label"))
    chosen = None
    for value in (0, 1):
        part = usable.where(F.col("_label") == value).orderBy(F.xxhash64(id_column), id_column).limit(per_label)
        chosen = part if chosen is None else chosen.union(part)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            found = [(np.flatnonzero(c), c) for c in map(term_counts, utf8_rows(batch.column(text_column)))]
            terms = pa.array([t.tolist() for t, _ in found], pa.list_(pa.int32()))
            counts = pa.array([c[t].tolist() for t, c in found], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("_label"), terms, counts], names=["label", "terms", "counts"])

    # At most twice per_label ids, so they can be sent to every task.
    texts = documents.select(id_column, text_column).join(F.broadcast(chosen), id_column).dropDuplicates([id_column])
    found = texts.select("_label", text_column).mapInArrow(count, "label int, terms array<int>, counts array<int>").toArrow()
    terms = np.unique(found.column("terms").combine_chunks().flatten().to_numpy())
    counts = np.zeros((found.num_rows, len(terms)), np.uint32)
    for row, own, values in zip(counts, found.column("terms"), found.column("counts")):
        row[np.searchsorted(terms, own.values.to_numpy())] = values.values.to_numpy()
    return counts, found.column("label").to_numpy(), terms


def score_documents(documents: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``score``, from 0 to 1, higher if label 1 is likelier.

    Only the text decides.  Null and empty texts get the labelled texts' share of label 1.
    Repeated rows give repeated results.  Other columns are neither read nor returned.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            texts = utf8_rows(batch.column(text_column))
            scores = [model.score(np.stack([term_counts(t) for t in texts[i : i + 256]])) for i in range(0, len(texts), 256)]
            yield pa.RecordBatch.from_arrays([batch.column(id_column), pa.array(np.concatenate(scores))], names=[id_column, "score"])

    return documents.select(id_column, text_column).mapInArrow(score, result_schema(documents.schema, id_column, "score double"))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    per_label: int = 1500,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit on at most ``per_label`` texts of label 0 and as many of label 1.

    Ids labelled twice count once, with the smaller label; null labels and labels without a
    document are left out.  Without any labelled text, all scores are 0.5.
    """
    return fit_model(*labelled_counts(documents, labels, label, per_label, id_column, text_column))
