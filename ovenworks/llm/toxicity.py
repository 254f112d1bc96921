"""Score the toxicity of texts by the parts of their words.

Every word is a bag of character groups, each with its own vector, so that misspelt and inflected
words share most vectors with those that were seen in training.  The vectors of a few neighbouring words
are averaged and go through a linear softmax; vectors and softmax are trained together.  A text is
as toxic as its worst passage, since a few insults in a long text still count.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenworks.llm.batches import result_schema, slices, stretches, utf8_rows

#: ASCII white space and the marks between words separate them; A-Z are lower-cased.
BREAKS = b" \t\n\r\x0b\x0c.,;:!?\"()[]{}<>|/\\"
WORD_BYTES = bytes(32 if c in BREAKS else c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Lengths of the character groups, with a mark at each end of the word.
GROUPS = (3, 4, 5, 6)
#: Vectors that groups share by their hash, a power of two.
BUCKETS = 1 << 17
#: Neighbouring words that are averaged.
PASSAGE = 8


class Bags(NamedTuple):
    """Rows of whole numbers, one row after another: row ``i`` holds ``items[ends[i - 1] : ends[i]]``."""

    items: np.ndarray
    ends: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.ends, prepend=0)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each row the sum of its items' values, which lie along the last axis.  No row is empty."""
        return np.add.reduceat(values[..., self.items], self.ends - self.sizes(), axis=-1)


def word_parts(words: pa.Array) -> Bags:
    """The buckets of each word's character groups; the last one is for the word as a whole."""
    marked = [f"<{w.decode(errors='replace')}>" for w in words.to_pylist()]
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32).astype(np.uint64)
    size = np.array([len(m) for m in marked], np.int64)
    end = np.repeat(np.cumsum(size), size)
    at, code = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
    part, owner = [], []
    word = np.repeat(np.arange(len(size)), size)
    with np.errstate(over="ignore"):
        for length in range(1, max(GROUPS) + 1):
            code = code * np.uint64(0x100000001B3) + np.append(codes[length - 1 :], np.zeros(min(length - 1, len(codes)), np.uint64)) + np.uint64(1)
            if length in GROUPS:
                inside = at + length <= end
                part.append(code[inside] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - BUCKETS.bit_length()))
                owner.append(word[inside])
        power = np.cumprod(np.full(int(size.max(initial=1)), 0x100000001B3, np.uint64))
        whole = np.add.reduceat(codes * power[at - end + size[word]], np.cumsum(size) - size) if len(size) else codes
        part.append(whole * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - BUCKETS.bit_length()))
        owner.append(np.arange(len(size)))
    owner = np.concatenate(owner)
    return Bags(np.concatenate(part).astype(np.int64)[np.argsort(owner, kind="stable")], np.cumsum(np.bincount(owner, minlength=len(size))))


def passages_of(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts of ``sizes`` words, one after another, into passages: where each ends, and its text."""
    count = -(-sizes // PASSAGE)
    text = np.repeat(np.arange(len(sizes)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    return (np.cumsum(sizes) - sizes)[text] + np.minimum((nth + 1) * PASSAGE, sizes[text]), text


class ToxicityModel(NamedTuple):
    """Vectors of the buckets, the softmax over their mean (a column for each class, the bias last), and the
    slope and offset that turn a text's worst passage into its chance."""

    vectors: np.ndarray
    softmax: np.ndarray
    slope: float
    offset: float

    def worst(self, texts: list[bytes]) -> np.ndarray:
        """The log odds of each text's worst passage; those of an empty passage for texts without words."""
        found = [t.translate(WORD_BYTES).split() for t in texts]
        sizes = np.array([len(f) for f in found], np.int64)
        contrast = self.softmax[:, 1] - self.softmax[:, 0]
        odds = np.full(len(texts), -np.inf)
        if sizes.any():
            flat = pa.array([w for own in found for w in own], pa.binary()).dictionary_encode()
            parts = word_parts(flat.dictionary)
            word = flat.indices.to_numpy()
            ends, text = passages_of(sizes)
            begin = np.append(0, ends[:-1])
            total = np.add.reduceat(parts.sums(contrast[:-1] @ self.vectors)[word], begin)
            np.maximum.at(odds, text, total / np.add.reduceat(parts.sizes()[word], begin) + contrast[-1])
        return np.where(sizes > 0, odds, contrast[-1])

    def score(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.worst(texts) + self.offset, -500, 500)))


def fit_model(texts: list[bytes], labels: np.ndarray, dimensions: int = 4, steps: int = 60, rate: float = 0.1, seen_in: int = 3) -> ToxicityModel:
    """Train on texts with labels 0 and 1; each label weighs half.

    At first every passage stands for its text's label.  Then only each text's worst passage does, since the rest of a
    toxic text is like any other.  Character groups in fewer than ``seen_in`` texts keep a vector of zeros: they
    could only be learned by heart.
    """
    rng = np.random.default_rng(0)
    softmax = np.zeros((dimensions + 1, 2), np.float32)
    softmax[:-1] = rng.normal(0, 0.3, (dimensions, 2))
    found = [t.translate(WORD_BYTES).split() for t in texts]
    sizes = np.array([len(f) for f in found], np.int64)
    if len(set(labels.tolist())) < 2 or not sizes.any():
        share = (labels.sum() + 1) / (len(labels) + 2)
        return ToxicityModel(np.zeros((1, BUCKETS)), np.zeros((2, 2)), 0.0, float(np.log(share / (1 - share))))
    flat = pa.array([w for own in found for w in own], pa.binary()).dictionary_encode()
    word, parts, (ends, text) = flat.indices.to_numpy().astype(np.int64), word_parts(flat.dictionary), passages_of(sizes)

    # Groups that occur in too few texts all stand for one without a vector, the last.
    words = len(parts.ends)
    pairs = np.unique(np.repeat(np.arange(len(sizes)), sizes) * words + word)
    texts_with = np.bincount(parts.items, np.repeat(np.bincount(pairs % words, minlength=words), parts.sizes()), BUCKETS)
    known = np.flatnonzero(texts_with >= seen_in)
    number = np.full(BUCKETS, len(known))
    number[known] = np.arange(len(known))
    passages, groups = Bags(word, ends), Bags(number[parts.items], parts.ends)
    begin, size = ends - passages.sizes(), passages.sums(parts.sizes()).astype(np.float32)

    vectors = rng.normal(0, 0.1, (dimensions, len(known) + 1)).astype(np.float32)
    label = labels[text]
    share = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (len(labels) - labels.sum()))
    moments = [np.zeros((2, *x.shape), np.float32) for x in (vectors, softmax)]
    for step in range(1, steps + 1):
        vectors[:, -1] = 0
        mean = np.append(passages.sums(groups.sums(vectors)) / size, np.ones((1, len(ends)), np.float32), axis=0)
        odds = (softmax[:, 1] - softmax[:, 0]) @ mean
        chosen, weight = np.arange(len(ends)), share[text] / np.bincount(text)[text]
        if step > steps // 3:
            order = np.lexsort((-odds, text))
            chosen = order[np.diff(text[order], prepend=-1) > 0]
            weight = share[text[chosen]]
        chance = 1 / (1 + np.exp(-np.clip(odds[chosen], -50, 50)))
        error = weight * (chance - label[chosen]) * np.array([[-1], [1]])
        # Back to the words of these passages, and to their groups.
        own = stretches(begin[chosen], ends[chosen])
        pulls = (softmax[:-1] @ error / size[chosen]).repeat(ends[chosen] - begin[chosen], axis=1)
        on_words = [np.bincount(word[own], pull, words) for pull in pulls]
        on_groups = [np.bincount(groups.items, pull.repeat(groups.sizes()), len(known) + 1) for pull in on_words]
        slopes = (np.array(on_groups, np.float32) + 1e-6 * vectors, (mean[:, chosen] @ error.T).astype(np.float32))
        for values, moment, slope in zip((vectors, softmax), moments, slopes):
            moment[0] += 0.1 * (slope - moment[0])
            moment[1] += 0.01 * (slope * slope - moment[1])
            values -= rate * moment[0] / (1 - 0.9**step) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-5)
    whole = np.zeros((dimensions, BUCKETS), np.float32)
    whole[:, known] = vectors[:, :-1]
    model = ToxicityModel(whole, softmax, 1.0, 0.0)
    return model._replace(**logistic_line(model.worst(texts), labels))


def logistic_line(x: np.ndarray, labels: np.ndarray) -> dict[str, float]:
    """Slope and offset of the logistic curve that fits labels 0 and 1 at ``x`` best."""
    rows = np.stack([x, np.ones(len(x))], axis=1)
    line = np.zeros(2)
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(rows @ line, -500, 500)))
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, rows.T @ (labels - chance) - 1e-3 * line)
        line = line + step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return {"slope": float(line[0]), "offset": float(line[1])}


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    per_label: int = 500,
    passages: int = 128,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit on at most ``per_label`` texts of label 0 and as many of label 1, chosen by a hash of the id.  Longer
    texts give ``passages`` passages, evenly spread.

    Ids labelled twice count once, with the smaller label; null labels and labels without a
    document are left out.  With texts of one label only, all texts get the same score.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col(id_column).isNotNull()).groupBy(id_column).agg(F.min(label).alias("_label"))
    first = usable.orderBy(F.xxhash64(id_column), id_column)
    chosen = first.where("_label = 0").limit(per_label).union(first.where("_label = 1").limit(per_label))

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            texts = []
            for words in (t.split() for t in utf8_rows(batch.column(text_column))):
                count = -(-len(words) // PASSAGE)
                spread = np.unique(np.linspace(0, count - 1, passages).astype(int)) if count > passages else range(count)
                texts.append(b" ".join(w for n in spread for w in words[n * PASSAGE : (n + 1) * PASSAGE]))
            yield pa.RecordBatch.from_arrays([batch.column("_label"), pa.array(texts, pa.binary())], names=["label", "text"])

    # At most twice per_label ids, so they can be sent to every task.
    texts = documents.select(id_column, text_column).join(F.broadcast(chosen), id_column).dropDuplicates([id_column])
    rows = texts.select("_label", text_column).mapInArrow(shorten, "label int, text binary").toArrow().sort_by([("label", "ascending"), ("text", "ascending")])
    return fit_model(rows.column("text").to_pylist(), rows.column("label").to_numpy())


def score_documents(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``score``, from 0 to 1, higher if the text is likelier toxic.

    Only the text decides.  Null texts, empty ones and those without words get one score, that of a passage
    that tells nothing.  Repeated rows give repeated results.  Other columns are neither read nor returned.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            scores = pa.array(model.score(utf8_rows(batch.column(text_column))))
            yield pa.RecordBatch.from_arrays([batch.column(id_column), scores], names=[id_column, "score"])

    return documents.select(id_column, text_column).mapInArrow(score, result_schema(documents.schema, id_column, "score double"))
