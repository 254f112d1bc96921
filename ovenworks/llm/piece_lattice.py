"""Sampled segmentations into the pieces of a SentencePiece model, and their lossless decoding.

All ways to cut a word into pieces form a lattice.  Forward filtering sums the weight of every
path up to each position; backward sampling then draws one path, piece by piece, in proportion to
its weight.  The draws are a hash of the row's key, the word's place and the step, so a row gets
the same segmentation on any cluster, in any batch, after any retry.

Pieces never go on after a word's end, so a text's lattice falls apart into words, each with all the
spaces before it, and each distinct word of a batch is filtered once.  Words are taken in blocks of a
fixed number of characters, and longer words in parts, so that memory doesn't grow with the text.
Characters without a piece become their UTF-8
bytes.  Decoding joins the pieces' bytes, which gives back every text exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from ovenworks.llm.batches import result_schema, slices, stretches, utf8_rows

SPACE_MARK = "▁"
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
#: Characters whose lattice is held at once.
BLOCK = 1 << 17


class Pieces(NamedTuple):
    """The ordinary pieces of a model with their log weights, and the ids of its 256 byte pieces."""

    ids: list[int]
    texts: list[str]
    weights: list[float]
    byte_ids: list[int]


def read_pieces(model_file: str) -> Pieces:
    """Read a model with byte pieces, and without pieces that go on after a word's end.

    A unigram model's scores are log probabilities.  The scores of a merge-based model are ranks;
    these become weights by Zipf's law, one over the rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids, texts, scores, byte_ids = [], [], [], []
    for i in range(model.get_piece_size()):
        if model.is_byte(i):
            byte_ids.append(i)
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            text = model.id_to_piece(i).replace(SPACE_MARK, " ")
            if " " in text.lstrip(" "):
                raise ValueError(f"{model_file} has pieces that go on after a word's end, such as {text!r}")
            if text:
                ids.append(i)
                texts.append(text)
                scores.append(model.get_score(i))
    if len(byte_ids) != 256:
        raise ValueError(f"{model_file} has no byte pieces, so some texts could not be decoded")
    scores = np.array(scores)
    weights = -np.log(2.0 - scores) if (scores == np.floor(scores)).all() else scores
    return Pieces(ids, texts, weights.tolist(), byte_ids)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chances(keys: np.ndarray, steps: np.ndarray | int) -> np.ndarray:
    """A draw below 1 for each key and step."""
    with np.errstate(over="ignore"):
        drawn = mixed(keys + np.asarray(steps, np.uint64) * GOLDEN) >> np.uint64(41)
    return np.minimum(drawn.astype(np.float32) * np.float32(2.0**-23), np.float32(1 - 2.0**-22))


class Trie:
    """Pieces by their characters, as a hash table that takes many steps at once."""

    SPREAD = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, texts: list[str]):
        letters = sorted({ord(c) for t in texts for c in t})
        self.letter_of = np.zeros(0x110000, np.int32)  # 0: in no piece
        self.letter_of[letters] = np.arange(1, len(letters) + 1)
        number = {chr(c): i + 1 for i, c in enumerate(letters)}
        self.width = len(letters) + 1
        children: dict[int, int] = {}
        ends = {}
        for piece, text in enumerate(texts):
            node = 0
            for c in text:
                node = children.setdefault(node * self.width + number[c], len(children) + 1)
            ends[node] = piece
        self.piece_at = np.full(len(children) + 1, -1, np.int32)
        self.piece_at[list(ends)] = list(ends.values())

        self.first = np.array([0, *(children.get(n, 0) for n in range(1, self.width))], np.int32)

        keys = np.array(list(children), np.int64)
        size = 1 << (4 * len(keys)).bit_length()
        self.shift, self.mask = np.uint64(65 - size.bit_length()), size - 1
        self.keys, self.child = np.full(size, -1, np.int64), np.zeros(size, np.int32)
        slot, left = self.slot(keys), np.arange(len(keys))
        while len(left):
            free = left[self.keys[slot[left]] < 0]
            free = free[np.unique(slot[free], return_index=True)[1]]
            self.keys[slot[free]], self.child[slot[free]] = keys[free], free + 1
            left = np.setdiff1d(left, free, assume_unique=True)
            slot[left] = (slot[left] + 1) & self.mask

    def slot(self, keys: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return ((keys.astype(np.uint64) * self.SPREAD) >> self.shift).astype(np.int64)

    def step(self, nodes: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The node that each letter leads to; 0 if there is none."""
        keys = nodes * np.int64(self.width) + letters
        slot = self.slot(keys)
        found = self.keys[slot]
        reached = np.where(found == keys, self.child[slot], 0)
        left = np.flatnonzero((found != keys) & (found >= 0))
        while len(left):
            slot[left] = (slot[left] + 1) & self.mask
            found = self.keys[slot[left]]
            hit = found == keys[left]
            reached[left[hit]] = self.child[slot[left[hit]]]
            left = left[~hit & (found >= 0)]
        return reached


class Lattice:
    """Draws segmentations.  ``sharpness`` multiplies log weights: high values favour the best path."""

    def __init__(self, pieces: Pieces, sharpness: float = 1.0):
        self.trie = Trie(pieces.texts)
        self.longest = max(map(len, pieces.texts))
        self.weights = np.exp(np.array(pieces.weights) * sharpness).astype(np.float32)
        self.byte_weight = float(self.weights.min()) / 2
        self.ids = np.array(pieces.ids, np.int32)
        self.byte_ids = np.array(pieces.byte_ids, np.int32)
        self.top = int(max(self.ids.max(), self.byte_ids.max())) + 1
        self.bytes_of: list[bytes] = [b""] * self.top
        for i, text in zip(pieces.ids, pieces.texts):
            self.bytes_of[i] = text.encode()
        for value, i in enumerate(pieces.byte_ids):
            self.bytes_of[i] = bytes([value])

    def arcs(self, codes: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weight and id of the piece of each length that ends at each character.  Characters
        without a piece get one with an id from ``top`` on, plus their code point."""
        letters = self.trie.letter_of[codes]
        letters[heads] = 0
        at, node, found = np.arange(len(codes)), self.trie.first[letters], []
        while True:
            at, node = at[node > 0], node[node > 0]
            own = self.trie.piece_at[node]
            whole = np.flatnonzero(own >= 0)
            found.append((at[whole], own[whole]))
            at = at + 1
            if len(at) and at[-1] == len(codes):
                at, node = at[:-1], node[:-1]
            if not len(at):
                break
            node = self.trie.step(node, letters[at])
        weight = np.zeros((len(codes), len(found)), np.float32)
        piece = np.zeros((len(codes), len(found)), np.int32)
        for size, (at, own) in enumerate(found):
            weight[at, size] = self.weights[own]
            piece[at, size] = self.ids[own]
        bare = weight[:, 0] == 0
        bare[heads] = False
        rest = codes[bare]
        weight[bare, 0] = self.byte_weight ** (1 + (rest > 0x7F) + (rest > 0x7FF) + (rest > 0xFFFF))
        piece[bare, 0] = self.top + rest
        return weight, piece

    def sample(self, words: str, sizes: np.ndarray, word_of: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a segmentation for each place, which holds word ``word_of[i]`` and has its own key.

        In ``words`` each word, of ``sizes[i]`` characters, begins with a head, where its paths start, and
        the spaces that belong to it.  Returns all pieces in order, and how many each place has.
        """
        codes = np.frombuffer(words.encode("utf-32-le"), np.int32)
        if len(codes) > BLOCK and len(sizes) == 1:
            return self.sample_long(codes, keys)
        heads = np.cumsum(sizes) - sizes
        share, piece = self.arcs(codes, heads)

        # Forward: all words at once, one character further each time.  ``ratio`` holds the paths' weight
        # up to each of the last characters, over that up to the last one, so long words can't underflow.
        # Weights become running shares.
        longest_first = heads[np.argsort(-sizes, kind="stable")]
        reaching = np.searchsorted(np.sort(-sizes), -np.arange(sizes.max() + 1))
        ratio = np.zeros((len(heads), share.shape[1]))
        ratio[:, 0] = 1.0
        for reach in range(1, int(sizes.max())):
            ends = longest_first[: reaching[reach]] + reach
            ratio = ratio[: len(ends)]
            paths = np.cumsum(share[ends] * ratio, axis=1)
            whole = paths[:, -1:]
            share[ends] = paths / whole
            ratio[:, 1:] = ratio[:, :-1] / whole
            ratio[:, 0] = 1.0

        # Backward: draw the last piece of each place, then the one before it.  Equal words go together.
        active = np.argsort(word_of)
        head = heads[word_of[active]]
        at, own = head + sizes[word_of[active]] - 1, keys[active]
        drawn, counts = [], np.zeros(len(word_of), np.int64)
        while len(active):
            counts[active] += 1
            chance = chances(own, len(drawn) + 1)
            size = np.zeros(len(at), np.int64)
            longer = np.flatnonzero(share[at, 0] <= chance)
            while len(longer):
                size[longer] += 1
                longer = longer[share[at[longer], size[longer]] <= chance[longer]]
            drawn.append((active, piece[at, size]))
            at = at - size - 1
            more = at > head
            active, at, head, own = active[more], at[more], head[more], own[more]
        offset = np.cumsum(counts)
        out = np.empty(int(offset[-1]), np.int32)
        for number, (place, ids) in enumerate(drawn, 1):
            out[offset[place] - number] = ids
        return self._with_bytes(out, counts)

    def sample_long(self, codes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for places of one very long word.  The forward pass keeps only what enters each part of the
        word; going back, the parts are filtered again, one at a time."""

        def part(low: int, ratio: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            before = min(low, self.longest)
            found = self.arcs(codes[low - before : low + BLOCK], np.zeros(int(low == before), np.int64))
            share, piece = (np.pad(x[before:], ((0, 0), (0, self.longest)))[:, : self.longest] for x in found)
            for row in share:
                paths = np.cumsum(row * ratio)
                row[:] = paths / paths[-1]
                ratio = np.append(1.0, ratio[:-1] / paths[-1])
            return share, piece, ratio

        entering, lows = [np.append(1.0, np.zeros(self.longest - 1))], range(1, len(codes), BLOCK)
        for low in lows[:-1]:
            entering.append(part(low, entering[-1])[2])
        at, drawn = np.full(len(keys), len(codes) - 1), [[] for _ in keys]
        for low, ratio in zip(reversed(lows), reversed(entering)):
            share, piece, _ = part(low, ratio)
            while len(active := np.flatnonzero(at >= low)):
                row = at[active] - low
                size = (share[row] <= chances(keys[active], [len(drawn[a]) + 1 for a in active])[:, None]).sum(axis=1)
                for a, i in zip(active.tolist(), piece[row, size].tolist()):
                    drawn[a].append(i)
                at[active] -= size + 1
        counts = np.array([len(d) for d in drawn], np.int64)
        return self._with_bytes(np.concatenate([np.array(d[::-1], np.int32) for d in drawn]), counts)

    def _with_bytes(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece as the pieces of their bytes."""
        bare = ids >= self.top
        if not bare.any():
            return ids, counts
        code = ids - self.top
        single = bare & (code < 0x80)
        ids[single] = self.byte_ids[code[single]]
        wide = np.flatnonzero(bare & (code >= 0x80))
        if not len(wide):
            return ids, counts
        spelt = [list(chr(c).encode()) for c in code[wide].tolist()]
        sizes = np.ones(len(ids), np.int64)
        sizes[wide] = [len(s) for s in spelt]
        place = np.repeat(np.arange(len(counts)), counts)
        out = np.repeat(ids, sizes)
        out[np.repeat(bare & (code >= 0x80), sizes)] = self.byte_ids[np.concatenate(spelt)]
        return out, np.bincount(place, weights=sizes, minlength=len(counts)).astype(np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text's UTF-8 bytes; the space put before the first word is left out."""
        parts = (b"".join(map(self.bytes_of.__getitem__, ids[i : i + BLOCK].tolist())) for i in range(0, len(ids), BLOCK))
        return b"".join(parts)[1:]

    def encode(self, texts: pa.Array, keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all texts in order, and how many each text has; empty texts have none."""
        texts = pc.fill_null(texts, "")
        split = pc.split_pattern(texts, " ")
        sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        distinct = split.flatten().dictionary_encode()
        word_of, words = distinct.indices.to_numpy(zero_copy_only=False).astype(np.int64), distinct.dictionary
        row = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)

        # Empty words are spaces that belong to the next word, or to the text's end.
        ends = np.flatnonzero((word_of != pc.index(words, "").as_py()) | (place == sizes[row] - 1))
        spaces = np.diff(ends, prepend=-1)
        keep = (pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0)[row[ends]]
        if not keep.any():
            return np.zeros(0, np.int32), np.zeros(len(sizes), np.int64)
        ends, spaces = ends[keep], spaces[keep]
        row, place = row[ends], place[ends]
        distinct = pa.array(spaces * len(words) + word_of[ends]).dictionary_encode()
        before, word = np.divmod(distinct.dictionary.to_numpy(), len(words))
        spaced = pc.binary_join_element_wise(pc.binary_repeat(" ", before + 1), words.take(pa.array(word)), "")
        with np.errstate(over="ignore"):
            own = mixed(np.array(keys, np.uint64)[row] + place.astype(np.uint64) * GOLDEN)
        sizes_of, word_of = pc.utf8_length(spaced).to_numpy().astype(np.int64), distinct.indices.to_numpy()

        # Block by block, each with all places of its words.
        block = (np.cumsum(sizes_of) - 1) // BLOCK
        alone = sizes_of > BLOCK
        cuts = np.flatnonzero((np.diff(block, prepend=-1) > 0) | alone | np.append(False, alone[:-1]))
        by_word = np.argsort(word_of, kind="stable")
        first = np.searchsorted(word_of[by_word], np.append(cuts, len(sizes_of)))
        counts, drawn = np.zeros(len(word_of), np.int64), []
        for low, high, begin, end in zip(cuts.tolist(), [*cuts[1:].tolist(), len(sizes_of)], first, first[1:]):
            places = by_word[begin:end]
            joined = "".join(spaced[low:high].to_pylist())
            ids, counts[places] = self.sample(joined, sizes_of[low:high], word_of[places] - low, own[places])
            drawn.append((places, ids))
        ends = np.cumsum(counts)
        out = np.empty(int(ends[-1]), np.int32)
        for places, ids in drawn:
            out[stretches(ends[places] - counts[places], ends[places])] = ids
        return out, np.bincount(row, weights=counts, minlength=len(sizes)).astype(np.int64)


def encode_documents(
    documents: DataFrame,
    pieces: Pieces,
    seed: int = 0,
    sharpness: float = 1.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: its id, ``pieces`` (a sampled segmentation), ``n_pieces``, and
    ``lossless``, true if decoding the pieces gave back the text.

    The id is the key of the draws: rows with equal id and text get equal pieces, also where the id
    is null.  Null and empty texts have no pieces.  Other columns are neither read nor returned.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces, sharpness)
        for batch in slices(batches, text_column):
            keys = [xxhash.xxh64_intdigest(str(k), seed) for k in batch.column(id_column).to_pylist()]
            ids, counts = lattice.encode(batch.column(text_column), keys)
            ends = np.cumsum(counts).tolist()
            lossless = [
                lattice.decode(ids[end - n : end]) == text
                for end, n, text in zip(ends, counts.tolist(), utf8_rows(batch.column(text_column)))
            ]
            lists = pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), lists, pa.array(counts), pa.array(lossless)],
                names=[id_column, "pieces", "n_pieces", "lossless"],
            )

    return documents.select(id_column, text_column).mapInArrow(
        encode, result_schema(documents.schema, id_column, "pieces array<int>, n_pieces bigint, lossless boolean")
    )


def decode_documents(encoded: DataFrame, pieces: Pieces, id_column: str = "doc_id") -> DataFrame:
    """``text`` from ``pieces``, with the id.  No pieces, or null, give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces)
        for batch in batches:
            texts = [lattice.decode(np.array(ids or [], np.int32)).decode() for ids in batch.column("pieces").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(id_column), pa.array(texts, pa.string())], names=[id_column, "text"])

    return encoded.select(id_column, "pieces").mapInArrow(decode, result_schema(encoded.schema, id_column, "text string"))
