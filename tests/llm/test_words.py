"""Periodic runs, lexical ranking and toxicity scores, against plain definitions."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ovenworks.llm import lexical_search, queries, toxicity, word_runs

# Columns whose names the operators use for their own results.
COLUMNS = "doc_id bigint, text string, score int, runs string, rank bigint, n_words int, label int"
TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
WORD = re.compile("[^\\x20\\x09-\\x0D]+")


def plain_runs(words, least):
    """Every stretch that keeps a period and can't be longer, with its smallest period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - q:
            start = at
            while at < len(words) - q and words[at] == words[at + q]:
                at += 1
            if at > start and at + q - start >= max(least, 2 * q):
                found.setdefault((start, at + q), q)
            at += 1
    return sorted((start, q, end) for (start, end), q in found.items())


def plain_collapsed(words, runs):
    repeated = {i for start, q, end in runs for i in range(start + q, end)}
    return " ".join(w for i, w in enumerate(words) if i not in repeated)


texts = st.lists(st.one_of(st.lists(st.integers(0, 2), max_size=60), st.builds(lambda a, b, n: a + b * n, *[st.lists(st.integers(0, 3), max_size=9)] * 2, st.integers(0, 9))), min_size=1, max_size=4)


@settings(max_examples=300, deadline=None)
@given(texts, st.sampled_from([2, 5, 12, 13]), st.sampled_from([1, 7, 1 << 18]))
def test_runs_equal_a_plain_search(documents, least, block):
    sizes = np.array([len(d) for d in documents])
    usual, word_runs.BLOCK = word_runs.BLOCK, block
    try:
        found = word_runs.word_runs(np.array([w for d in documents for w in d], np.int64), sizes, least)
    finally:
        word_runs.BLOCK = usual
    want = [(s + h, q, e + h) for d, h in zip(documents, np.cumsum(sizes) - sizes) for s, q, e in plain_runs(d, least)]
    assert list(zip(found.start.tolist(), found.period.tolist(), found.end.tolist())) == sorted(want)


def test_every_symbol_has_one_middle():
    words = np.array([1, 2, 3, 1, 2, 3, 1, 2, 3, 1, 2, 3, 9])
    middles = word_runs.recursive_pairs(words, np.array([12, 1]))
    spans = {}
    for place in np.flatnonzero(middles.symbol >= 0):
        own = words[middles.low[place] : middles.high[place]].tolist()
        assert spans.setdefault(int(middles.symbol[place]), own) == own
    assert (middles.symbol < 0).nonzero()[0].tolist() == [0, 12] and len(spans) < 11


def test_very_long_run_is_found_in_bounded_steps():
    found = word_runs.word_runs(np.append(np.arange(200_000) % 50, 99), np.array([200_001]))
    assert [x.tolist() for x in found] == [[0], [200_000], [50]]


def plain_ranking(documents, items, top=10):
    """The ranking by its definition, over rows of (id, text)."""
    found = [(i, Counter(w.translate({c: c + 32 for c in range(65, 91)}) for w in TERM.findall(t or ""))) for i, t in documents]
    n, words = sum(1 for _, c in found if c), sum(c.total() for _, c in found)
    held = Counter(t for _, c in found for t in c)
    asked: dict = {}
    for item, text in items:
        asked.setdefault(item, set()).update(w.translate({c: c + 32 for c in range(65, 91)}) for w in TERM.findall(text or ""))
    rows = []
    for item, terms in asked.items():
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) for t in terms}
        scores = []
        for doc, own in found:
            m = 10 + 90 * own.total() * n // max(words, 1)
            score = sum(weight[t] * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t in terms if own[t])
            scores += [(-score, doc is None, doc or 0, doc)] if score > 0 else []
        rows += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scores, key=lambda s: s[:3])[:top], 1)]
    return Counter(rows)


def test_no_subtree_is_left_out_wrongly():
    rng = np.random.default_rng(8)
    bodies = [" ".join(f"t{int(x)}" for x in rng.zipf(1.3, rng.integers(1, 80)) if x < 400).encode() for _ in range(1500)]
    vocabulary = pa.array(sorted({t for b in bodies for t in lexical_search.terms_of(b)}), pa.binary())
    counts = lexical_search.count_terms(bodies, vocabulary)
    corpus = lexical_search.Corpus(len(bodies), int(counts.size.sum()), np.bincount(counts.term, minlength=len(vocabulary)))
    rarity, strength = corpus.rarity(), corpus.strength(counts)
    tree, visited = lexical_search.BallTree(counts, strength, len(vocabulary)), 0
    for _ in range(50):
        terms = np.unique(rng.integers(0, len(vocabulary), 5))
        weight = np.where(np.isin(np.arange(len(vocabulary)), terms), rarity, 0)
        scores = np.zeros(len(bodies), np.int64)
        np.add.at(scores, counts.document, weight[counts.term] * strength)
        best = []

        def keep(rows, found):
            best.extend(found.tolist())
            best.sort(reverse=True)
            return best[9] if len(best) > 9 else 1

        visited += tree.search(terms, rarity, 1, keep)
        assert best[:10] == sorted(scores[scores > 0].tolist(), reverse=True)[:10]
    assert visited < 0.8 * 50 * (len(tree.edges) - 1)


def made_up_labelled_texts():
    """Plain sentences, some with one of a few rude words that were made up for this test, in many inflections."""
    rng = np.random.default_rng(6)
    plain = [a + b for a in "ba do fe gi lu mo ne pa ri so".split() for b in ["", "lan", "ter", "mis", "gon", "ra"]]
    rude = ["zwackel", "grumpfot", "schnoddrig"]
    rows = []
    for i in range(400):
        words = rng.choice(plain, rng.integers(5, 120)).tolist()
        if i % 4 == 0:
            words.insert(int(rng.integers(0, len(words))), f"{rng.choice(rude)}{rng.choice(plain)}")
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


def test_bags_of_word_parts():
    parts = toxicity.word_parts(pa.array([b"idiot", b"idiots", b"x", "été".encode()], pa.binary()))
    one, other, short, _ = (set(p.tolist()) for p in np.split(parts.items, parts.ends[:-1]))
    # "<idiot>" has 14 groups of 3 to 6 characters and itself; "<idiots>" shares those without the end mark.
    assert parts.sizes().tolist() == [15, 19, 2, 7] and len(one & other) == 10 and not one & short
