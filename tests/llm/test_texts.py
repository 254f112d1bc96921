"""The document operators against plain definitions, on odd, repeated and empty rows."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ovenworks.llm import fingerprints, licenses, line_rules, neighbour_quality, personal_data, piece_lattice, queries, tiling

# Columns whose names the operators use for their own results.
COLUMNS = "doc_id bigint, text string, score int, notices string, fingerprint string, n_chars bigint, _judged int, spans int"


def test_notices_with_edits_are_recognised(spark):
    texts = ["the GNU General Public Licence applies", "permission is hereby grantd, free of charge to any person obtaining a copy"]
    rows = licenses.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [(n.label, n.first_word, n.edits) for n in rows[0].notices] == [("gpl", 2, 1)]
    assert [(n.label, n.first_word, n.edits) for n in rows[1].notices] == [("mit", 0, 1)]


def fewest_edits(words: bytes, telling: bytes, text: bytes) -> list[int]:
    """For each place in ``text`` the fewest edits with which ``telling`` and then ``words`` end there."""
    row = [0 if text[:j].endswith(telling) else 999 for j in range(len(text) + 1)]
    for w in words:
        new = [row[0] + 1]
        for j, c in enumerate(text):
            new.append(min(row[j] + (w != c), row[j + 1] + 1, new[-1] + 1))
        row = new
    return row


@settings(max_examples=200, deadline=None)
@given(st.text("mitlcense ", min_size=0, max_size=6), st.sampled_from(["mit license", "mit licence", "mit licnse", "submit license", "mi license", "mit lizenz"]), st.text("mitlcense ", max_size=6))
def test_search_with_edits_equals_a_search_at_every_place(before, notice, after):
    text = f" {' '.join(f'{before}{notice}{after}'.split())} ".encode()
    found = licenses.NoticeSearch(licenses.LICENCE_NAMES[:1]).find(text)
    ends = fewest_edits(b" license", b" mit", text)
    assert bool(found) == any(d <= 1 and text[j : j + 1] == b" " for j, d in enumerate(ends))


def test_words_that_only_look_like_a_name(spark):
    texts = ["submit license forms", "emit license plates", "a limit license", "wit license", "the mit licence"]
    rows = licenses.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [[n.label for n in r.notices] for r in rows] == [[], [], [], [], ["mit"]]


def test_full_stops_of_other_scripts_end_sentences(spark):
    # Hindi and Urdu: "the bread is fresh today and tastes very good to everyone here".
    texts = ["रोटी आज ताज़ी है और यहाँ सबको बहुत अच्छी लगती है।", "روٹی آج تازہ ہے اور یہاں سب کو بہت اچھی لگتی ہے۔"]
    rows = line_rules.measure_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert all(r.kept for r in rows)


def test_cleaning_removes_lines_and_documents(spark):
    prose = "The dough rests for a day in the cold, and then it is shaped by hand.\nIt bakes for an hour."
    menu = "Home | News | About | Contact | Shop"
    rows = [(1, f"{menu}\n{prose}", 0), (2, f"{menu}\n{menu} | Imprint\nShort one.", 0), (3, None, None), (1, prose, 0)]
    kept = line_rules.clean_documents(spark.createDataFrame(rows, "doc_id bigint, text string, n_chars int"))
    assert Counter(map(tuple, kept.collect())) == {(1, prose, len(prose)): 2}


def test_long_chain_is_one_group(spark):
    links = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    assert {r.root for r in fingerprints.smallest_reachable(links).collect()} == {0}


def test_groups_tell_texts_with_one_id_apart(spark):
    first, second, third = ("alpha beta gamma delta " * 3, "one two three four " * 3, "red green blue grey " * 3)
    rows = [(5, first, 0), (5, second, 1), (3, second.upper(), 2), (None, first, 3), (None, third, 4), (None, third, 4)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, key int")
    assert sorted(r.key for r in fingerprints.one_per_group(documents).collect()) == [0, 2, 4]


def test_addresses_beside_very_long_numbers():
    long = "0" * 200_000
    assert personal_data.sure_spans(f"{long}1.2.3.4 {long}.2 5.6.7.8.{long}") == [("ip", 0, 200_007), ("ip", 400_011, 400_018)]


def test_secrets_are_found_to_their_end():
    # Made-up credentials.
    for before, secret in (("token=", "eyJhbGci.0a" * 100), ("use ", "ghp_" + "x7Yz" * 250), ("use ", "ghp_a1b2c3d4-" * 20_000)):
        text = f"{before}{secret} and more"
        assert personal_data.possible_spans(text, []) == [("secret", len(before), len(before) + len(secret))]


@pytest.fixture(scope="module")
def classifier(spark):
    """Trained on the given documents, whose possible secrets are nearly all real."""
    return personal_data.span_classifier(queries.table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents"))


@pytest.mark.parametrize(
    "text",
    [
        "Note: everything is fine",
        "Chapter: introduction",
        "see https://example.org/about for more",
        "Key: introduction, then: conclusions",
        "ratio = somewhere between",
        "version: 2024-01-15T10:20:00Z",
        '{"title": "Everything is fine"}',
    ],
)
def test_ordinary_text_stays(classifier, text):
    assert personal_data.redacted(text, personal_data.spans_of(text, classifier)) == text


@pytest.mark.parametrize(
    "text, clean",
    [
        ("password=Tr0ub4dor&3xtra99 and more", "password=[secret] and more"),
        ("password: hunter2!secretpart99.", "password: [secret]."),
        ("DB_PASSWORD=p@ss$word!xyz, next", "DB_PASSWORD=[secret], next"),
        ("password = 'correct horse battery'; x", "password = '[secret]'; x"),
        ('{"api_key": "abcd$efgh%1234"}', '{"api_key": "[secret]"}'),
        ("(token=abc123!def456)", "(token=[secret])"),
    ],
)
def test_secrets_are_taken_with_their_punctuation(classifier, text, clean):
    # Made-up credentials.
    assert personal_data.redacted(text, personal_data.spans_of(text, classifier)) == clean


def test_reliabilities_are_found_without_labels():
    rng = np.random.default_rng(3)
    truth = rng.random(20_000) < 0.3
    votes = [np.where(rng.random(len(truth)) < p, truth, ~truth) * 2 - 1 for p in (0.9, 0.8, 0.7)]
    patterns, place, counts = np.unique(np.stack(votes, axis=1), axis=0, return_inverse=True, return_counts=True)
    real, table = personal_data.reliabilities(patterns, counts)
    assert ((real[place.ravel()] > 0.5) == truth).mean() > 0.85
    assert abs(table[1, 0, 2] - 0.9) < 0.08 and abs(table[1, 2, 2] - 0.7) < 0.08


def greedy_tiles(a: list, b: list, least: int) -> int:
    """Marked words by the textbook method: find a longest unmarked common run, mark it, repeat."""
    marked_a, marked_b, total = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] and i + n not in marked_a and j + n not in marked_b:
                    n += 1
                best = max(best, (n, -i, -j))
        if best[0] < least:
            return total
        total += best[0]
        marked_a.update(range(-best[1], best[0] - best[1]))
        marked_b.update(range(-best[2], best[0] - best[2]))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from("abcd"), max_size=24), st.lists(st.sampled_from("abcd"), min_size=2, max_size=12))
def test_tiles_equal_the_textbook_method(text, item):
    found = list(tiling.Tiler([(1, " ".join(item))], 2).search([b"", " ".join(text).encode(), b"z"]))
    assert sum(marked for _, _, marked, _ in found) == greedy_tiles(text, item, 2)
    assert all(at == 1 for at, *_ in found)


def test_quality_scores_rank_held_out_texts(spark):
    good = [f"The {a} rests by the {b}, and nobody minds. It {c} again." for a in ("dough", "cat", "miller") for b in ("oven", "river", "door") for c in ("snows", "rains", "works", "sings")]
    bad = [f"{w} " * 40 if i % 2 else f"{w.upper()}!! BUY!! NOW!! {w}!! " * 6 for i, w in enumerate("spam offer click prize win cash deal free bonus cheap".split() * 3)]
    rows = [(i, t, int(i < len(good))) for i, t in enumerate(good + bad)] + [(900, None, 1), (901, "", None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, score int")
    labels = documents.where("doc_id % 4 <> 0").select("doc_id", F.col("score").alias("quality"))
    model = neighbour_quality.train_quality_model(documents, labels.union(labels.limit(5)))
    scores = {r.doc_id: r.score for r in neighbour_quality.score_documents(documents, model).collect()}
    held_out = [(scores[i], y) for i, _, y in rows[:-2] if i % 4 == 0]
    assert min(s for s, y in held_out if y) > max(s for s, y in held_out if not y)
    assert 0 < scores[900] == scores[901] < 1 and len(scores) == len(rows)


@pytest.mark.parametrize("good, bad", [("хлеб соль вода мука печь", "приз спам клик банк шанс"), ("面包 食盐 清水 面粉 烤炉", "奖金 广告 点击 银行 机会")])
def test_quality_scores_read_other_scripts(good, bad):
    rng = np.random.default_rng(4)
    # No word follows itself, as repeats would count more than letters.
    texts = [" ".join([*rng.permutation(words.split())] * 4) for words in (good, bad) for _ in range(40)]
    counts, labels = np.stack([neighbour_quality.term_counts(t.encode()) for t in texts]), np.repeat([1, 0], 40)
    terms = np.flatnonzero(counts.any(axis=0))
    scores = neighbour_quality.fit_model(counts[::2][:, terms], labels[::2], terms).score(counts[1::2])
    assert scores[:20].min() > 0.8 and scores[20:].max() < 0.2


def test_segmentations_follow_their_weights():
    pieces = piece_lattice.Pieces([10, 11, 12, 13, 14], [" ", "a", "b", " a", "ab"], [-1.0, -1.5, -2.0, -2.2, -2.5], list(range(100, 356)))
    n = 60_000
    ids, counts = piece_lattice.Lattice(pieces).encode(pa.array(["ab"] * n), list(range(n)))
    ends = np.cumsum(counts)
    seen = Counter(tuple(ids[e - c : e].tolist()) for e, c in zip(ends, counts))
    paths = {(10, 11, 12): -4.5, (13, 12): -4.2, (10, 14): -3.5}
    whole = sum(map(math.exp, paths.values()))
    assert seen.keys() == paths.keys()
    assert all(abs(seen[p] / n - math.exp(w) / whole) < 0.01 for p, w in paths.items())


def test_runs_of_spaces_are_sampled_as_pieces():
    texts = [" ", "  a", "a  ", "a   a", ""]
    pieces = piece_lattice.Pieces([10, 11, 12, 13], [" ", "a", " a", "  "], [-1.0, -1.5, -2.0, -1.2], list(range(100, 356)))
    lattice = piece_lattice.Lattice(pieces)
    for text in texts:
        ways = {"": {()}}
        for end in range(1, len(text) + 2):
            whole = f" {text}"[:end]
            ways[whole] = {(*way, i) for i, t in zip(pieces.ids, pieces.texts) if whole.endswith(t) for way in ways[whole[: -len(t)]]}
        ids, counts = lattice.encode(pa.array([text] * 5000), list(range(5000)))
        seen = {tuple(part.tolist()) for part in np.split(ids, np.cumsum(counts)[:-1])}
        assert seen == (ways[f" {text}"] if text else {()})


def test_indents_become_few_pieces():
    lattice = piece_lattice.Lattice(piece_lattice.read_pieces(queries.model_file()))
    text = "if a:" + " " * 16 + "b" + " " * 5
    ids, counts = lattice.encode(pa.array([text]), [1])
    assert lattice.decode(ids) == text.encode()
    assert {b" " * 5}.issubset(lattice.bytes_of[i] for i in ids) and counts[0] <= 9


def test_pieces_are_the_same_for_any_block(monkeypatch):
    lattice = piece_lattice.Lattice(piece_lattice.read_pieces(queries.model_file()))
    texts = pa.array(["one long line of words, and more words " * 9, "unbroken" * 40 + "é" * 70, " " * 200, "", None, "unbroken" * 40 + "é" * 70])
    whole = lattice.encode(texts, list(range(6)))
    for block in (300, 64, 17):
        monkeypatch.setattr(piece_lattice, "BLOCK", block)
        ids, counts = lattice.encode(texts, list(range(6)))
        assert counts.tolist() == whole[1].tolist() and (ids == whole[0]).mean() > 0.999


def test_model_without_byte_pieces_is_refused(monkeypatch):
    import sentencepiece

    monkeypatch.setattr(sentencepiece.SentencePieceProcessor, "is_byte", lambda self, i: False)
    with pytest.raises(ValueError):
        piece_lattice.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_model_with_pieces_across_words_is_refused(monkeypatch):
    import sentencepiece

    monkeypatch.setattr(sentencepiece.SentencePieceProcessor, "id_to_piece", lambda self, i: "▁of▁the")
    with pytest.raises(ValueError):
        piece_lattice.read_pieces(queries.model_file())
