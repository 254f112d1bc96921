"""Find personal data and secrets in whole texts, with labelers that vote and a classifier that decides.

Patterns propose spans.  For each span three labelers vote yes, no or nothing: its own form, a word
list, and the words before it.  Nobody has marked the true spans, so expectation-maximisation
estimates how reliable each labeler is from how often their votes agree over all documents, and
with that the chance that a span is real.  A logistic classifier learns these chances from the
votes and the span's shape, and decides on new spans.

E-mail addresses, IP addresses, payment cards and phone numbers in their full written form always
count; the classifier decides on the rest, such as passwords, access keys and numbers without a
country code.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenworks.llm.batches import result_schema, slices, text_rows

#: In the order in which spans are listed.
SURE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*SURE_KINDS, "secret", "local_phone")
LABELERS = 3

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS_AND_DOTS = re.compile(r"[0-9][0-9.]*")
# A number is taken whole or not at all, so long runs of digits are read once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOCAL_PHONE = re.compile(r"\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}(?![0-9])")
# A value reaches to the closing quote on its line, or without quotes to the next white space; marks that end a
# sentence or a bracket don't belong to it.
NAMED_VALUE = re.compile(r"""\x20?[=:](?!//)\x20?(?:(["'])(?P<quoted>(?:(?!\1)[^\n]){8,}+)\1|["']?(?P<bare>[^\s"']{7,}[^\s"'.,;:)\]}>]))""")
NAME_BEFORE = re.compile(r"""[A-Za-z_-]{2,30}["']?$""")
KEY_BODY = re.compile(r"[A-Za-z0-9_-]{8,}")

#: How the access keys of public services begin.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "xoxb-", "xoxp-", "sk_live_", "rk_live_", "glpat-")
SECRET_NAMES = frozenset("password passwd pwd pass secret token api_key apikey access_key key auth credentials pin".split())
#: Of these, the names that are followed by a secret even if it looks like a word.
PASSWORD_NAMES = frozenset("password passwd pwd api_key apikey access_key".split())
DOMAIN_ENDS = frozenset("com org net edu gov io de fr es uk it nl ch at eu info biz".split())
BEFORE = {
    "email": frozenset("mail email e-mail contact write".split()),
    "ip": frozenset("ip address host server client from".split()),
    "card": frozenset("card visa mastercard credit payment number".split()),
    "phone": frozenset("phone tel call mobile fax cell telephone".split()),
    "secret": SECRET_NAMES | {"login", "export", "set"},
    "local_phone": frozenset("phone tel call mobile fax cell telephone".split()),
}


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def sure_spans(text: str) -> list[Span]:
    """E-mail and IP addresses, cards and phone numbers, kind by kind and from left to right."""
    spans = []
    low, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        local = text[low:at]
        start = low + len(local.rstrip(LOCAL_PART))
        low = at + 1
        if domain and start < at:
            spans.append(Span("email", start, domain.end()))
            low = domain.end()
        at = text.find("@", low)
    for run in DIGITS_AND_DOTS.finditer(text):
        if run[0].count(".") >= 3:
            for m in IP.finditer(text, run.start(), run.end()):
                parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
                if all(len(part) <= 3 and int(part) <= 255 for part in parts):
                    spans.append(Span("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := only_digits(m[0])) <= 19 and luhn(digits):
            spans.append(Span("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(only_digits(m[0])) <= 15:
            spans.append(Span("phone", *m.span()))
    return spans


def possible_spans(text: str, sure: list[Span]) -> list[Span]:
    """Further spans that may be personal data, apart from those wholly inside another span or one of ``sure``."""
    found = set()
    for mark in "=:":
        at = text.find(mark)
        while at >= 0:
            value = NAMED_VALUE.match(text, at - (at > 0 and text[at - 1] == " "))
            if value and NAME_BEFORE.search(text, max(0, at - 32), at - (at > 0 and text[at - 1] == " ")):
                found.add(Span("secret", *value.span(value.lastgroup)))
            at = text.find(mark, at + 1)
    for prefix in KEY_PREFIXES:
        at = text.find(prefix)
        while at >= 0:
            end = at + len(prefix)
            if not text[max(0, at - 1) : at].isalnum() and (body := KEY_BODY.match(text, end)):
                end = body.end()
                found.add(Span("secret", at, end))
            at = text.find(prefix, end)
    found.update(
        Span("local_phone", *m.span())
        for m in LOCAL_PHONE.finditer(text)
        if not text[max(0, m.start() - 1) : m.start()].isdigit()
    )
    taken = sorted((s.start, s.end) for s in sure)
    free, at, reach = [], 0, 0
    for span in sorted(found, key=lambda s: (s.start, -s.end, s.kind)):
        while at < len(taken) and taken[at][0] <= span.start:
            reach = max(reach, taken[at][1])
            at += 1
        if span.end > reach:
            free.append(span)
            reach = span.end
    return free


def votes(text: str, span: Span) -> tuple[int, int, int]:
    """1 for yes, -1 for no, 0 for nothing: by form, by word list, by the words before."""
    value = text[span.start : span.end]
    before = re.findall(r"[A-Za-z_-]+", text[max(0, span.start - 40) : span.start].lower())[-3:]
    context = 1 if BEFORE[span.kind].intersection(before) else 0
    if span.kind == "email":
        return (1 if value[0].isalnum() and ".." not in value else -1), (1 if value.rpartition(".")[2].lower() in DOMAIN_ENDS else 0), context
    if span.kind == "ip":
        return 1, (-1 if value.startswith(("0.", "127.", "255.")) else 1), (-1 if {"version", "section", "v"}.intersection(before) else context)
    if span.kind == "card":
        return 1, (1 if value[0] in "3456" else -1), context
    if span.kind == "phone":
        return 1, (-1 if value[1] == "0" else 1), context
    if span.kind == "local_phone":
        return (1 if len(value) >= 12 else -1), (1 if value.lstrip("(")[0] not in "01" else -1), context
    mixed = any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
    # "Key: introduction" and "db_password=introduction" differ by the name alone.
    names = PASSWORD_NAMES if value.replace(" ", "").isalpha() else BEFORE["secret"]
    said = [{name, *re.split("[_-]", name)} for name in before]
    named = bool(said) and not SECRET_NAMES.intersection(names).isdisjoint(said[-1])
    return (1 if mixed and len(value) >= 12 else -1), (1 if value.startswith(KEY_PREFIXES) or named else 0), int(any(names & s for s in said))


def shape(text: str, span: Span) -> tuple:
    """What the classifier sees: the kind, the votes, and the span's length and share of digits in steps."""
    value = text[span.start : span.end]
    return (span.kind, *votes(text, span), min(len(value) // 8, 6), 4 * len(only_digits(value)) // len(value))


def reliabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns (rows of -1, 0 and 1) and how often each occurs.

    Returns the chance that each pattern's spans are real, and for each labeler the chance of each
    vote on false and on real spans.  Majority votes are the first guess.
    """
    real = 1 / (1 + np.exp(-2.0 * patterns.sum(axis=1)))
    given = np.eye(3)[patterns + 1]  # pattern, labeler, vote
    table = np.zeros((2, patterns.shape[1], 3))
    for _ in range(rounds):
        for truth, chance in enumerate((1 - real, real)):
            seen = np.einsum("p,plv->lv", chance * counts, given) + 1.0
            table[truth] = seen / seen.sum(axis=1, keepdims=True)
        prior = (real @ counts + 1) / (counts.sum() + 2)
        score = np.log([1 - prior, prior]) + np.einsum("plv,tlv->pt", given, np.log(table))
        real = 1 / (1 + np.exp(np.clip(score[:, 0] - score[:, 1], -500, 500)))
    return real, table


def encoded(shapes: list[tuple]) -> np.ndarray:
    """Shapes as columns of zeros and ones, the last one always one."""
    x = np.zeros((len(shapes), len(KINDS) + 3 * LABELERS + 7 + 5 + 1))
    for row, (kind, *own, length, digits) in zip(x, shapes):
        row[KINDS.index(kind)] = 1
        for n, vote in enumerate(own):
            row[len(KINDS) + 3 * n + vote + 1] = 1
        row[len(KINDS) + 3 * LABELERS + length] = row[len(KINDS) + 3 * LABELERS + 7 + digits] = row[-1] = 1
    return x


class SpanClassifier(NamedTuple):
    """Decides on spans.  Where nearly all training spans are real, it can't know what ordinary text after a
    colon looks like, so secrets also need a word that speaks for them: their own start or one before them."""

    weights: np.ndarray

    def accepts(self, shapes: list[tuple]) -> np.ndarray:
        spoken_for = np.array([kind != "secret" or 1 in (listed, context) for kind, _, listed, context, *_ in shapes], bool)
        return (encoded(shapes) @ self.weights > 0) & spoken_for


def train_span_classifier(shapes: dict[tuple, int], rounds: int = 500) -> SpanClassifier:
    """Fit to how often each shape occurs.  Without any, the votes' majority decides."""
    names = sorted(shapes)
    if not names:
        weights = np.zeros(encoded([]).shape[1])
        weights[len(KINDS) : len(KINDS) + 3 * LABELERS] = np.tile([-1.0, 0.0, 1.0], LABELERS)
        return SpanClassifier(weights)
    counts = np.array([shapes[n] for n in names], float)
    real, _ = reliabilities(np.array([n[1 : 1 + LABELERS] for n in names]), counts)
    x, share = encoded(names), counts / counts.sum()
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -500, 500)))
        slope = x.T @ (share * (real - chance)) - 1e-4 * weights
        curve = (x * (share * chance * (1 - chance))[:, None]).T @ x + 1e-4 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights + step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return SpanClassifier(weights)


def span_classifier(documents: DataFrame, text_column: str = "text") -> SpanClassifier:
    """Train on the spans of all documents.  Only counts of shapes, of which there are a few thousand
    at most, reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in slices(batches, text_column):
            for text in text_rows(batch.column(text_column)):
                sure = sure_spans(text)
                seen.update(shape(text, s) for s in [*sure, *possible_spans(text, sure)])
        if seen:
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c) for c in zip(*seen)), pa.array(list(seen.values()))], names=[*FIELDS, "spans"]
            )

    schema = "kind string, form bigint, list bigint, context bigint, length bigint, digits bigint, spans bigint"
    rows = documents.select(text_column).mapInArrow(count, schema).groupBy(*FIELDS).agg(F.sum("spans")).collect()
    return train_span_classifier({tuple(r[:-1]): r[-1] for r in rows})


FIELDS = ("kind", "form", "list", "context", "length", "digits")


def spans_of(text: str, classifier: SpanClassifier) -> list[Span]:
    """All spans, by kind in the order of ``KINDS``, then by start."""
    sure = sure_spans(text)
    more = possible_spans(text, sure)
    if more:
        more = [s for s, yes in zip(more, classifier.accepts([shape(text, s) for s in more])) if yes]
    return sorted([*sure, *more], key=lambda s: (KINDS.index(s.kind), s.start))


SPAN_FIELDS = "spans array<struct<kind:string,start:bigint,end:bigint>>"


def find_personal_data(
    documents: DataFrame, classifier: SpanClassifier, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its id and ``spans``, each with its kind, start and end (in code points,
    end exclusive).

    Null and empty texts have none.  Repeated rows give repeated results.  Other columns are
    neither read nor returned.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in slices(batches, text_column):
            rows = [[s._asdict() for s in spans_of(t, classifier)] for t in text_rows(batch.column(text_column))]
            yield pa.RecordBatch.from_arrays([batch.column(id_column), pa.array(rows, kind)], names=[id_column, "spans"])

    return documents.select(id_column, text_column).mapInArrow(find, result_schema(documents.schema, id_column, SPAN_FIELDS))


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each span, or group of overlapping spans, replaced by its kind in brackets."""
    out, at = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= at:
            out += [text[at : span.start], f"[{span.kind}]"]
        at = max(at, span.end)
    return "".join([*out, text[at:]])


def redact_documents(
    documents: DataFrame, classifier: SpanClassifier, text_column: str = "text", length_column: str = "n_chars"
) -> DataFrame:
    """All documents and columns, with personal data in the texts replaced by its kind.

    Null texts stay null.  ``n_chars``, if there is one, follows the new text.
    """

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            at = batch.schema.get_field_index(text_column)
            texts = [t and redacted(t, spans_of(t, classifier)) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    clean = documents.mapInArrow(redact, documents.schema)
    if length_column in documents.columns:
        clean = clean.withColumn(length_column, F.length(text_column).cast(documents.schema[length_column].dataType))
    return clean
