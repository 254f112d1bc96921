"""Find licence notices in whole texts, also misspelt or slightly reworded ones.

Texts are reduced to lower-case words joined by single spaces, and so are the notices.  A notice
that occurs with at most ``k`` edits must hold one of any ``k + 1`` pieces of it unchanged (the
pigeonhole principle), so plain substring search for those pieces finds every candidate place.
Only there does the ``regex`` library match the notice with its bound on edits, which gives the
span and the number of edits.  Edits count bytes of UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ovenworks.llm.batches import result_schema, slices, utf8_rows


class Notice(NamedTuple):
    """``words`` with at most ``edits`` edits; none of these may fall on ``telling``, with which they begin or end."""

    label: str
    words: str
    edits: int
    telling: str = ""


#: Names of licences: a text that holds one of these word for word names its licence.
LICENCE_NAMES = (
    Notice("mit", "mit license", 1, "mit"),
    Notice("apache", "apache license", 1, "apache"),
    Notice("gpl", "general public license", 2, "general"),
)

#: Short passages of common notices, which need not name their licence.
NOTICE_PASSAGES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 6),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 6),
    Notice("mpl", "mozilla public license", 2, "mozilla"),
    Notice("lgpl", "lesser general public license", 2),
    Notice("cc-by", "licensed under cc by", 1, "cc by"),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("proprietary", "all rights reserved", 1),
)

# Every ASCII character other than a letter or digit ends a word; A-Z become a-z; bytes of other characters stay.
WORD_BYTES = bytes(
    c if c >= 0x80 or chr(c).isdigit() or "a" <= chr(c) <= "z" else c + 32 if "A" <= chr(c) <= "Z" else 0x20
    for c in range(256)
)

SPAN_FIELDS = "n_words bigint, notices array<struct<label:string,words:string,first_word:bigint,edits:int>>"


class NoticeSearch:
    """Seeds and bounded-error patterns of a set of notices."""

    def __init__(self, notices: Iterable[Notice]):
        self.entries = []
        for notice in notices:
            padded = f" {notice.words} ".encode()
            cuts = [len(padded) * i // (notice.edits + 1) for i in range(notice.edits + 2)]
            seeds = [(padded[a:b], a) for a, b in zip(cuts, cuts[1:])]
            telling = notice.telling.encode()
            first = telling if notice.words.startswith(notice.telling) else b""
            last = telling if not first else b""
            rest = notice.words.encode().removeprefix(first).removesuffix(last)
            # The spaces around a notice stay, or a word that only ends like its first one would do.
            parts = (regex.escape(b" " + first), regex.escape(rest), notice.edits, regex.escape(last + b" "))
            pattern = regex.compile(b"(?b)%s(?:%s){e<=%d}%s" % parts)
            self.entries.append((notice, len(padded), seeds, pattern))

    def find(self, words: bytes) -> list[tuple[int, int, Notice]]:
        """``(start, edits, notice)`` by start, in words joined and enclosed by single spaces."""
        found = {}
        for notice, length, seeds, pattern in self.entries:
            tried = set()
            for seed, offset in seeds:
                at = words.find(seed)
                while at >= 0:
                    start = at - offset
                    if start not in tried:
                        tried.add(start)
                        low = max(0, start - notice.edits)
                        match = pattern.search(words, low, max(0, start) + length + notice.edits)
                        if match:
                            key, edits = (match.start(), notice), sum(match.fuzzy_counts)
                            found[key] = min(edits, found.get(key, edits))
                    at = words.find(seed, at + 1)
        return sorted((start, edits, notice) for (start, notice), edits in found.items())


def find_notices(
    documents: DataFrame,
    notices: Iterable[Notice] = LICENCE_NAMES + NOTICE_PASSAGES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: its id, ``n_words`` and ``notices``, each place with its first word
    (counted from 0) and edits.

    Null and empty texts have no words and no notices.  Repeated rows give repeated results.
    Other columns are neither read nor returned.
    """
    notices = tuple(notices)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeSearch(notices)
        span = pa.list_(
            pa.struct([("label", pa.string()), ("words", pa.string()), ("first_word", pa.int64()), ("edits", pa.int32())])
        )
        for batch in slices(batches, text_column):
            counts, places = [], []
            for text in utf8_rows(batch.column(text_column)):
                words = text.translate(WORD_BYTES).split()
                counts.append(len(words))
                joined = b" %s " % b" ".join(words)
                row, spaces, seen = [], 0, 0
                for start, edits, notice in finder.find(joined) if words else ():
                    spaces += joined.count(b" ", seen, start + 1)
                    seen = start + 1
                    row.append({"label": notice.label, "words": notice.words, "first_word": max(0, spaces - 1), "edits": edits})
                places.append(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), pa.array(counts, pa.int64()), pa.array(places, span)],
                names=[id_column, "n_words", "notices"],
            )

    return documents.select(id_column, text_column).mapInArrow(
        search, result_schema(documents.schema, id_column, SPAN_FIELDS)
    )
