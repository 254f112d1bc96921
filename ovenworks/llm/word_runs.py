"""Find passages whose words repeat periodically, and the text without the repetitions.

The words are compressed into a grammar by recursive pairing (Re-Pair): in each round, pairs of
neighbouring symbols become new symbols, the more frequent of two overlapping pairs first, until
one symbol stands for each text.  Every place between two words is then the middle of one symbol.
Runs across the middle of a symbol are computed once, however often the symbol occurs, and carried
over to all places that it derives.  A run that reaches a symbol's edge may go on beyond it; the
whole run is found in a larger symbol, and only the longest interval stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ovenworks.llm.batches import result_schema, slices, utf8_rows

#: Two primes and bases for hashes of word sequences; two different sequences agree in both hashes
#: with a chance of about one in 10^18 for each comparison.
HASHES = ((2147483647, 1103515245), (2147483629, 69069069))
#: Candidates that are compared at once.
BLOCK = 1 << 18


class Runs(NamedTuple):
    """Intervals of words that are as long as can be without breaking their smallest period."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


class Middles(NamedTuple):
    """For the place before each word: the symbol whose halves meet there (-1 before a text's first
    word), and where that symbol begins and ends."""

    symbol: np.ndarray
    low: np.ndarray
    high: np.ndarray


def recursive_pairs(words: np.ndarray, sizes: np.ndarray) -> Middles:
    """Pair the word ids of texts of ``sizes`` words, which stand one after another."""
    n = len(words)
    middles = Middles(np.full(n, -1, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64))
    symbols, edges = words.astype(np.int64), np.arange(n + 1)
    fresh = int(words.max(initial=0)) + 1
    last = np.zeros(n, bool)
    last[np.cumsum(sizes[sizes > 0]) - 1] = True
    while not last.all():
        at = np.flatnonzero(~last)
        pairs, pair, counts = np.unique(symbols[at] * fresh + symbols[at + 1], return_inverse=True, return_counts=True)
        # A rank for each distinct pair: by frequency in powers of two, then scattered, so that long
        # stretches can't wait for one another.
        spread = 1 << len(pairs).bit_length()
        rank = np.frexp(counts)[1].astype(np.int64) * spread + (np.arange(len(pairs)) * 0x9E3779B1) % spread
        own = np.full(len(symbols) + 1, -1, np.int64)
        own[at] = rank[pair]
        # Equal pairs that overlap, as in "a a a", form a stretch, in which every other one is replaced.
        first = np.flatnonzero(np.diff(own, prepend=-2) != 0)
        level = own[first]
        wins = (level > np.append(-1, level[:-1])) & (level > np.append(level[1:], -1))
        size = np.diff(first, append=len(own))
        offset = np.arange(len(own)) - np.repeat(first, size)
        chosen = np.flatnonzero(np.repeat(wins, size) & (offset % 2 == 0))
        kinds, kind = np.unique(own[chosen], return_inverse=True)
        middle = edges[chosen + 1]
        middles.symbol[middle] = fresh + kind
        middles.low[middle], middles.high[middle] = edges[chosen], edges[chosen + 2]
        symbols[chosen] = fresh + kind
        last[chosen] = last[chosen + 1]
        stay = np.ones(len(symbols) + 1, bool)
        stay[chosen + 1] = False
        symbols, last, edges = symbols[stay[:-1]], last[stay[:-1]], edges[stay]
        fresh += len(kinds)
    return middles


class Comparer:
    """Tells whether stretches of words are equal, and how far they stay equal, for many at once."""

    def __init__(self, words: np.ndarray):
        self.tables = []
        for prime, base in HASHES:
            power = np.ones(1, np.int64)
            while len(power) <= len(words):
                power = np.concatenate([power, power * pow(base, len(power), prime) % prime])
            total = np.zeros(len(words) + 1, np.int64)
            np.cumsum((words + 1) * power[: len(words)] % prime, out=total[1:])
            self.tables.append((prime, power, total % prime))

    def equal(self, first: np.ndarray, second: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether ``size`` words from ``first`` on equal those from ``second`` on, which lies further on."""
        same = np.ones(len(first), bool)
        for prime, power, total in self.tables:
            one = (total[first + size] - total[first]) % prime * power[second - first] % prime
            same &= one == (total[second + size] - total[second]) % prime
        return same

    def reach(self, first: np.ndarray, second: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words are equal from both places on (or before them), at most ``most``."""
        shift = most if back else 0
        whole = self.equal(first - shift, second - shift, most)
        known, most = np.where(whole, most, 0), most - ~whole
        while len(open_ := np.flatnonzero(known < most)):
            size = (known[open_] + most[open_] + 1) // 2
            shift = size if back else 0
            same = self.equal(first[open_] - shift, second[open_] - shift, size)
            known[open_[same]] = size[same]
            most[open_[~same]] = size[~same] - 1
        return known


def smallest_periods(found: np.ndarray) -> np.ndarray:
    """Columns of place, start, end and period without those that differ from another one only by a larger
    period: multiples of the smallest period give the same interval."""
    found = found[:, np.lexsort(found[::-1])]
    return found[:, (np.diff(found[:3], prepend=-1) != 0).any(axis=0)]


def runs_across(words: np.ndarray, text_of: np.ndarray, middles: Middles, places: np.ndarray, least: int) -> tuple[np.ndarray, Runs]:
    """The runs of at least ``least`` words across each of ``places`` within its symbol, and the place of each.

    The words that recur a period further on are at least as many as the period, and half of
    ``least``.  So some words right before or after the place recur, and where they do gives the period.
    """
    gram = ((least + 1) // 2 + 2) // 2
    code = text_of.astype(np.uint64)
    for i in range(gram):
        with np.errstate(over="ignore"):
            code = (code ^ (code >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + np.append(words[i:], np.zeros(min(i, len(words)), words.dtype)).astype(np.uint64)
    # Only word groups that may recur are sorted; others with the same hash do no harm.
    slot = (code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 2 - len(words).bit_length())).astype(np.int64)
    again = np.flatnonzero(np.bincount(slot)[slot] > 1)
    groups = np.full(len(words), -1, np.int64)
    groups[again] = np.unique(code[again], return_inverse=True)[1]
    order = np.sort(groups[again] * len(words) + again)

    compare, found = None, []
    for shift in (0, gram - 1):
        window = places - shift
        usable = (window >= middles.low[places]) & (window + gram <= middles.high[places])
        own, window = places[usable], window[usable]
        own, window = own[groups[window] >= 0], window[groups[window] >= 0]
        head, tail = middles.low[own], middles.high[own]
        half = (tail - head) // 2
        start = np.searchsorted(order, groups[window] * len(words) + np.maximum(head, window - half))
        end = np.searchsorted(order, groups[window] * len(words) + np.minimum(tail - gram, window + half), side="right")
        total = np.cumsum(end - start)
        for low in range(0, int(total[-1]) if len(total) else 0, BLOCK):
            nth = np.arange(low, min(low + BLOCK, int(total[-1])))
            row = np.searchsorted(total, nth, side="right")
            partner = order[end[row] - total[row] + nth] % len(words)
            other = partner != window[row]
            row, partner = row[other], partner[other]
            if not len(row):
                continue
            compare = compare or Comparer(words)
            period = np.abs(partner - window[row])
            place, lo, hi = own[row], head[row], tail[row]
            first = np.where(partner > window[row], place, place - period)
            fits = (first >= lo) & (first + period < hi)
            # Half a period on one side at least must recur, which rules most out at once.
            part = (period + 2) // 2
            after, before = fits & (first + period + part <= hi), fits & (first + 1 - part >= lo)
            likely = np.zeros(len(row), bool)
            likely[after] = compare.equal(first[after], (first + period)[after], part[after])
            before &= ~likely
            likely[before] = compare.equal((first + 1 - part)[before], (first + 1 - part + period)[before], part[before])
            place, lo, hi, first, period = (x[likely] for x in (place, lo, hi, first, period))
            end_at = first + period + compare.reach(first, first + period, hi - first - period)
            start_at = first - compare.reach(first, first + period, first - lo, back=True)
            whole = (end_at - start_at >= np.maximum(least, 2 * period)) & (start_at < place) & (place < end_at)
            found.append(smallest_periods(np.stack([place, start_at, end_at, period])[:, whole]))
    place, *runs = smallest_periods(np.concatenate(found, axis=1)) if found else np.zeros((4, 0), np.int64)
    return place, Runs(*runs)


def word_runs(words: np.ndarray, sizes: np.ndarray, least: int = 12) -> Runs:
    """All runs of at least ``least`` words and two periods, in texts of ``sizes`` words that stand one
    after another, by start and then by period."""
    middles = recursive_pairs(words, sizes)
    places = np.flatnonzero((middles.symbol >= 0) & (middles.high - middles.low >= least))
    symbols, once = np.unique(middles.symbol[places], return_index=True)
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    place, runs = runs_across(words, text_of, middles, places[once], least)

    # To all places of the same symbol.
    having, which = np.unique(middles.symbol[place], return_inverse=True)
    count = np.bincount(which, minlength=len(having))
    order = np.argsort(which, kind="stable")
    everywhere = places[np.isin(middles.symbol[places], having)]
    rule = np.searchsorted(having, middles.symbol[everywhere])
    size = count[rule]
    run = order[np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat((np.cumsum(count) - count)[rule], size)]
    moved = np.repeat(everywhere, size) - place[run]
    start, end, period = runs.start[run] + moved, runs.end[run] + moved, runs.period[run]

    # Of intervals with one period, only those inside no other one.
    by = np.lexsort((-end, start, period))
    start, end, period = start[by], end[by], period[by]
    reach = period * (len(words) + 1) + end
    keep = reach > np.append(-1, np.maximum.accumulate(reach)[:-1])
    start, end, period = start[keep], end[keep], period[keep]
    by = np.lexsort((period, start))
    return Runs(start[by], end[by], period[by])


def find_runs(documents: DataFrame, least: int = 12, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``runs`` (each with its first word's number, its length
    and its smallest period, in words, ordered by start and then by period), and ``text``, the words
    joined by single spaces without those that repeat what stands one period before them in a run.

    Words are separated by ASCII white space.  A run has at least ``least`` words and two periods, and no
    neighbouring word continues it.  Null and empty texts have no words and an empty ``text``.
    Repeated rows give repeated results.  Other columns are neither read nor returned.
    """
    if least < 2:
        raise ValueError("runs have at least two words")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        for batch in slices(batches, text_column):
            texts = [text.split() for text in utf8_rows(batch.column(text_column))]
            sizes = np.array([len(t) for t in texts], np.int64)
            flat = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
            runs = word_runs(flat.indices.to_numpy().astype(np.int64), sizes, least)
            heads = np.cumsum(sizes) - sizes
            # Empty texts share their head with the next one, which comes later.
            text = np.searchsorted(heads, runs.start, side="right") - 1
            cover = np.zeros(len(flat) + 1, np.int64)
            np.add.at(cover, runs.start + runs.period, 1)
            np.add.at(cover, runs.end, -1)
            repeated = np.cumsum(cover) > 0
            for t in np.unique(text).tolist():
                own = repeated[heads[t] : heads[t] + sizes[t]]
                texts[t] = [texts[t][i] for i in np.flatnonzero(~own).tolist()]
            values = [pa.array(x) for x in (runs.start - heads[text], runs.end - runs.start, runs.period)]
            offsets = np.searchsorted(text, np.arange(len(texts) + 1))
            listed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(values, fields=list(run_type)))
            joined = pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), pa.array(sizes), listed, joined], names=[id_column, "n_words", "runs", "text"]
            )

    return documents.select(id_column, text_column).mapInArrow(
        find,
        result_schema(
            documents.schema, id_column, "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string"
        ),
    )
