"""Clean documents line by line, then drop those that lose too much of their text.

Each line is judged by itself: prose has sentence marks, menus are split by bars and arrows,
boilerplate uses stock phrases.  Failing lines go.  A document stays if enough of its words are
left and it neither is very short nor repeats itself.  All of this is built-in Spark expressions
over one row, so no document's words are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
#: A word that ends with a sentence mark, quotes and brackets aside.
SENTENCE_END = r"""[.!?…。！？:;।॥۔؟։።။។]["'”’»)\]]*(?=[\x20\x09-\x0D]|$)"""
#: A mark that prose has now and then and noise has after most words.
LOUD_MARK = r"!!+|\?\?+|[#*$%&|<>»•]+"
BOILERPLATE = (
    r"(?i)\b(?:accept (?:all )?cookies|use[s]? cookies|cookie policy|privacy policy|terms of (?:use|service)|"
    r"enable javascript|lorem ipsum|sign up for our newsletter|subscribe to our newsletter|click here|read more)\b"
)


def bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_in_repeated_windows(words: Column, size: int = 5) -> Column:
    """How many words stand in a run of ``size`` words that occurs twice or more."""

    def marked(runs: Column) -> Column:
        pairs = F.sort_array(F.arrays_zip(runs.alias("run"), F.sequence(F.lit(0), F.size(runs) - 1).alias("at")))
        return bound(pairs, covered)

    def covered(pairs: Column) -> Column:
        def same(x: Column, other: Column) -> Column:
            return F.coalesce(x["run"] == F.get(pairs, other)["run"], F.lit(False))

        repeated = F.filter(pairs, lambda x, i: same(x, i + 1) | ((i > 0) & same(x, F.greatest(i - 1, F.lit(0)))))
        starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
        zero = F.struct(F.lit(0).alias("count"), F.lit(0).alias("end"))
        return F.aggregate(
            starts,
            zero,
            lambda done, at: F.struct(
                (done["count"] + at + size - F.greatest(at, done["end"])).alias("count"), (at + size).alias("end")
            ),
            lambda done: done["count"],
        )

    def of(w: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(w) - (size - 1)), lambda at: F.xxhash64(F.slice(w, at, size)))
        counted = bound(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(marked(r)))
        return F.when(F.size(w) < size, F.lit(0)).otherwise(counted)

    return bound(words, of)


def line_passes(line: Column) -> Column:
    """Whether a line reads as prose: it has a sentence mark, few loud marks, and no stock phrase."""
    words = F.regexp_count(line, F.lit(WORD))
    return (
        line.rlike(SENTENCE_END)
        & (F.regexp_count(line, F.lit(LOUD_MARK)) * 5 <= words)
        & ~((words <= 25) & line.rlike(BOILERPLATE))
    )


def judgement(text: Column, least_kept: float) -> Column:
    """All that is measured in a text, its ``cleaned`` form and whether it is ``kept``, as one struct."""

    def measures(words: Column, lines: Column, good: Column) -> Column:
        repeated = words_in_repeated_windows(words)
        return bound(repeated, lambda n_repeat: bound(F.array_join(good, "\n"), lambda cleaned: result(words, lines, n_repeat, cleaned)))

    def result(words: Column, lines: Column, n_repeat: Column, cleaned: Column) -> Column:
        n_words, word_chars = F.size(words).cast("bigint"), F.length(F.array_join(words, "")).cast("bigint")
        failed = (n_words < 10) | (100 * n_repeat.cast("bigint") > 20 * n_words)
        left = F.length(F.regexp_replace(cleaned, r"[\x20\x09-\x0D]+", ""))
        return F.struct(
            n_words.alias("n_words"),
            word_chars.alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL)).cast("bigint").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
            n_repeat.cast("bigint").alias("n_repeat_words"),
            failed.alias("base_failed"),
            (~failed & (left >= least_kept * word_chars)).alias("kept"),
            cleaned.alias("cleaned"),
        )

    text = F.coalesce(text, F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    return bound(
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        lambda words: bound(filled, lambda lines: bound(F.filter(lines, line_passes), lambda good: measures(words, lines, good))),
    )


def measure_documents(
    documents: DataFrame, least_kept: float = 0.5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under ten words, or over a fifth of them in repeated
    runs) and ``kept``.

    Null and empty texts have no words, so they fail.  Repeated rows give repeated results.
    Other columns are neither read nor returned.
    """
    judged = documents.select(id_column, judgement(F.col(text_column), least_kept).alias("_judged"))
    return judged.select(id_column, "_judged.*").drop("cleaned")


def clean_documents(
    documents: DataFrame, least_kept: float = 0.5, text_column: str = "text", length_column: str = "n_chars"
) -> DataFrame:
    """The documents that ``measure_documents`` keeps, without their failing lines.

    All columns stay; ``n_chars``, if there is one, follows the new text.
    """
    none = F.array().cast("array<string>")
    # A list of one text or none: unlike a filter, exploding it can't lead Spark to judge each text twice.
    kept = bound(judgement(F.col(text_column), least_kept), lambda j: F.when(j["kept"], F.array(j["cleaned"])).otherwise(none))
    cleaned = documents.select("*", F.explode(kept).alias("_cleaned"))
    new = {text_column: F.col("_cleaned")}
    if length_column in documents.columns:
        new[length_column] = F.length("_cleaned").cast(documents.schema[length_column].dataType)
    return cleaned.withColumns(new).select(*documents.columns)
