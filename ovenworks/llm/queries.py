"""The operators of this package over a folder of tables, with the settings used in production.

Every function takes a session and the folder of the Parquet tables, reads the whole table its
operator is meant for, and returns one row per document or page unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenworks.llm import (
    fingerprints,
    lexical_search,
    licenses,
    line_rules,
    main_text,
    neighbour_quality,
    personal_data,
    piece_lattice,
    tiling,
    toxicity,
    url_rules,
    warc_archive,
    word_runs,
)
from ovenworks.session import work_dir

#: Prefixes of hosts and paths, and what becomes of pages under them.
URL_RULES = """VALUES
    ('org', '/', 'allow'),
    ('example.org', '/es/', 'block'),
    ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'),
    ('com', '/de/', 'block')
    AS rules(host, path, verdict)"""


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def model_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in each document.  ``score`` is 1 where a licence is named word for
    word, less by the share of edits where one is only recognised, and 0 without any notice."""
    found = licenses.find_notices(table(spark, folder, "documents"))
    names = ", ".join(f"'{n.words}'" for n in licenses.LICENCE_NAMES)
    listed = "array_join(array_sort(array_distinct(transform({0}, x -> x.label))), ',')"
    return found.withColumn("named", F.expr(f"filter(notices, x -> x.edits = 0 AND x.words IN ({names}))")).select(
        "doc_id",
        "n_words",
        F.expr("cast(size(named) AS bigint)").alias("n_base"),
        F.expr("array_min(transform(named, x -> x.first_word))").alias("first_word"),
        F.expr("array_max(transform(named, x -> x.first_word))").alias("last_word"),
        F.expr(listed.format("named")).alias("base_labels"),
        F.expr(listed.format("notices")).alias("labels"),
        F.expr("coalesce(array_max(transform(notices, x -> 1D - x.edits / length(x.words))), 0D)").alias("score"),
        F.expr("cast(size(notices) AS bigint)").alias("n_notices"),
    )


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of each document, the same in every run."""
    return piece_lattice.encode_documents(table(spark, folder, "documents"), piece_lattice.read_pieces(model_file()))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be used, and by which rule."""
    return url_rules.judge_urls(table(spark, folder, "pages"), spark.sql(f"SELECT * FROM {URL_RULES}"))


def is_held_out() -> Column:
    """A fifth of the document ids, which training leaves out, to test on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document.  A fifth of the ids is held out from training, to test on."""
    documents = table(spark, folder, "documents")
    held_out = is_held_out()
    model = neighbour_quality.train_quality_model(documents, table(spark, folder, "labels").where(~held_out))
    return neighbour_quality.score_documents(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def text_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """What the line and repetition rules measure in each document, and whether it is kept."""
    return line_rules.measure_documents(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    pages = table(spark, folder, "pages")
    # The URL travels along as part of the key, which saves a join.
    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html")
    return main_text.extract_main_text(keyed, id_column="page").select(
        "page.page_id", "page.url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive and list its records as read back."""
    archive = work_dir(spark, "warc")
    manifest = warc_archive.write_archive(table(spark, folder, "pages"), archive)
    return warc_archive.read_archive(manifest, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document and benchmark item that the document gives away."""
    return tiling.benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return fingerprints.near_duplicate_groups(table(spark, folder, "documents"), shingle=3, max_bits=2)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts, a digest of the sure spans, and all spans."""
    documents = table(spark, folder, "documents")
    found = personal_data.find_personal_data(documents, personal_data.span_classifier(documents))
    sure = ", ".join(f"'{k}'" for k in personal_data.SURE_KINDS)
    listed = "array_join(transform({0}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id",
        *(F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) AS bigint)").alias(f"n_{k}") for k in personal_data.SURE_KINDS),
        F.expr(f"sha2({listed.format(f'filter(spans, s -> s.kind IN ({sure}))')}, 256)").alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"),
    )


def repeated_passages(documents: DataFrame) -> DataFrame:
    """For each document how many periodic runs of words it holds, the longest one (the first of several),
    and digests of all runs and of the text without repetitions."""
    found = word_runs.find_runs(documents).withColumn(
        "longest", F.expr("array_max(transform(runs, r -> struct(r.length AS length, -r.start AS back, -r.period AS period)))")
    )
    listed = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')"
    return found.select(
        "doc_id",
        F.expr("cast(size(runs) AS bigint)").alias("n_runs"),
        F.expr("-longest.back").alias("start"),
        F.expr("longest.length").alias("length"),
        F.expr("-longest.period").alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.expr(f"sha2({listed}, 256)").alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document.  A fifth of the ids is held out from training, to test on."""
    documents = table(spark, folder, "documents")
    model = toxicity.train_toxicity_model(documents, table(spark, folder, "labels").where(~is_held_out()))
    return toxicity.score_documents(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def lexical_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by their words."""
    return lexical_search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
