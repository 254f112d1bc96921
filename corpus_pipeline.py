"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, sf_dir)``: the documents that the stage before it kept, and the
folder of the tables.  All but the last return documents with all their columns.  ``run`` writes
each stage's result to the session's shared folder and goes on from there, so a lost executor or a
failed stage never costs the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ovenworks.llm import fingerprints, line_rules, personal_data, piece_lattice, queries, tiling
from ovenworks.session import work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that aren't prose, and documents that repeat themselves or lose too much."""
    return line_rules.clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return fingerprints.one_per_group(docs, shingle=3, max_bits=2)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that give away benchmark items."""
    return tiling.without_benchmark(docs, queries.table(spark, sf_dir, "benchmark"))


def personal_data_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    return personal_data.redact_documents(docs, personal_data.span_classifier(docs))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as a sampled sequence of pieces."""
    return piece_lattice.encode_documents(docs, piece_lattice.read_pieces(queries.model_file()))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("personal_data", personal_data_redaction),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the last one's rows."""
    folder = work_dir(spark, "corpus")
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
