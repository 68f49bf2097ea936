"""A corpus cleaned in stages: each works on the documents that the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loanrisk.llm import decontamination, pieces, secrets, shingle_join, toxicity
from loanrisk.llm.storage import limit_batches, stored
from loanrisk.session import new_run_folder
from loanrisk.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier chain finds toxic; none if the labels are too few to fit it."""
    limit_batches(spark)
    chain = toxicity.fitted_chain(spark, docs, sf_dir)
    scored = toxicity.with_toxicity(docs, chain, "toxicity_chances")
    return scored.where(~toxicity.is_toxic(chain, "toxicity_chances")).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of similar ones."""
    limit_batches(spark)
    groups = shingle_join.similar_documents(docs, new_run_folder(spark, "pipeline-copies"))
    copies = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    limit_batches(spark)
    return decontamination.remove_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"),
                                                     new_run_folder(spark, "pipeline-benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, tokens and keys in the texts by a mark."""
    return secrets.redact_secrets(docs, new_run_folder(spark, "pipeline-secrets"))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: piece ids, the bytes each piece stands for, and the decoded text."""
    limit_batches(spark)
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_copies", without_near_copies),
    ("benchmark_decontamination", without_benchmark_text),
    ("secret_scan", without_secrets),
    ("piece_encoding", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored before the next one starts."""
    folder = new_run_folder(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
