"""Prepares a document corpus for training: from raw documents to packed token sequences.

Each stage takes the session, the documents that the stage before kept, and the
folder with the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from scorecard.llm import decontaminate, near_duplicates, packing, secret_scan, toxicity
from scorecard.llm.tokens import load
from scorecard.operators.joins import broadcast_if_small
from scorecard.session import new_work_dir
from scorecard.sources.tables import read_table, replace_table, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that a model of the labelled ones scores as toxic."""
    texts, labels = (read_table(spark, table_path(data_dir, name)) for name in ("documents", "labels"))
    model = toxicity.fit_on(texts, labels)
    return docs.where(toxicity.toxicity(docs, model, F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that is at least 80 hundredths alike, the one with the smallest doc_id."""
    groups = near_duplicates.near_duplicates(docs, percent=80)
    dropped = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(broadcast_if_small(replace_table(dropped, new_work_dir(spark, "duplicates"))), "doc_id", "left_anti")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts; leave out documents that are mostly such passages."""
    return decontaminate.decontaminate(docs, read_table(spark, table_path(data_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mark in place of each secret."""
    return secret_scan.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and lay them out in training sequences."""
    return packing.pack(docs, load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is stored and read by the next."""
    docs = read_table(spark, table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = replace_table(stage(spark, docs, data_dir), new_work_dir(spark, name.replace(" ", "-")))
    return docs
