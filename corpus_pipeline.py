"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables beside
``documents``, and returns all that is left of ``docs`` in the same columns; the
last returns token ids. Stages are stored between one another, so a failed one
can be run again from its predecessor's output.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from vellum.llm import mixing, pieces, secrets, simhash, toxicity
from vellum.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score as toxic go."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_bits=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Secrets in the texts give way to a mark."""
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents are repeated or left out until their sources weigh 5 : 2 : 1 in turn."""
    return mixing.mixed_documents(docs, weights=(5, 2, 1), most=3.0)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts become token ids of the 32k SentencePiece model in TOKENIZER_DIR."""
    return pieces.encode_documents(docs, Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source_mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` of the folder ``sf_dir``; each one's output is stored for the next."""
    stored = run_folder(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{stored}/{name}")
        docs = spark.read.parquet(f"{stored}/{name}")
    return docs
