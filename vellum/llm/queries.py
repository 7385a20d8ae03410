"""The corpus operators as jobs over a folder of tables (``documents``, ``pages``, ``embeddings``, ``labels``)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm import (
    centroids,
    html_text,
    merkle,
    mixing,
    neighbours,
    phrases,
    pieces,
    privacy,
    repeats,
    secrets,
    sharding,
    simhash,
    toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle=4, max_bits=4)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(_table(spark, folder, "pages"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's Merkle fingerprint, and how it compares with an edited text and with another document."""
    return merkle.compare_with_edits(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources at 5 : 2 : 1 takes."""
    return mixing.mix_report(_table(spark, folder, "documents"), weights=(5, 2, 1), most=3.0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learned from ``labels``."""
    return toxicity.toxicity_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every string in the documents that may be a secret, and whether it is one; the string itself is not shown."""
    found = secrets.scan_secrets(_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "path", "start", "n_chars", F.sha2("candidate", 256).alias("candidate_sha256"), "score", "is_secret"
    )


def document_tokens(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Every document as token ids of a SentencePiece model (default: the 32k BPE model in TOKENIZER_DIR)."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_documents(_table(spark, folder, "documents"), Path(path).read_bytes())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    embeddings = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"), k=20)


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document shows personal data, and terms that give it away."""
    return privacy.find_private_spans(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once passages of 50 bytes or more that an earlier document has are removed."""
    kept = repeats.remove_repeats(_table(spark, folder, "documents"), length=50)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every 64-dimensional vector's cluster after ten rounds with eight centroids."""
    return centroids.cluster_vectors(_table(spark, folder, "embeddings"), k=8, rounds=10, seed=3, dimensions=64)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.mine_phrases(_table(spark, folder, "documents"), longest=4, least=30, absorbed=80, top=2000)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards that hold near equal numbers of bytes."""
    dealt = sharding.shard_documents(_table(spark, folder, "documents"), shards=8)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
