"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic) and `benchmark`
(item_id, text). Every query takes `(spark, data_dir)` and processes all documents.
"""

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbortally.llm import (
    bpe,
    decontamination,
    jaccard_join,
    kneser_ney,
    language_id,
    pseudonyms,
    quality,
    secret_scan,
    toxicity,
    training_order,
)
from arbortally.operators.joins import lookup_join
from arbortally.scratch import new_scratch_path
from arbortally.sources.tables import read_table

PSEUDONYM_SECRET_CONF = "spark.arbortally.pseudonymSecret"
_DEV_SECRET = "for trial runs only"

_log = logging.getLogger(__name__)


def load_tokenizer(path: str | None = None) -> bpe.BytePairTokenizer:
    """Load the 50,257-token byte-level tokenizer from directory `path` (default: TOKENIZER_DIR)."""
    return bpe.BytePairTokenizer(
        Path(path or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymisation secret, or warn and fall back to a public default."""
    secret = spark.conf.get(PSEUDONYM_SECRET_CONF, None)
    if not secret:
        _log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_SECRET_CONF
        )
    return secret or _DEV_SECRET


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shuffled shards and read the records back, with their tokens hashed."""
    shard_dir = new_scratch_path(spark, "shards")
    docs = read_table(spark, data_dir, "documents")
    training_order.write_shards(docs, load_tokenizer(), shard_dir, key="epoch 1")
    records = training_order.read_shards(spark, shard_dir)
    return records.withColumn("tokens_sha256", F.sha2("tokens", 256)).drop("tokens")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with models trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_in_fold(0, of=5)
    )
    models = language_id.train_language_models(docs.filter(~F.col("held_out")))
    return language_id.identify_languages(
        docs.select("doc_id", "held_out", "text"), models
    ).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and `keep` flag, training on all labelled high quality."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    good_ids = (
        read_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
        .distinct()
    )
    return quality.classify(
        docs, kneser_ney.train(lookup_join(docs, good_ids, ["doc_id"], "left_semi"))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the regex-based findings."""
    docs = read_table(spark, data_dir, "documents")
    regex_kinds = ("assign", "access", "hex")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return secret_scan.find_secrets(docs).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in regex_kinds
        ],
        F.sha2(secret_scan.format_spans(filter_by_kind(*regex_kinds)), 256).alias(
            "base_sha256"
        ),
        secret_scan.format_spans(F.col("secrets")).alias("spans"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII pseudonymised, plus replacement counts per PII type."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, get_pseudonym_secret(spark))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 75% of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _is_in_fold(2, of=4)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", "toxic")
    )
    model = toxicity.train(lookup_join(docs, labels.distinct(), ["doc_id"]))
    return toxicity.classify(docs.withColumn("held_out", held_out), model).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(docs, benchmark).drop("text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its link count."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return jaccard_join.assign_similarity_classes(docs).select(
        "doc_id", "class_id", "n_links"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(docs, load_tokenizer(), with_decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.btrim(F.to_json("token_ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of `doc_id` modulo `of` equals `fold`. A null ID is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
