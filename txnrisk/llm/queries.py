"""The operators of this package applied to whole tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import (
    exact_dedup,
    near_dedup,
    packing,
    pieces,
    quality_model,
    quality_rules,
    ranked_search,
    repeats,
    secrets,
    token_counts,
    url_filter,
    vector_dedup,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    """The path of a tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays of its group of equal texts."""
    return exact_dedup.copy_groups(spark, table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates: similarity 0.85 on sets of five-word shingles."""
    return near_dedup.near_copies(spark, table(spark, data_dir, "documents"), 85)


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text counts, the quality rules it failed and whether it stays."""
    judged = quality_rules.judged(table(spark, data_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with a checksum of its ids and its place in a training sequence."""
    rows = packing.packed(spark, table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"))
    return rows.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "step_group"
    )


def encoded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number and digest of its ids, and the digest of the text they decode to."""
    rows = pieces.encoded(spark, table(spark, data_dir, "documents"), tokenizer("piece_bpe_32k.model"))
    return rows.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the secrets found in it."""
    kinds = ", ".join(f"'{kind}'" for kind in secrets.BASE_KINDS)
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    certain = f"filter(spans, s -> s.kind in ({kinds}))"
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in secrets.BASE_KINDS]
    return secrets.scanned(table(spark, data_dir, "documents")).select(
        "doc_id",
        *counts,
        F.sha2(F.expr(listed.format(certain)), 256).alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with what is left of it when passages that repeat in the corpus are removed."""
    rows = repeats.without_repeats(spark, table(spark, data_dir, "documents"))
    removed = F.expr("aggregate(removed, 0L, (n, s) -> n + s.end - s.start)")
    return rows.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with the verdict on its URL: that of the longest rule, else that of trees on lexical features."""
    pages = table(spark, data_dir, "pages")
    return url_filter.verdicts(pages, url_filter.fitted(spark, url_filter.labelled_by_words(pages)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with a quality score; a fifth of the labels is held out."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality_model.fitted(spark, docs, table(spark, data_dir, "labels").where(~held_out))
    return quality_model.scored(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def tokens_after_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its tokens before and after e-mail addresses are masked."""
    rows = token_counts.recounted(spark, table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.tiktoken"))
    return rows.select("doc_id", *token_counts.COUNTS)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its number of near duplicates of the same label and the group they form."""
    return vector_dedup.linked_vectors(spark, table(spark, data_dir, "embeddings"), 0.98)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best, by shared terms."""
    return ranked_search.ranked(spark, table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), 10)
