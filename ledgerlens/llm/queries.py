"""The operators of this package applied to whole tables of a corpus folder.

Each function takes the session and the folder that holds the tables.  Those
that tokenise read ``word_bpe_49k.json`` from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.class_lm import score_texts
from ledgerlens.llm.decontaminate import benchmark_passages
from ledgerlens.llm.license_scan import find_licenses
from ledgerlens.llm.line_dedup import dedup_lines
from ledgerlens.llm.near_dedup import near_duplicates
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.perplexity_rules import judge_quality
from ledgerlens.llm.secret_scan import find_secrets
from ledgerlens.llm.separator_scan import count_tokens
from ledgerlens.llm.sharding import shard_documents
from ledgerlens.llm.url_filter import UNWANTED, judge_urls, site_rule
from ledgerlens.llm.whitening import whiten

#: Sites that are allowed or blocked whatever else their URLs hold.
SITES = [
    site_rule("allow", "org/"), site_rule("block", "example.org/es/"), site_rule("block", "example.org/en/1"),
    site_rule("allow", "com/fr/"), site_rule("block", "com/de/"),
]


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text after repeated passages were cut."""
    return dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document goes in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path(), end=2).drop("ids")


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence statement in the documents."""
    return find_licenses(read_table(spark, folder, "documents"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents; a tenth of them is held out from training."""
    rest = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10
    docs = read_table(spark, folder, "documents").select(F.struct("doc_id", (rest == 0).alias("held_out")).alias("id"), "text")
    scores = score_texts(docs, docs.filter(~F.col("id.held_out")), id="id")
    return scores.select("id.doc_id", "id.held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, perplexity and verdict for every document."""
    return judge_quality(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, counted in flat token files."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_path(), end=49407)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards, by its key."""
    rows = shard_documents(read_table(spark, folder, "documents"), 40)
    return rows.select(F.col("key").alias("doc_id"), "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_passages(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), "contaminated")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, and the one document kept of each group."""
    return near_duplicates(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked, and by which rule."""
    return judge_urls(read_table(spark, folder, "pages"), SITES + UNWANTED)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials, with counts of those in known forms."""
    found = find_secrets(read_table(spark, folder, "documents"))
    known = F.filter("secrets", lambda s: s.kind != "random")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's coordinates along the eight directions in which vectors differ most."""
    return whiten(read_table(spark, folder, "embeddings"))
