"""From raw documents to packed training sequences.

Five stages, each a function of the session, the documents that the stage
before kept, and the folder of the other tables.  ``run`` applies them in turn
and stores what each one returns, so that a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontaminate import benchmark_passages
from ledgerlens.llm.frames import stored
from ledgerlens.llm.line_dedup import dedup_lines
from ledgerlens.llm.near_dedup import drop_near_duplicates
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.perplexity_rules import keep_good
from ledgerlens.llm.queries import read_table, tokenizer_path


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of good quality."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that earlier ones hold; those that consist of such passages go."""
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")
    cut = F.col("lines_cut") > 0
    kept = dedup_lines(docs.select("doc_id", "text", rest)).filter(~cut | F.col("text").rlike(r"\S"))
    columns = {c: F.col("rest")[c] for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(cut, F.length("text").cast("long")).otherwise(columns["n_chars"])
    return kept.select(*[columns[c].alias(c) for c in docs.columns])


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't contaminated by the benchmark, without the few passages they may hold."""
    found = benchmark_passages(docs, read_table(spark, sf_dir, "benchmark")).filter(~F.col("contaminated"))
    hit = F.col("n_hit") > 0
    clean = {"text": F.col("cleaned"), "n_chars": F.length("cleaned").cast("long")}
    return found.select(*[
        F.when(hit, clean[c]).otherwise(F.col("row")[c]).alias(c) if c in clean else F.col("row")[c].alias(c)
        for c in docs.columns])


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of tokenised documents with their places in training sequences."""
    return pack_documents(docs, tokenizer_path(), end=2)


STAGES = [
    ("quality", quality),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
