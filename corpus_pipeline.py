"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept.  Between stages the documents lie as Parquet in the
session's shared checkpoint folder, so a lost executor costs only the work of the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtally.llm.jaccard_join import group_documents
from crowdtally.llm.packing import pack_documents
from crowdtally.llm.quality_rules import apply_quality_rules
from crowdtally.llm.repeated_passages import cut_repeats
from crowdtally.llm.secret_scan import mask_secrets
from crowdtally.llm.tables import load, stored, tokenizer_file, unused_name, with_text, workspace


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    with workspace(spark):
        judged = apply_quality_rules(docs, load(spark, sf_dir, "labels"))
        rejected = stored(judged.where(~F.col("kept")).select("doc_id"), "rejected", result=True)
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    others = group_documents(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts; the documents stay."""
    kept = unused_name(docs, "kept_text")
    with workspace(spark):
        cut = cut_repeats(docs, whole_characters=True).where("n_removed > 0")
        cut = stored(cut.select("doc_id", F.col("kept").cast("string").alias(kept)).distinct(), "cut-texts", result=True)
    return with_text(docs.join(cut, "doc_id", "left"), F.coalesce(kept, "text")).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials that look live; copied examples and all other text stay."""
    return mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", drop_repeated_passages),
    ("secret scans", hide_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; the result says where each piece is packed.

    What the stages hand on, texts with their secrets included, is removed at the end.
    """
    docs = load(spark, sf_dir, "documents")
    with workspace(spark):
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"), result=stage is pack)
    return docs
