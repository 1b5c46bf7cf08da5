"""From raw documents to packed training sequences, in five stages.

Low-quality documents go, repeated passages are removed, one document of
each near-duplicate group stays, personal data is masked, and what is left is
packed into sequences. Each stage is written as Parquet and read back, so a
lost executor costs part of one stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendwalk.llm.jobs import packing_report
from friendwalk.llm.line_windows import remove_repeated_passages
from friendwalk.llm.near_duplicates import keep_one_of_each_group
from friendwalk.llm.packing import pack_documents
from friendwalk.llm.personal_data import redact
from friendwalk.llm.quality_words import fit_quality_words, score_quality
from friendwalk.llm.texts import read_documents, read_labels
from friendwalk.llm.token_counts import tokenizer_file
from friendwalk.session import materialize, scratch_path


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keeps_further_columns(stage: Stage) -> Stage:
    """The stage with columns beyond ``COLUMNS`` under names that no operator uses, so that it can't replace them."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = {c: c if c in COLUMNS else f"further_column_{k}" for k, c in enumerate(docs.columns)}
        kept = stage(spark, docs.withColumnsRenamed(names), sf_dir)
        return kept.withColumnsRenamed({new: old for old, new in names.items()})

    return run_stage


@keeps_further_columns
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from the labelled ones among ``docs``."""
    model = fit_quality_words(docs, read_labels(spark, sf_dir))
    return score_quality(docs, model).where(F.col("predicted") == 1).select(docs.columns)


def with_true_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` counted again, after a stage has changed texts; null texts keep theirs."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


@keeps_further_columns
def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document already holds."""
    return with_true_length(remove_repeated_passages(docs, scratch_path(spark, "line-windows")).select(docs.columns))


@keeps_further_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    return keep_one_of_each_group(docs, scratch_path(spark, "simhash"), shingle_words=3, max_distance=2)


@keeps_further_columns
def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return with_true_length(redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return packing_report(pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), scratch_path(spark, "packing")))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    work = scratch_path(spark, "pipeline")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{work}/{name}")
    return docs
