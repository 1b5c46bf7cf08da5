"""One job per document operator: reads the tables of a folder, returns the operator's result as a report.

Each takes ``(spark, tables_dir)``, works on the whole ``documents`` table and
returns ``doc_id`` with numbers and digests that can be compared between
runs; the operators themselves return texts, spans, pieces and files.
Tokenizer files lie in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendwalk.llm import (best_fit, byte_pairs, collocations, line_windows, near_duplicates, packing, personal_data,
                            phrase_prints, quality_trees, quality_words, sharding, token_counts)
from friendwalk.llm.texts import read_documents, read_labels
from friendwalk.session import scratch_path


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are fit for training, with the statistics that the fixed rules use."""
    documents = read_documents(spark, tables_dir)
    trees = quality_trees.fit_quality_trees(documents, read_labels(spark, tables_dir))
    return quality_trees.apply_quality_rules(documents.select("doc_id", "text"), trees).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "quality_score")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by three-word shingles and at most two differing bits."""
    groups = near_duplicates.near_duplicate_groups(read_documents(spark, tables_dir), scratch_path(spark, "simhash"),
                                                   shingle_words=3, max_distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, and whether the model could have learned from its label."""
    documents = read_documents(spark, tables_dir)
    model = quality_words.fit_quality_words(documents, read_labels(spark, tables_dir))
    return quality_words.score_quality(documents.select("doc_id", "text"), model).select(
        "doc_id", "held_out", "score", "predicted")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which ones exceed a context of 2048 tokens."""
    counted = token_counts.count_tokens(read_documents(spark, tables_dir).select("doc_id", "text"),
                                        token_counts.tokenizer_file("word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A place in one of eight shards of nearly equal bytes for every document."""
    placed = sharding.shard_records(read_documents(spark, tables_dir), scratch_path(spark, "shards"), n_shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def phrase_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fingerprint of every document, and how it holds up when half of the text is replaced."""
    found = phrase_prints.fingerprint_edits(read_documents(spark, tables_dir).select("doc_id", "text"))
    return found.select("doc_id", "n_chars", F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
                        "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data, with counts by kind."""
    marked = personal_data.with_personal_spans(read_documents(spark, tables_dir).select("doc_id", "text"))
    spans = F.col("personal_spans")
    counts = [personal_data.count_of(spans, k).alias(f"n_{name}")
              for k, name in enumerate(personal_data.BASE_KINDS)]
    base = personal_data.written(F.filter(spans, lambda s: s["rank"] < len(personal_data.BASE_KINDS)))
    return marked.select("doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"),
                         personal_data.written(spans).alias("spans"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    encoded = byte_pairs.encode_and_decode(read_documents(spark, tables_dir).select("doc_id", "text"),
                                           token_counts.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(read_documents(spark, tables_dir),
                                    token_counts.tokenizer_file("byte_bpe_50k.json"), scratch_path(spark, "packing"))
    return packing_report(pieces)


def packing_report(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one already holds."""
    cleaned = line_windows.remove_repeated_passages(read_documents(spark, tables_dir).select("doc_id", "text"),
                                                    scratch_path(spark, "line-windows"))
    return cleaned.select("doc_id", "n_removed_lines", "text")


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words keep together most."""
    return collocations.mine_collocations(read_documents(spark, tables_dir), scratch_path(spark, "phrases"))


def best_fit_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where whole documents lie in as few sequences of 2048 tokens as best-fit decreasing needs."""
    pieces = best_fit.pack_best_fit(read_documents(spark, tables_dir), token_counts.tokenizer_file("word_bpe_49k.json"),
                                    scratch_path(spark, "best-fit"))
    return pieces.drop("ids")
