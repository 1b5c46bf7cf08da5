"""Helpers shared by the document operators: reading documents, Python columns from whole texts."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from friendwalk.sources.tables import table_path


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(tables_dir, "documents"))


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labels table: doc_id, quality, toxic."""
    return spark.read.parquet(table_path(tables_dir, "labels"))


def range_of(value: Column, splits: list, kind: str) -> Column:
    """Number of the sorted ``splits`` that are not above ``value``, found by binary search in the JVM.

    ``kind`` is the splits' DDL type; structs compare field by field.
    """
    table = F.from_json(F.lit(json.dumps(splits)), f"array<{kind}>")
    steps = [1 << k for k in reversed(range(max(len(splits), 1).bit_length()))]
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0),
                       lambda at, step: F.when(F.get(table, at + step - 1) <= value, at + step).otherwise(at))


def parse_fields(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def with_text_columns(df: DataFrame, fields: str, make: Callable[[], Callable[[list[str]], list]],
                      text: str = "text") -> DataFrame:
    """``df`` plus the columns that a Python function computes from each whole text.

    ``fields`` is a DDL list of the new columns. ``make`` runs once per task
    and returns the function, which takes a list of texts (null as the empty
    text) and returns one list of values per new column. Existing columns
    named like a new one are replaced; all others pass through unread.
    """
    added = parse_fields(fields)
    names = {f.name.lower() for f in added}
    kept = [f for f in df.schema.fields if f.name.lower() not in names]
    schema = T.StructType(kept + added.fields)
    arrow_types = [f.type for f in to_arrow_schema(added)]
    text_column = F.col(text).cast("string").alias("_whole_text")
    rows = df.select(text_column, *[F.col(f"`{f.name}`") for f in kept])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in sliced(batches):
            texts = [t or "" for t in batch.column(0).to_pylist()]
            values = compute(texts)
            arrays = batch.columns[1:] + [
                v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(values, arrow_types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.fieldNames())

    return rows.mapInArrow(run, schema)


def sliced(batches: Iterable[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int,
                    folds: int = 4, held_out_fold: int = 2) -> DataFrame:
    """``text`` and ``label`` of at most ``max_rows`` labelled documents outside the held-out fold.

    A document's fold is the CRC-32 of its id as text, modulo ``folds``. The
    rows are those with the smallest hash of their id, so a rerun draws the
    same sample. The sample's ids are bounded by ``max_rows`` and broadcast.
    """
    usable = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .where(fold_of(F.col("doc_id"), folds) != held_out_fold)
              .select(F.col("doc_id").alias("_labelled_id"), F.col(label).cast("int").alias("_label")))
    chosen = (usable.orderBy(F.xxhash64("_labelled_id"), "_labelled_id", "_label").limit(max_rows)
              .groupBy("_labelled_id").agg(F.max("_label").alias("label")))
    return (documents.select("doc_id", "text")
            .join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled_id"))
            .select("text", "label"))


def fold_of(doc_id, folds: int = 4):
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``; null ids count as the text ``null``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("null")).cast("binary")) % folds
