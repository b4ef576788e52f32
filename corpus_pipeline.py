"""Clean a corpus and pack it for training, stage by stage.

Every stage takes (spark, docs, tables) and returns a DataFrame; it is written
as Parquet and read again as the next stage's documents. All but the last keep
the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import lines, packing, privacy, simhash, toxicity
from tickwise.llm.batches import documents, unused
from tickwise.session import checkpoint_root


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars`` as the text now is, if the table has it."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def without_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the classifier does not call toxic."""
    labels = spark.read.parquet(f"{tables.rstrip('/')}/labels.parquet")
    return docs.where(toxicity.toxic_score(toxicity.fit(docs, labels)) < 0.5)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, each shared line only in the first that holds it."""
    return _measured(lines.drop_repeated_lines(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, the one of smallest ``doc_id``, of each group of near
    duplicates. Rows without a ``doc_id`` stay, and so do all rows that share a
    ``doc_id`` that is kept."""
    first, kept = unused(docs, "_first"), simhash.near_duplicates(docs, shingle=3, radius=3)
    firsts = kept.where("doc_id = component_id").select(F.col("doc_id").alias(first)).distinct()
    return docs.join(firsts, F.col("doc_id") == F.col(first), "left_semi").unionByName(docs.where("doc_id is null"))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with personal data in them replaced."""
    return _measured(privacy.sanitised(docs))


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' tokens in sequences of 1024, mixed by source."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), length=1024, end_id=0)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near dedup", without_near_duplicates),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to a folder's documents. Each result is written below
    the shared checkpoint folder, and the packed sequences stay there."""
    folder = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = documents(spark, tables)
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
