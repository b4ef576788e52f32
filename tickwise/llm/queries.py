"""One job per operator over a folder of tables, with production parameters.

Each takes (spark, tables) and returns a DataFrame with one row per document
unless stated; long outputs (ids, texts, spans) are given as digests.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (
    bpe, collocations, language_model, lines, packing, privacy, search, secrets, sharding, simhash, toxicity, vector_codes)
from tickwise.llm.batches import documents


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s.kind.isin(*kinds))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every text with a multilingual byte-level BPE vocabulary, and
    decode the ids again."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    coded = bpe.decode_documents(bpe.encode_documents(documents(spark, tables), ranks), ranks)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens, mixed by source. A row
    per piece."""
    pieces = packing.pack(documents(spark, tables), _tokenizer("byte_bpe_50k.tiktoken"), length=1024, end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are at most three bits apart."""
    found = simhash.near_duplicates(documents(spark, tables), shingle=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Keep each line that several documents share only in the first of them."""
    kept = lines.drop_repeated_lines(documents(spark, tables), min_chars=10, n_lines="n_lines", n_dropped="n_dropped")
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def personal_data_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Find direct identifiers in every text, and terms that give them away."""
    found = privacy.with_private_spans(documents(spark, tables).select("doc_id", "text"), "found")
    return found.select(
        "doc_id", *[F.size(_kinds(F.col("found"), k)).cast("long").alias(f"n_{k}") for k in privacy.KINDS],
        F.sha2(_listed(_kinds(F.col("found"), *privacy.KINDS)).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"))


def _remainder(n: int) -> Column:
    """A stable fold of documents by their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Score every text by a language model of nine tenths of the documents."""
    found = language_model.score_documents(documents(spark, tables), learn=_remainder(10) != 0)
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Score every text for toxicity; a fifth of the labels is held out."""
    docs = documents(spark, tables)
    labels = spark.read.parquet(f"{tables.rstrip('/')}/labels.parquet")
    score = toxicity.toxic_score(toxicity.fit(docs, labels, allowed=_remainder(5) != 0))
    return docs.select("doc_id", (_remainder(5) == 0).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best documents by BM25 for every fiftieth document as a query,
    with its whole text. A row per query and rank."""
    docs = documents(spark, tables)
    queries = docs.where("doc_id % 50 = 0").select(F.col("doc_id").alias("query_id"), "text")
    return search.search(search.build_index(docs), queries, k=10)


def secrets_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Find credentials in every text and count the basic kinds."""
    found = secrets.secret_spans(documents(spark, tables))
    return found.select(
        "doc_id", *[F.size(_kinds(F.col("found"), k)).cast("long").alias(f"n_{k}") for k in secrets.BASE_KINDS],
        F.sha2(_listed(_kinds(F.col("found"), *secrets.BASE_KINDS)).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"))


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Put every document into one of 16 shards by its id, and say where it
    would stand with one shard more."""
    rows = documents(spark, tables).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        sharding.rendezvous_shard(F.col("doc_id"), [1] * 16).alias("shard"),
        sharding.rendezvous_shard(F.col("doc_id"), [1] * 17).alias("grown_shard"))
    return sharding.with_slots(rows).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def compressed_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Code every embedding in four bytes, with its error and that of all
    vectors of its label."""
    vectors = spark.read.parquet(f"{tables.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding", "label")
    coded, books = vector_codes.compress(vectors, parts=4, entries=256, rounds=4)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Each language's 2000 strongest collocations of two or three words. A row
    per phrase."""
    found = collocations.collocations(documents(spark, tables), depth=3, least=10, top=2000, inside=50)
    return found.withColumnRenamed("total", "n").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
