"""Helpers to run Python over Arrow batches of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 16 << 20


def documents(spark, tables: str) -> DataFrame:
    """The landed ``documents`` table of a folder."""
    return spark.read.parquet(f"{tables.rstrip('/')}/documents.parquet")


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no column called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text: very long
    documents must not add up to a batch that fills a worker's memory."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * size / max(1, batch.column(text).nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_texts(docs: DataFrame, work: Callable[[list], dict], schema: str, binary: bool = False, size: int = CHUNK_BYTES) -> DataFrame:
    """One output row per document: ``doc_id`` and what ``work`` returns.

    ``work`` gets a list of texts (bytes if ``binary``; null counts as empty) of
    about ``size`` bytes
    and returns a list for each column of ``schema``, the columns after
    ``doc_id``.
    """
    fields = StructType.fromDDL(schema)
    out_schema = StructType([docs.schema["doc_id"], *fields])
    types = to_arrow_schema(fields)

    def run(batches):
        for batch in chunks(batches, size=size):
            done = work(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(done[f.name], f.type) for f in types)],
                ["doc_id", *types.names])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", (text.cast("binary") if binary else text).alias("text")).mapInArrow(run, out_schema)
