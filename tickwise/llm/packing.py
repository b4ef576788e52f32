"""Packing of documents into training sequences with a controlled mixture.

Each source is a queue of tokens. Rounds of ``window`` tokens visit the queues
in turn, and each gives its share: its target proportion of the round. A share
under ``quantum`` tokens is not served but carried as a deficit until it is
worth a turn, so small sources give whole stretches now and then. This deficit
round robin is solved in closed form: turn k of a source covers a known range
of its tokens and falls into a known round, so every document finds its places
from running totals, and no task has to walk a queue.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.batches import chunks
from tickwise.llm.vocabulary import SPLIT, CachedEncoder, load_ranks
from tickwise.operators.prefix import running_sums
from tickwise.session import materialize


@functools.lru_cache(maxsize=1)
def _encoder(shared) -> CachedEncoder:
    """One encoder per Python worker, kept from task to task with its memory."""
    import tiktoken

    coder = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={})
    return CachedEncoder(lambda text: coder.encode_to_numpy(text).astype("<u2").tobytes())


def _tokenised(docs: DataFrame, rank_file: str, end_id: int, source: str) -> DataFrame:
    """``row`` (unique), ``doc_id``, ``source``, ``n`` and the ids in two bytes each."""
    ranks = load_ranks(rank_file)
    if max(ranks.values()) >= 1 << 16:
        raise ValueError("ids must fit two bytes")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    end = np.array([end_id], "<u2").tobytes()

    def run(batches):
        for batch in chunks(batches):
            ids = [_encoder(shared)(text) + end for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array([len(i) // 2 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "source", "n", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
                       F.coalesce("text", F.lit("")).alias("text"))
    coded = rows.mapInArrow(run, f"doc_id {kind}, source string, n long, ids binary")
    return materialize(coded.select(F.monotonically_increasing_id().alias("row"), "*"))


def _turns(sizes: DataFrame, targets: dict[str, float] | None, window: int, quantum: int) -> DataFrame:
    """Per source: ``rounds`` until its queue is empty, number of ``turns`` in
    them, tokens per turn (``step``) and how many turns have one more."""
    if targets and (min(targets.values()) <= 0 or sum(targets.values()) > 1 + 1e-9):
        raise ValueError("targets must be above 0 and add up to 1 at most; leave out documents that are not to be packed")
    queues = sizes.groupBy("source").agg(F.sum("n").alias("tokens"))
    aimed = F.create_map(*[F.lit(x) for pair in targets.items() for x in pair])[F.col("source")] if targets else F.lit(None).cast("double")
    queues = queues.withColumn("aimed", aimed)
    total = queues.agg(F.coalesce(F.sum("aimed"), F.lit(0.0)).alias("taken"), F.sum(F.when(F.col("aimed").isNull(), F.col("tokens"))).alias("others"))
    queues = queues.join(F.broadcast(total))
    # Sources without a target divide what the others leave, by their size.
    left = F.greatest(1 - F.col("taken"), F.lit(1e-3))
    share = F.coalesce("aimed", left * F.col("tokens") / F.col("others"))
    rounds = F.greatest(F.lit(1), F.ceil(F.col("tokens") / (share * window))).cast("long")
    return (queues.withColumn("rounds", rounds)
            .withColumn("turns", F.greatest(F.lit(1), F.least("rounds", F.expr(f"tokens div {quantum}"))))
            .selectExpr("source", "rounds", "turns", "tokens div turns as step", "tokens % turns as longer"))


def pack(docs: DataFrame, rank_file: str, length: int = 1024, end_id: int = 0, source: str = "source",
         targets: dict[str, float] | None = None, window: int = 1 << 16, quantum: int = 1024) -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of ``length``.

    Returns a row per piece: ``doc_id``, ``start`` in the document, ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and the packed
    ``ids`` (little-endian unsigned 32-bit integers). Each token lies in one
    piece; only the last sequence can be short. ``targets`` gives proportions
    by source (above 0, adding up to 1 at most); sources without one divide the
    rest by their size. Every window keeps them until a queue is empty. By default
    each source keeps its own share, so all queues end together. Null texts count as empty, null sources as one source.
    """
    tokens = _tokenised(docs, rank_file, end_id, source)
    sizes = tokens.select("row", "source", "n")
    queued = running_sums(sizes, ["source"], "row", {"end": "n"}, block_size=1 << 16)
    plan = materialize(_turns(sizes, targets, window, quantum))

    turn = lambda x: (f"case when {x} < longer * (step + 1) then {x} div (step + 1) "
                      f"else longer + ({x} - longer * (step + 1)) div step end")
    parts = (queued.join(plan, "source").withColumn("begin", F.col("end") - F.col("n"))
             .withColumn("turn", F.explode(F.expr(f"sequence({turn('begin')}, {turn('(end - 1)')})")))
             .withColumn("opens", F.expr("turn * step + least(turn, longer)"))
             .withColumn("closes", F.expr("opens + step + if(turn < longer, 1, 0)"))
             .selectExpr("row", "source", "((2 * turn + 1) * rounds) div (2 * turns) as round",
                         "greatest(begin, opens) - begin as start", "greatest(begin, opens) - opens as at",
                         "least(end, closes) - greatest(begin, opens) as size"))
    parts = materialize(parts)
    visits = parts.groupBy("round", "source").agg(F.sum("size").alias("size"))
    before = Window.partitionBy("round").orderBy("source").rowsBetween(Window.unboundedPreceding, -1)
    inside = visits.select("round", "source", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("inside"))
    rounds = parts.groupBy("round").agg(F.sum("size").alias("size"))
    ends = running_sums(rounds.withColumn("all", F.lit(0)), ["all"], "round", {"end": "size"})
    visits = inside.join(ends.selectExpr("round", "end - size as base"), "round")
    placed = parts.join(visits, ["round", "source"])
    return _cut(placed.selectExpr("row", "start", "size", "base + inside + at as place"), tokens, length)


def _cut(placed: DataFrame, tokens: DataFrame, length: int) -> DataFrame:
    """Cut placed stretches at sequence ends and fetch their ids."""
    pieces = (placed.withColumn("sequence_id", F.explode(F.expr(f"sequence(place div {length}, (place + size - 1) div {length})")))
              .withColumn("from", F.expr(f"greatest(place, sequence_id * {length})"))
              .selectExpr("row", "start + from - place as start", "sequence_id", f"from - sequence_id * {length} as offset",
                          f"least(place + size, (sequence_id + 1) * {length}) - from as length"))
    per_doc = pieces.groupBy("row").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("pieces"))

    def run(batches):
        for batch in batches:
            found = batch.column("pieces")
            rows = pc.list_parent_indices(found)
            flat = found.flatten()
            ids = batch.column("ids").to_pylist()
            at, size = (flat.field(c).to_numpy() for c in ("start", "length"))
            for first in range(0, len(rows), 20_000):
                part = slice(first, first + 20_000)
                cut = [np.frombuffer(ids[r], "<u2", n, 2 * s).astype("<u4").tobytes()
                       for r, s, n in zip(rows.to_numpy()[part], at[part], size[part])]
                own = rows[part]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(own), flat.field("start")[part], flat.field("length")[part], batch.column("n").take(own),
                     flat.field("sequence_id")[part], flat.field("offset")[part], pa.array(cut, pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("row", "doc_id", "n", "ids").join(per_doc, "row").select("doc_id", "n", "ids", "pieces").mapInArrow(
        run, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
