"""Sanitisation of personal data, with Spark's own functions only.

Direct identifiers (mail and network addresses, card and phone numbers) are
found by patterns. What is left can still give a person away: a word that the
corpus holds almost only together with one identifier tells as much as it does. The
disclosure of an identifier by a term is their pointwise mutual information
over the identifier's own information content: 1 means that the term's presence
settles it, 0 that it says nothing. Terms beyond a threshold are generalised to
a placeholder, and those that settle the identifier are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.batches import unused
from tickwise.session import materialize

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<start:int,kind_order:int,end:int,kind:string,value:string>>"
LOCAL = "[A-Za-z0-9._%+-]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"

#: Patterns that never go back over what they have read. A match can start only
#: where a run of its characters starts, or where the last match ended.
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the check-sum: every second one from the right
    counts double, less nine if that exceeds nine."""
    values = F.split(F.reverse(digits), "")
    doubled = F.transform(values, lambda d, i: F.element_at(
        F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), d.cast("int") + 1) * (i % 2) + d.cast("int") * (1 - i % 2))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


CHECKS = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
    "card": lambda v: F.when(F.length(_digits(v)).between(14, 19), _luhn(_digits(v))).otherwise(False),
    "phone": lambda v: F.length(_digits(v)).between(10, 15),
}


def _spans(text: Column, pattern: Column, kind: str, order: int) -> Column:
    """All matches of a pattern with their places in code points: the text
    between matches and the matches themselves add up to them."""
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    starts = F.aggregate(
        F.sequence(F.lit(1), F.size(values)),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
        lambda acc, i: F.struct(
            (acc.at + F.element_at(gaps, i) + F.length(F.element_at(values, i))).alias("at"),
            F.concat(acc.starts, F.array(acc.at + F.element_at(gaps, i))).alias("starts")),
        lambda acc: acc.starts)
    found = F.transform(F.arrays_zip(starts.alias("start"), values.alias("value")), lambda m: F.struct(
        m.start.alias("start"), F.lit(order).alias("kind_order"), (m.start + F.length(m.value)).alias("end"),
        F.lit(kind).alias("kind"), m.value.alias("value")))
    return F.when(F.regexp_like(text, pattern), found).otherwise(F.array().cast(SPANS))


def identifier_spans(text: Column) -> Column:
    """Direct identifiers in a text column as structs (start, kind_order, end,
    kind, value), sorted by start, then in the order of ``KINDS``. Matches of a
    kind are leftmost and do not overlap; those that fail their check are
    dropped without another try. Null for a null text."""
    def checked(kind: str, order: int) -> Column:
        return F.filter(_spans(text, F.lit(PATTERNS[kind]), kind, order), lambda s: CHECKS[kind](s.value))

    found = [checked(kind, order) for order, kind in enumerate(KINDS)]
    return F.when(text.rlike("[0-9@]"), F.array_sort(F.concat(*found))).when(text.isNotNull(), F.array().cast(SPANS))


def _terms(text: Column) -> Column:
    return F.array_remove(F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+")), "")


def _surroundings(docs: DataFrame, reach: int) -> DataFrame:
    """Each identifier in a text (``text_hash``, ``value``) with ``around``, a
    hash of the words within ``reach`` characters on either side. Words that the
    reach cuts are left out."""
    s, text = F.col("s"), F.col("text")
    before = F.substring(text, F.greatest(F.lit(1), s.start - reach + 1), F.least(F.lit(reach), s.start))
    after = F.substring(text, s.end + 1, F.lit(reach))
    before = F.when(s.start > reach, F.regexp_replace(before, r"^\S*", "")).otherwise(before)
    after = F.when(F.length(text) > s.end + reach, F.regexp_replace(after, r"\S*$", "")).otherwise(after)
    return docs.where(text.rlike("[0-9@]")).select(
        "text", F.xxhash64("text").alias("text_hash"), F.explode(identifier_spans(text)).alias("s")).select(
        "text_hash", s.value.alias("value"), F.xxhash64(F.concat_ws(" ", before, after)).alias("around"))


def disclosing_terms(docs: DataFrame, places: DataFrame, threshold: float = 0.75, contexts: int = 5) -> DataFrame:
    """Terms that give an identifier away: ``value``, ``term``, ``disclosure``.

    Any term of a text counts, however far from the identifier. Identifiers,
    terms and their meetings are all counted in different texts of the whole
    table. Copies of one passage prove nothing, so the identifier must also have
    ``contexts`` different surroundings in the texts that hold the term.
    """
    texts = docs.where("text is not null").select(F.xxhash64("text").alias("text_hash"), "text").dropDuplicates(["text_hash"])
    known = places.select("value", "around").distinct().groupBy("value").count().where(F.col("count") >= contexts)
    held = places.join(known, "value", "left_semi").groupBy("text_hash", "value").agg(F.collect_set("around").alias("arounds"))
    # A text counts once for a pair, with the first of the identifier's surroundings in it.
    pairs = (held.join(texts, "text_hash")
             .select("value", "arounds", F.explode(_terms(F.replace("text", "value", F.lit(" ")))).alias("term"))
             .select("value", "term", F.posexplode("arounds").alias("place", "around"))
             .groupBy("value", "term", "around").agg(F.count_if(F.col("place") == 0).alias("n"))
             .groupBy("value", "term").agg(F.sum("n").alias("n_both"), F.count("*").alias("n_around"))
             .where(F.col("n_around") >= contexts))
    values = held.groupBy("value").agg(F.count("*").alias("n_value"))
    spread = texts.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    size = docs.where("text is not null").select(F.xxhash64("text").alias("text_hash")).distinct().agg(F.count("*").alias("n"))
    content = F.log(F.col("n") / F.col("n_value"))
    shared = F.log(F.col("n") * F.col("n_both") / (F.col("n_value") * F.col("n_term")))
    scored = pairs.join(values, "value").join(spread, "term").join(F.broadcast(size)).withColumn(
        "disclosure", F.when(content > 0, F.least(F.lit(1.0), shared / content)))
    return scored.where(F.col("disclosure") >= threshold).select("value", "term", "disclosure")


def with_private_spans(docs: DataFrame, output: str, threshold: float = 0.75, settled: float = 0.98,
                       contexts: int = 5, reach: int = 60) -> DataFrame:
    """``docs`` with ``output``: direct identifiers as from
    :func:`identifier_spans`, and the terms that give one in the same text away
    (kind ``related``, or ``telling`` from ``settled`` on). Empty for null."""
    places = materialize(_surroundings(docs.select("text"), reach))
    telling = disclosing_terms(docs.select("text"), places, threshold, contexts)
    strong = F.col("disclosure") >= settled
    hints = places.select("text_hash", "value").distinct().join(telling, "value").groupBy("text_hash").agg(*[
        F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("term")))), "|").alias(name)
        for name, which in (("related", ~strong), ("telling", strong))])

    key, related, strongest = (unused(docs, f"_private_{c}") for c in ("hash", "related", "telling"))
    text, none = F.col("text"), F.array().cast(SPANS)
    hints = hints.select(F.col("text_hash").alias(key), F.col("related").alias(related), F.col("telling").alias(strongest))
    holding = F.coalesce(text.rlike("[0-9@]"), F.lit(False))

    def named(terms: str, kind: str, order: int) -> Column:
        pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.col(terms), F.lit(r")(?![\p{L}\p{N}])"))
        return F.when(F.length(terms) > 0, _spans(text, pattern, kind, order)).otherwise(none)

    found = F.array_sort(F.concat(identifier_spans(text), named(related, "related", len(KINDS)), named(strongest, "telling", len(KINDS) + 1)))
    marked = docs.where(holding).withColumn(key, F.xxhash64("text")).join(hints, key, "left").withColumn(output, found)
    return marked.select(*docs.columns, output).unionByName(docs.where(~holding).withColumn(output, none))


def sanitised(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with identifiers and related terms in ``text`` generalised to
    their kind in brackets, and telling terms removed. Where spans overlap, the
    first one's kind stands for all. Other columns stay as they were."""
    spans = unused(docs, "_private_spans")
    marked = with_private_spans(docs, spans, **settings)
    text = F.col("text")
    label = lambda s: F.when(s.kind == "telling", "").otherwise(F.concat(F.lit("["), s.kind, F.lit("]")))
    cut = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.struct(
            F.greatest(acc.at, s.end).alias("at"),
            F.when(s.start < acc.at, acc.out).otherwise(
                F.concat(acc.out, F.substring(text, acc.at + 1, s.start - acc.at), label(s))).alias("out")),
        lambda acc: F.concat(acc.out, F.substring(text, acc.at + 1, F.length(text))))
    return marked.withColumn("text", F.when(F.size(spans) > 0, cut).otherwise(text)).select(*docs.columns)
