"""How filters overlap: what each removes alone, in any order, and as its fair share of the whole.

A filter chain's report depends on the order of its filters. Removing with a
set of filters doesn't, so documents are counted once by the set of filters
they fail, and everything else follows from the removals of all sets (for five
filters 32): the difference of two sets is what a filter removes at its step,
and its Shapley value, the mean of that over all orders, is the solution of a
least squares problem over all sets.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm.tables import read_table

# Words are parted by ASCII white space only.
WORD = r"[^\x20\x09-\x0D]+"
MEASURES = ("documents", "good", "toxic")


def text_filters(text: Column) -> list[Column]:
    """Where a text fails for its length, for few different words, for capitals and for symbols."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]


def shapley_weights(n: int) -> list[list[int]]:
    """For each of ``n`` filters, ``n!`` times the weight of every set's removals in its Shapley value.

    Shares ``x`` are fitted to the removals ``v`` of all sets ``S``, minimising
    ``sum k(|S|) * (v(S) - sum of x in S)**2`` with the kernel
    ``k(s) = (n - 1) / (C(n, s) * s * (n - s))``, under the condition that all
    shares add up to the removals of the whole set. The normal equations with
    their multiplier are solved in fractions, once for all right-hand sides:
    the removals of each set.
    """
    if n == 1:
        return [[0, 1]]
    full = (1 << n) - 1
    kernel = [Fraction(n - 1, comb(n, s.bit_count()) * s.bit_count() * (n - s.bit_count())) if 0 < s < full else Fraction(0)
              for s in range(full + 1)]
    rows = [[sum((kernel[s] for s in range(full + 1) if s >> i & s >> j & 1), Fraction(0)) for j in range(n)] + [Fraction(1)]
            + [kernel[s] if s >> i & 1 else Fraction(0) for s in range(full + 1)] for i in range(n)]
    rows.append([Fraction(1)] * n + [Fraction(0)] * (full + 1) + [Fraction(1)])
    for at in range(n + 1):
        pivot = next(r for r in range(at, n + 1) if rows[r][at])
        rows[at], rows[pivot] = rows[pivot], rows[at]
        rows[at] = [x / rows[at][at] for x in rows[at]]
        for r in range(n + 1):
            if r != at and rows[r][at]:
                rows[r] = [x - rows[r][at] * y for x, y in zip(rows[r], rows[at])]
    return [[int(x * factorial(n)) for x in rows[i][n + 1:]] for i in range(n)]


def failures(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Documents counted by what they fail: ``(part, failed, documents, good, toxic)``.

    ``failed`` has a bit for each filter of ``text_filters`` and, above them,
    one for repeating the text of a document with a smaller id. Null texts and
    parts count as empty. Documents without an id come last; of rows with one
    id and text none repeats the other. A label counts if any row of
    ``labels`` for that id has it. Copies are counted before they meet, so a
    text may have any number of them.
    """
    text = F.coalesce("text", F.lit(""))
    filters = text_filters(text)
    failed = sum((fails.cast("int") * (1 << bit) for bit, fails in enumerate(filters)), F.lit(0))
    rows = docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
                       failed.alias("failed"))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    kind = ["part", "failed", "good", "toxic"]
    rows = rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id")
    by_id = rows.groupBy("digest", *kind, place.alias("place")).count()
    copies = by_id.groupBy("digest", *kind).agg(F.min(F.struct("place", "count")).alias("first"), F.sum("count").alias("copies"))
    # Few rows are left for a text: one for each part and label.
    original = F.min("first.place").over(Window.partitionBy("digest"))
    copies = copies.withColumn("originals", F.when(F.col("first.place") == original, F.col("first.count")).otherwise(0))
    counted = copies.select(*kind, F.explode(F.array(
        F.struct(F.lit(0).alias("repeats"), F.col("originals").alias("n")),
        F.struct(F.lit(1 << len(filters)).alias("repeats"), (F.col("copies") - F.col("originals")).alias("n")))).alias("c"))
    return counted.groupBy("part", (F.col("failed") + F.col("c.repeats")).alias("failed")).agg(
        F.sum("c.n").alias("documents"), F.sum(F.col("c.n") * F.col("good")).alias("good"),
        F.sum(F.col("c.n") * F.col("toxic")).alias("toxic"))


def removals(counts: DataFrame, n: int) -> DataFrame:
    """``(part, documents, good, toxic)``: what every set of the ``n`` filters removes, as arrays by set.

    The array's last entry is the number of all documents.
    """
    sets = counts.select("part", "failed", *MEASURES, F.explode(F.sequence(F.lit(0), F.lit(1 << n))).alias("filters"))
    hit = (F.col("filters").bitwiseAND(F.col("failed")) > 0) | (F.col("filters") == 1 << n)
    removed = sets.groupBy("part", "filters").agg(*[F.sum(F.when(hit, F.col(m)).otherwise(0)).alias(m) for m in MEASURES])
    rows = removed.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("filters", *MEASURES))).alias("sets"))
    return rows.select("part", *[F.col(f"sets.{m}").alias(m) for m in MEASURES])


def audit(counts: DataFrame, filters: str) -> DataFrame:
    """Every step of every order of the filters, per part of ``counts``.

    ``filters`` has a letter for each bit of ``failed``. Per ``(part,
    filter_order, step)``: documents ``kept`` after and ``removed`` in the step,
    ``redundant`` (failing its filter but removed earlier), ``unique_fails``
    (failing no other filter), the removed ones labelled good and toxic, and
    ``shapley``: the filter's removals added up over all orders. A part has all
    its rows even if nothing is removed; no documents give no rows.
    """
    n = len(filters)
    orders = F.explode(F.lit(["".join(order) for order in permutations(filters)]))
    steps = removals(counts, n).withColumn("filter_order", orders).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))

    def chosen(letters: Column) -> Column:
        return sum((F.contains(letters, F.lit(f)).cast("int") * (1 << bit) for bit, f in enumerate(filters)), F.lit(0))

    def removed(measure: str, letters: str) -> Column:
        return F.get(measure, F.col(letters))

    weights = F.get(F.lit(shapley_weights(n)), F.instr(F.lit(filters), F.expr("substr(filter_order, step, 1)")) - 1)
    share = F.aggregate(F.zip_with(weights, F.slice("documents", 1, 1 << n), lambda w, v: w * v), F.lit(0).cast("long"), lambda a, b: a + b)
    return (steps.withColumn("before", chosen(F.expr("substr(filter_order, 1, step - 1)")))
            .withColumn("after", chosen(F.expr("substr(filter_order, 1, step)")))
            .withColumn("own", F.col("after") - F.col("before"))
            .withColumn("others", F.lit((1 << n) - 1) - F.col("own"))
            .select("part", "filter_order", "step",
                    (F.get("documents", F.lit(1 << n)) - removed("documents", "after")).alias("kept"),
                    (removed("documents", "after") - removed("documents", "before")).alias("removed"),
                    (removed("documents", "own") - removed("documents", "after") + removed("documents", "before")).alias("redundant"),
                    (F.get("documents", F.lit((1 << n) - 1)) - removed("documents", "others")).alias("unique_fails"),
                    (removed("good", "after") - removed("good", "before")).alias("good_lost"),
                    (removed("toxic", "after") - removed("toxic", "before")).alias("toxic_lost"),
                    share.alias("shapley")))


def document_filter_audit(spark: SparkSession, location: str) -> DataFrame:
    """Audit of length, repetition, capitals, symbols and copies as filters on ``documents``, per language."""
    counts = failures(read_table(spark, location, "documents"), read_table(spark, location, "labels"))
    return audit(counts, "ABCDE")
