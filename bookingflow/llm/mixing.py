"""Mixing of sources to target weights by Pareto order sampling.

A source whose target exceeds its size gives whole copies of all its documents first. The
rest of the target is a sample. Every document has a probability of inclusion, in proportion
to its preference and at most 1; the expected words of the sample are the rest of the target.
It draws random odds, divides them by its odds of inclusion, and documents are taken in that
order until their words fill the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from bookingflow.llm.columns import word_count
from bookingflow.plans.workspace import written

# Preferences are told apart in so many steps.
STEPS = 1000
# The order of a source is cut into so many ranges; only the range in which the sample
# ends is put in order.
RANGES = 1 << 12


def source_targets(sizes: Sequence[tuple[str | None, int]], weights: Sequence[float], most: float) -> list[tuple[str | None, int, float]]:
    """``(source, size, target)``: all words shared by weight, at most ``most`` times a
    source's size, the excess shared again by weight. Weights repeat over the sources in
    code-point order, null last."""
    ordered = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    open_, targets = {i: weights[i % len(weights)] for i, s in enumerate(ordered) if s[1]}, {}
    left = float(sum(n for _, n in ordered))
    while open_:
        share = left / sum(open_.values())
        full = [i for i, w in open_.items() if w * share > most * ordered[i][1]]
        for i in full or list(open_):
            targets[i] = most * ordered[i][1] if full else open_[i] * share
            del open_[i]
        left -= sum(targets[i] for i in full)
    return [(s, n, float(targets.get(i, 0.0))) for i, (s, n) in enumerate(ordered)]


def distinct_line_share(text: Column) -> Column:
    """Share of a text's lines that differ: a preference for texts that repeat less."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.size(F.array_distinct(lines)) / F.size(lines)


def inclusion_factor(words: dict[int, int], budget: float) -> float:
    """The factor ``c`` for which documents of preference ``p`` that are included with
    probability ``min(1, c * p)`` have ``budget`` words on average. ``words`` has the words
    of all documents for each preference."""
    left, certain = budget, 0.0
    for p in sorted(words, reverse=True):
        rest = sum(q * n for q, n in words.items() if q <= p)
        if not rest or left / rest * p <= 1:
            return max(left, 0.0) / rest if rest else certain
        left -= words[p]
        certain = 1 / p
    return certain


def _mixed(docs: DataFrame, carried: Sequence[str], id_column: str, text_column: str, source_column: str, weights: Sequence[float], most: float, seed: int) -> DataFrame:
    """``id``, ``size``, ``source_size``, ``target``, ``probability`` and ``copies`` of every
    document, and ``row``, a struct of its columns in ``carried``."""
    preference = F.greatest(F.round(distinct_line_share(F.col(text_column)) * STEPS), F.lit(1)).cast("int")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)), 11) + 0.5) * 2.0**-53
    row = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in carried]).alias("row")
    own = docs.select(F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"), word_count(text_column).alias("size"), preference.alias("preference"), uniform.alias("uniform"), row)
    rows = written(own, "mix")
    spark = docs.sparkSession
    words: dict[str | None, dict[int, int]] = {}
    for r in rows.groupBy("source", "preference").agg(F.sum("size").alias("n")).collect():
        words.setdefault(r["source"], {})[r["preference"]] = r["n"]
    plan = []
    for source, size, target in source_targets([(s, sum(by.values())) for s, by in words.items()], weights, most):
        whole = min(int(target // size), int(most)) if size else 0
        budget = target - whole * size
        plan.append((source, size, target, whole, budget, inclusion_factor(words[source], budget)))
    plan = spark.createDataFrame(plan, "source string, source_size long, target double, whole int, budget double, factor double")
    # One row for each source, as many as there are weights to set.
    rows = rows.join(F.broadcast(plan), rows["source"].eqNullSafe(plan["source"])).drop(plan["source"])
    p, u = F.col("probability"), F.col("uniform")
    rows = rows.withColumn("probability", F.least(F.lit(1.0), F.col("factor") * F.col("preference")))
    # Random odds over inclusion odds q, as q / (1 + q): the same order, between 0 and 1.
    rows = rows.withColumn("rank", u * (1 - p) / (u * (1 - p) + p * (1 - u)))
    rows = rows.withColumn("range", F.least(F.floor(F.col("rank") * RANGES), F.lit(RANGES - 1)).cast("int"))
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("words"), F.first("budget").alias("budget"))
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    last = ranges.withColumn("before", so_far - F.col("words")).filter("before <= budget and before + words > budget")
    last = last.select(F.col("source").alias("of"), F.col("range").alias("last"), "before")
    rows = rows.join(F.broadcast(last), rows["source"].eqNullSafe(F.col("of")), "left").drop("of")  # one row for each source at most
    edge = rows.filter(F.col("range") == F.col("last"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("rank", "id").rowsBetween(Window.unboundedPreceding, 0))
    ends = (
        edge.withColumn("words", F.col("before") + upto)
        .filter(F.col("words") <= F.col("budget"))
        .groupBy("source")
        .agg(F.max("words").alias("filled"), F.max(F.struct("rank", "id")).alias("end"))
    )
    ends = ends.select(F.col("source").alias("of"), "filled", "end")
    rows = rows.join(F.broadcast(ends), rows["source"].eqNullSafe(F.col("of")), "left").drop("of")
    place = F.struct("rank", "id")
    taken = F.when(F.col("last").isNull(), F.col("budget") > 0).when(F.col("range") != F.col("last"), F.col("range") < F.col("last"))
    rows = rows.withColumn("taken", (F.col("budget") > 0) & taken.otherwise(F.coalesce(place <= F.col("end"), F.lit(False))))
    gap = F.col("budget") - F.coalesce("filled", "before", F.lit(0.0))
    fit = (
        rows.filter(~F.col("taken") & F.col("last").isNotNull())
        .filter(F.abs(gap - F.col("size")) < gap)
        .groupBy("source")
        .agg(F.min(F.struct(F.abs(gap - F.col("size")).alias("off"), "rank", "id")).alias("fit"))
        .select(F.col("source").alias("of"), F.struct("fit.rank", "fit.id").alias("fit"))
    )
    rows = rows.join(F.broadcast(fit), rows["source"].eqNullSafe(F.col("of")), "left")
    sampled = F.col("taken") | F.coalesce(place == F.col("fit"), F.lit(False))
    return rows.select("id", "size", "source_size", "target", "probability", (F.col("whole") + sampled.cast("int")).alias("copies"), "row")


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: Sequence[float] = (1, 2, 3),
    most: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """One row per document: ``id``, ``size`` (words), ``source_size``, ``target`` (words
    of its source in the mix), ``probability`` of a copy beyond the whole ones, and
    ``copies``, how often the mix takes it.

    Copies are at most ``most`` rounded up. A document's probability grows with the share of
    its lines that differ. The last place of a sample goes to the document whose size fits
    the remaining words best. Draws depend on id and text alone, so reruns agree; rows that
    repeat both are drawn together. Null texts have no words, null sources are a source.
    Per source, one row for each of at most ``STEPS`` preferences passes through the driver.
    """
    return _mixed(docs, (), id_column, text_column, source_column, weights, most, seed).drop("row")


def mixed_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: Sequence[float] = (1, 2, 3),
    most: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """The rows of ``docs``, all columns, each as often as :func:`mix_sources` takes it."""
    found = _mixed(docs, docs.columns, id_column, text_column, source_column, weights, most, seed).filter("copies > 0")
    return found.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])
