"""Graph algorithms over edge DataFrames: connected components and a weighted random
walk score (PageRank).

Both repeat joins and aggregations until they converge. Every round, or every few steps of
the walk, is written to the run's shared folder and read back, so nothing is computed
twice, plans stay small and a lost executor repeats little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingflow.plans.workspace import written

# Steps of the random walk between two writes.
STEPS_PER_TABLE = 6


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node`` and ``component``, the smallest node (in code-point order) of the node's
    connected component; edge direction is ignored, an edge to itself adds its node.

    Alternating star rounds: every node first links its larger neighbours, then its
    smaller ones, to the smallest node that it knows. The links become one star around
    each component's smallest node after a number of rounds that grows with the
    logarithm of a component's size. Rows with a null end are ignored.
    """
    pairs = written(
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct(),
        "components",
    )
    links = pairs.filter("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    before = None
    while True:
        links = written(_star_round(links), "components")
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    return nodes.join(stars, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _star_round(links: DataFrame) -> DataFrame:
    """Links larger neighbours, then smaller ones, to each node's smallest neighbour."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    large = (
        both.join(least, "node")
        .filter(F.col("other") > F.col("node"))
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )
    least = large.groupBy("high").agg(F.min("low").alias("least"))
    small = large.join(least, "high").filter(F.col("low") != F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    return small.union(least.select("high", "least")).distinct()


def weighted_pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    relative_error: float = 1e-6,
) -> DataFrame:
    """``node`` and ``score``: the stationary distribution of a walk that follows an
    out-edge with probability proportional to its weight (with probability ``damping``)
    or jumps to a uniformly chosen node; a node without out-edges always jumps.

    Without the jumps of nodes that have no out-edges, the scores are the sum of a series:
    what all nodes start with, what of it arrives after one step, after two, and so on.
    Those jumps only scale all scores alike, so dividing by the total puts them back.

    Soon every step passes on nearly the same share of what the one before it did. All later
    steps keep between the smallest and the largest share that any node sees, so their sum
    is known within these bounds. The walk ends when that leaves ``relative_error`` of a
    node's score open at most, or when what arrives is that small a part of the start.

    A step is one join and one aggregation by node. Several steps form one plan, in which
    the edges are shuffled once, and one table.
    """
    w = edges.groupBy(F.col(src).alias("u"), F.col(dst).alias("v")).agg(F.sum(weight).alias("w"))
    out = w.groupBy("u").agg(F.sum("w").alias("_out"))
    moves = w.join(out, "u").select("u", "v", (damping * F.col("w") / F.col("_out")).alias("p"), F.lit(0).alias("own"))
    # One more row for each node hands its score so far to the next step.
    stay = w.select("u").union(w.select("v")).distinct().select("u", F.col("u").alias("v"), F.lit(0.0).alias("p"), F.lit(1).alias("own"))
    moves = written(moves.union(stay), "pagerank")
    n = max(moves.filter("own = 1").count(), 1)
    start = (1 - damping) / n
    rank = moves.filter("own = 1").select(F.col("u").alias("node"), F.lit(start).alias("score"), F.lit(start).alias("term"))
    score, term, before = F.col("score"), F.col("term"), F.col("before")
    while True:
        for _ in range(STEPS_PER_TABLE):
            arrived, own = F.sum(term * F.col("p")), F.col("own")
            reached = rank.join(moves, F.col("node") == F.col("u")).groupBy(F.col("v").alias("node"))
            rank = reached.agg((F.sum(score * own) + arrived).alias("score"), arrived.alias("term"), F.sum(term * own).alias("before"))
        rank = written(rank, "pagerank")
        # A node that something reaches for the first time has no share yet.
        share = F.when(before > 0, term / before).when(term > 0, F.lit(1.0))
        low, high, part, most = rank.agg(F.min(share), F.max(share), F.max(term / score), F.max(term)).first()
        if most is None or most <= relative_error * start:
            rest = 0.0
        elif high < 1 and (high / (1 - high) - low / (1 - low)) / 2 * part <= relative_error:
            rest = (high / (1 - high) + low / (1 - low)) / 2
        else:
            continue
        whole = rank.select("node", (score + rest * term).alias("score"))
        total = whole.agg(F.sum("score")).first()[0]
        return whole.select("node", (score / F.lit(total)).alias("score"))
