"""Uniformly shuffled shards of exact sizes.

The number of rows that each partition sends to each shard is drawn first, from the
distribution that a shuffle of all rows would give (multivariate hypergeometric). Each
partition then deals its own rows out at random to those counts, the rows are exchanged,
and every shard puts its rows in random order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from bookingflow.plans.workspace import written

# numpy's own hypergeometric draws take fewer than 1e9 rows.
ROWS_PER_DRAW = 500_000_000
ROWS_PER_BLOCK = 20_000
# Bits of the place in a partition in Spark's monotonically increasing ids.
PLACE_BITS = 33


def hypergeometric(rng, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows, drawn without replacement, are among the ``good`` ones;
    exact for any number of rows.

    Beyond numpy's limit every row is first drawn by itself with probability
    draws / rows. What that gives too many or too few, about the square root of
    ``draws``, is drawn from the chosen or the other rows in the same way.
    """
    rows = good + bad
    if rows < ROWS_PER_DRAW:
        return int(rng.hypergeometric(good, bad, draws))
    if draws < 30:
        found = 0
        for i in range(draws):
            found += int(rng.integers(rows - i)) < good - found
        return found
    g, b = int(rng.binomial(good, draws / rows)), int(rng.binomial(bad, draws / rows))
    if g + b < draws:
        return g + hypergeometric(rng, good - g, bad - b, draws - g - b)
    return g - hypergeometric(rng, g, b, g + b - draws)


def communication_matrix(partition_rows: list[int], shards: int, seed: int):
    """Rows that partition i sends to shard j. Shard sizes differ by one at most."""
    import numpy as np

    rng = np.random.default_rng(seed)
    matrix = np.zeros((len(partition_rows), shards), dtype=np.int64)
    total = sum(partition_rows)
    left = np.array([(total + shards - 1 - j) // shards for j in range(shards)])
    for i, rows in enumerate(partition_rows):
        if total < ROWS_PER_DRAW:
            matrix[i] = rng.multivariate_hypergeometric(left, rows, method="marginals")
        else:
            others, open_rows = total, rows
            for j in range(shards):
                others -= int(left[j])
                matrix[i, j] = hypergeometric(rng, int(left[j]), others, open_rows)
                open_rows -= int(matrix[i, j])
        left -= matrix[i]
        total -= rows
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the place in the shard,
    gapless from 0. Shard sizes differ by one at most.

    Whole rows are stored once in the shared folder, with a number that their place is drawn
    for, and exchanged once. Columns named shard or slot are replaced. Nulls, repeated rows
    and empty tables need no care.
    """
    if shards < 1:
        raise ValueError("shards must be 1 or more")
    spark = rows.sparkSession
    # The number holds the partition and the place in it, wherever the row is read from later.
    fixed = written(rows.drop("shard", "slot").withColumn("_row", F.monotonically_increasing_id()), "shards")
    counts = dict(fixed.groupBy(F.shiftright("_row", PLACE_BITS).alias("p")).count().collect())
    matrix = communication_matrix([counts.get(i, 0) for i in range(max(counts, default=-1) + 1)], shards, seed)
    shared = spark.sparkContext.broadcast(matrix)  # a row for each partition

    def deal(batches):
        import numpy as np
        import pyarrow as pa

        part, labels, order = None, None, None
        for batch in batches:
            numbers = batch.column("_row").to_numpy()
            parts, places = numbers >> PLACE_BITS, numbers & ((1 << PLACE_BITS) - 1)
            shard, random = np.empty(len(numbers), np.int32), np.empty(len(numbers), np.int64)
            for p in np.unique(parts):
                if p != part:
                    part, rng = p, np.random.default_rng([seed, p])
                    labels = np.repeat(np.arange(shards, dtype=np.int32), shared.value[p])
                    rng.shuffle(labels)
                    order = rng.integers(-(1 << 63), (1 << 63) - 1, len(labels), endpoint=True)
                own = parts == p
                shard[own], random[own] = labels[places[own]], order[places[own]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard), pa.array(random)], [*batch.schema.names, "shard", "_order"])

    from pyspark.sql.types import IntegerType, LongType, StructField, StructType

    # A shard is ordered in blocks of the random order, so that no task sorts all of it.
    total = int(matrix.sum())
    bits = max(0, (total // shards // ROWS_PER_BLOCK).bit_length())
    block = F.shiftright("_order", 64 - bits).cast("int") if bits else F.lit(0)

    def placed(df: DataFrame) -> DataFrame:
        schema = StructType([*df.schema.fields, StructField("shard", IntegerType()), StructField("_order", LongType())])
        return df.mapInArrow(deal, schema).withColumn("_block", block)

    sizes = placed(fixed.select("_row")).groupBy("shard", "_block").count()
    before = F.broadcast(sizes.select(
        "shard", "_block", (F.sum("count").over(Window.partitionBy("shard").orderBy("_block")) - F.col("count")).alias("_before")
    ))
    place = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_order", "_row"))
    dealt = placed(fixed)
    return dealt.withColumn("_place", place).join(before, ["shard", "_block"]).select(
        *[F.col(f"`{c}`") for c in fixed.columns if c != "_row"], "shard", (F.col("_before") + F.col("_place") - 1).alias("slot")
    )
