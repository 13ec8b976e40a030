"""Whitening of embeddings: projection on the main components, each with variance 1.

Entries are rounded to whole steps of 1/1024, so that near-equal vectors become equal and
all sums are exact. Equal vectors are merged into one with a count; the count is its weight
in the covariance. Every different vector is whitened once, and the result is joined back
to the rows.

The work on vectors runs in numpy, a batch at a time. Of each task only sums and one matrix
of dimensions squared go on, which Spark adds up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingflow.plans.workspace import written

STEPS, OFFSET = 1024, 100_000
# Vectors with more than this share of all rows are joined by broadcast: under 200 of them.
HOT_SHARE = 0.005
# A component whose variance is a smaller share of the whole is rounding, not data.
LEAST_SHARE = 1e-12


def _matrix(column):
    """An Arrow column of vectors of equal length as rows of a numpy matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _added(partial: DataFrame) -> list:
    """Element-wise sum of the arrays in column ``part``, one from each task."""
    each = partial.select(F.posexplode("part").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    return [r["value"] for r in each.orderBy("at").collect()]


def weighted_sums(vectors: DataFrame, column: str, weight: str = "weight") -> list:
    """Weighted sum of each dimension; exact for whole numbers."""
    kind = vectors.schema[column].dataType.elementType.simpleString()

    def sums(batches):
        import pyarrow as pa

        total = None
        for batch in batches:
            if batch.num_rows:
                own = batch.column(1).to_numpy() @ _matrix(batch.column(0))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(batch.schema.field(0).type.value_type))], ["part"])

    return _added(vectors.select(column, weight).mapInArrow(sums, f"part array<{kind}>"))


def weighted_covariance(vectors: DataFrame, column: str, n: int, sums: Sequence, weight: str = "weight"):
    """The covariance matrix of ``n`` weighted vectors with the given sums, divisor ``n``.
    Vectors are centred before they are multiplied."""
    import numpy as np

    mean = [float(s) / n for s in sums]

    def products(batches):
        import numpy as np
        import pyarrow as pa

        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = _matrix(batch.column(0)) - np.array(mean)
            total += (centred * batch.column(1).to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], ["part"])

    return np.array(_added(vectors.select(column, weight).mapInArrow(products, "part array<double>"))).reshape(len(mean), -1) / n


def _components(covariance, most: int):
    """Variances and unit vectors (columns) of the main components, largest first. Each
    vector's largest entry is positive, so that reruns agree."""
    import numpy as np

    variances, vectors = np.linalg.eigh(covariance)
    order = np.argsort(variances)[::-1][:most]
    vectors = vectors[:, order]
    largest = vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))]
    return variances[order], vectors * np.where(largest < 0, -1.0, 1.0)


def _whiten(n: int, sums: list[int], variances: list[float], vectors: list[list[float]]):
    """Map function: adds the exact deviation from the mean and the whitened vector."""

    def whiten(batches):
        import numpy as np
        import pyarrow as pa

        total = np.array(sums, dtype=np.int64)
        to = np.array(vectors) / np.sqrt(np.array(variances))
        for batch in batches:
            # Each difference is exact. Squares may wrap around; their sum is exact again if
            # it fits 64 bits, which the sum in floating point tells.
            apart = n * _matrix(batch.column("x")) - total
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            white = (apart / n) @ to
            columns = [pa.array((apart * apart).sum(axis=1), pa.int64(), mask=~fits), pa.array(white.tolist(), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "deviation", "white"])

    return whiten


def whitened(vectors: DataFrame, components: int = 8, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row for each vector and main component: ``id``, ``component`` (from 1, by falling
    variance), ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    ``n`` is the number of vectors in the fit, ``whitened`` the vector's place on the
    component in standard deviations, ``explained`` the component's share of all variance.
    ``deviation`` is the squared distance from the mean, times ``n`` squared, in steps of
    1/1024; it is null where it exceeds 64 bits. ``identity_error`` is the largest entry of
    the whitened covariance minus the identity.

    Vectors that are null or hold a null, NaN or infinite entry are left out; so are those
    whose length isn't the most frequent one (of equally frequent ones, the greatest), as
    they have no place in the same space. Repeated rows count and are answered each.
    Components without any variance are left out, so equal vectors alone give no rows.
    """
    entry = lambda c: c.cast("double")
    finite = lambda c: c.isNotNull() & ~F.isnan(entry(c)) & (F.abs(entry(c)) < F.lit(float("inf")))
    sound = vectors.filter(F.coalesce(F.forall(vector_column, finite), F.lit(False)))
    rows = sound.select(F.col(id_column).alias("id"), F.transform(vector_column, lambda c: (F.floor(entry(c) * STEPS) + OFFSET).cast("long")).alias("x"))
    distinct = written(rows.groupBy("x").agg(F.count(F.lit(1)).alias("weight")), "vectors")

    id_type = rows.schema["id"].dataType.simpleString()
    none = vectors.sparkSession.createDataFrame([], f"id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    lengths = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("weight").alias("n"))
    usual = lengths.orderBy(F.col("n").desc(), F.col("length").desc()).first()
    if usual is None or not usual["length"]:
        return none
    n, own = usual["n"], distinct.filter(F.size("x") == usual["length"])
    sums = weighted_sums(own, "x")
    covariance = weighted_covariance(own, "x", n, sums)
    variances, axes = _components(covariance, components)
    whole = float(covariance.trace())
    real = variances > LEAST_SHARE * whole
    if not real.any():
        return none
    variances, axes = variances[real], axes[:, real]

    schema = "x array<long>, weight long, deviation long, white array<double>"
    white = written(own.mapInArrow(_whiten(n, sums, variances.tolist(), axes.tolist()), schema), "vectors")
    after = weighted_covariance(white, "white", n, weighted_sums(white, "white"))
    error = float(abs(after - [[float(i == j) for j in range(len(after))] for i in range(len(after))]).max())

    # A vector with very many rows would send them all to one task of the join.
    is_hot = F.col("weight") > HOT_SHARE * n
    hot = F.broadcast(white.filter(is_hot).drop("weight"))
    found = rows.join(hot, "x").unionByName(rows.join(hot.select("x"), "x", "left_anti").join(white.filter(~is_hot).drop("weight"), "x"))
    each = found.select("id", "deviation", F.posexplode("white").alias("at", "whitened"))
    shares = F.array(*[F.lit(float(v) / whole) for v in variances])
    return each.select(
        "id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")
    )
