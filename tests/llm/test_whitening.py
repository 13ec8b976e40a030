"""Whitened vectors against numpy on the whole table. All vectors are made up."""

import numpy as np
import pytest

from bookingflow.llm import whitening


def test_whitened_rows_equal_numpy(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 0.1
    vectors = [*base.tolist(), *[base[0].tolist()] * 200, (base[1] + 1e-9).tolist()]
    odd = [None, [0.1] * 5 + [None], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [0.5], []]
    rows = [(i % 480, v, 1.0) for i, v in enumerate(vectors)] + [(None, base[2].tolist(), 1.0)] + [(9000 + i, v, 1.0) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened double").repartition(7)
    got = whitening.whitened(frame, components=4).collect()

    sound = [(i, np.floor(np.float32(v).astype(float) * 1024).astype(int) + 100000) for i, v, _ in rows[: len(vectors) + 1]]
    x = np.array([v for _, v in sound])
    n, total = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 4 * n and {r.n for r in got} == {n}
    for component in range(1, 5):
        own = [r for r in got if r.component == component]
        e, axis = values[-component], axes[:, -component]
        want = (x - total / n) @ axis / np.sqrt(e)
        key = lambda p: (p[0] is None, p[0] or 0, round(p[1], 6))
        found = [(r.id, r.whitened) for r in own]
        options = [[(i, s * w) for (i, _), w in zip(sound, want)] for s in (1, -1)]
        assert any(all(a[0] == b[0] and abs(a[1] - b[1]) < 1e-6 for a, b in zip(sorted(found, key=key), sorted(o, key=key))) for o in options)
        assert own[0].explained == pytest.approx(e / values.sum(), rel=1e-9)
        deviations = sorted(sum((n * int(c) - int(s)) ** 2 for c, s in zip(v, total)) for v in x)
        assert sorted(r.deviation for r in own) == deviations
    assert max(r.identity_error for r in got) < 1e-9


def test_tables_without_variance_give_no_rows(spark):
    frame = spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25]), (3, None)], "vec_id long, embedding array<float>")
    assert whitening.whitened(frame).count() == 0
    assert whitening.whitened(frame.limit(0)).count() == 0
    two = frame.union(spark.createDataFrame([(4, [0.75, 0.25])], frame.schema))
    rows = whitening.whitened(two).collect()
    assert sorted((r.id, r.component) for r in rows) == [(1, 1), (2, 1), (4, 1)] and rows[0].explained == pytest.approx(1)


def test_deviation_beyond_64_bits_is_null():
    import pyarrow as pa

    n = 10**12
    batch = pa.RecordBatch.from_arrays([pa.array([[100_000 + 2**13], [100_001]], pa.list_(pa.int64()))], ["x"])
    (out,) = whitening._whiten(n, [100_000 * n], [1.0], [[1.0]])([batch])
    assert out.column("deviation").to_pylist() == [None, None]
    (out,) = whitening._whiten(10**6, [100_000 * 10**6], [1.0], [[1.0]])([batch])
    assert out.column("deviation").to_pylist() == [None, 10**12]
