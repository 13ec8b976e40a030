"""Shards: exact sizes, gapless slots and the spread of a uniform shuffle."""

import numpy as np
import pytest

from bookingflow.llm import jobs, shards


def test_every_row_lands_once(spark, monkeypatch):
    monkeypatch.setattr(shards, "ROWS_PER_BLOCK", 50)
    rows = spark.createDataFrame([(i % 900 or None, "x", 1) for i in range(1003)], "doc_id long, slot string, n int").repartition(3)
    got = shards.shuffle_into_shards(rows, 4, seed=5).collect()
    assert sorted(r.doc_id or 0 for r in got) == sorted(i % 900 for i in range(1003))
    sizes = {}
    for r in got:
        sizes.setdefault(r.shard, []).append(r.slot)
    assert sorted(sizes) == [0, 1, 2, 3] and max(map(len, sizes.values())) - min(map(len, sizes.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in sizes.values())
    assert shards.shuffle_into_shards(rows.limit(0), 4).count() == 0


@pytest.mark.parametrize("limit", [10**9, 60])
def test_matrix_has_exact_sums_and_hypergeometric_spread(monkeypatch, limit):
    # Above the limit of one draw the spread is the same.
    monkeypatch.setattr(shards, "ROWS_PER_DRAW", limit)
    parts = [100, 0, 37, 5, 300]
    draws = np.array([shards.communication_matrix(parts, 5, s) for s in range(1000)])
    assert (draws.sum(axis=2) == parts).all()
    assert (np.ptp(draws.sum(axis=1), axis=1) <= 1).all()
    total = 442
    for part, n in ((0, 100), (2, 37), (4, 300)):
        k = total / 5
        assert abs(draws[:, part, 2].mean() - n / 5) < 0.6
        assert abs(draws[:, part, 2].var() / (n * k / total * (1 - k / total) * (total - n) / (total - 1)) - 1) < 0.25


def test_billions_of_rows_are_dealt_in_one_draw():
    parts = [3 * 10**12, 7, 10**12 + 1]
    m = shards.communication_matrix(parts, 3, 1)
    assert (m.sum(axis=1) == parts).all() and np.ptp(m.sum(axis=0)) <= 1
    assert (abs(m[0] - 10**12) < 5 * 10**6).all() and (m[0] != 10**12).any()


def test_whole_documents_go_into_the_shards(spark, scratch, monkeypatch):
    # Made-up documents.
    spark.createDataFrame([(1, "one"), (2, None), (3, "drei ä")], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    moved, shuffle = [], shards.shuffle_into_shards

    def watched(rows, *args):
        moved.extend(rows.columns)
        return shuffle(rows, *args)

    monkeypatch.setattr(shards, "shuffle_into_shards", watched)
    found = jobs.shuffled_shards(spark, scratch).collect()
    assert "text" in moved
    assert sorted((r.doc_id, r.size) for r in found) == [(1, 11), (2, 8), (3, 15)]
