import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookingflow.operators import entities, graph, sketches


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: min(g) for g in groups.values() for x in g}


def test_components_equal_union_find(spark):
    rnd = random.Random(3)
    nodes = [f"N{i:03d}" for i in range(60)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(45)] + [("Z1", "Z2"), ("Z2", "Z3"), ("Z3", "Z4")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in graph.connected_components(df).collect()}
    assert got == union_find(edges)


@pytest.mark.parametrize(
    "edges",
    [
        [("A", "B", 3.0), ("B", "C", 1.0), ("C", "A", 2.0), ("A", "C", 1.0), ("D", "C", 5.0), ("C", "E", 1.0), ("A", "B", 1.0)],
        # Walks that swing between a hub and its neighbours, and a part of the graph apart.
        [("Hub", x, 1.0) for x in "ABC"] + [(x, "Hub", 1.0) for x in "ABC"] + [("P", "Q", 1.0), ("Q", "R", 1.0), ("S", "S", 2.0)],
    ],
)
def test_pagerank_matches_power_iteration(spark, edges):
    got = {r.node: r.score for r in graph.weighted_pagerank(spark.createDataFrame(edges, "src string, dst string, weight double")).collect()}
    names = sorted({x for e in edges for x in e[:2]})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    p = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = m @ np.where(out > 0, p / np.where(out > 0, out, 1), 0)
        p = (1 - 0.85) / n + 0.85 * (flow + p[out == 0].sum() / n)
    for name in names:
        assert abs(got[name] - p[idx[name]]) <= 1e-6 * p[idx[name]]
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_spelling_entities_equal_brute_force(spark):
    # Made-up airline spellings, including garbled and padded ones.
    values = ["Ventora Air", "ventora air", " Ventora Air\t", "Ventora Aír", "Ventora Airr", "VentoraAir", "Möller Jet", "MÃ¶ller Jet",
              "Mxller Jet", "Short", "Shirt", "Air A", "   ", "Long " * 600, "Long " * 300 + "x" + "Long " * 300, "Long " * 599 + "Lonk"]
    rows = [(v,) for v in values] + [("Ventora Air",)] * 3 + [(None,)]
    got = {r.raw: r for r in entities.canonicalize_spellings(spark.createDataFrame(rows, "Fluggesellschaft string"), "Fluggesellschaft").collect()}

    import unicodedata

    def normal(v):
        fixed = v
        try:
            b = v.encode("latin-1")
            u = b.decode("utf-8")
            if u != v:
                fixed = u
        except (UnicodeEncodeError, UnicodeDecodeError):
            pass
        return unicodedata.normalize("NFC", fixed.strip()).lower()

    def one_edit(a, b):
        if abs(len(a) - len(b)) > 1:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        s, t = sorted((a, b), key=len)
        return any(t[:i] + t[i + 1:] == s for i in range(len(t)))

    kept = [v for v in values if normal(v) != ""]
    links = [(a, b) for a in kept for b in kept if normal(a) == normal(b) or (len(normal(a)) >= 6 and len(normal(b)) >= 6 and one_edit(normal(a), normal(b)))]
    comp = union_find(links)
    assert set(got) == set(kept)
    for v in kept:
        members = [w for w in kept if comp[w] == comp[v]]
        assert got[v].component_size == len(members), v
    assert got["ventora air"].canonical == "Ventora Air" and got["MÃ¶ller Jet"].normal == "möller jet"
    assert got["Short"].component_size == 1 and got["Ventora Air"].rows == 4


def test_sketches(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["A", "B", None]), rnd.choice(["x"] * 50 + ["y"] * 5 + [f"r{i}" for i in range(100)] + [None]), float(rnd.randint(-50, 500))) for _ in range(5000)]
    df = spark.createDataFrame(rows, "vertriebskanal string, fluggesellschaft string, erloeswert_tsd_eur double")
    hh = {r.fluggesellschaft: r.est_rows for r in sketches.heavy_hitters(df, "fluggesellschaft", 0.01).collect()}
    counts = {}
    for _, f, _ in rows:
        counts[f] = counts.get(f, 0) + 1
    n = len(rows)
    assert all(counts[f] >= 0.009 * n for f in hh) and all(f in hh for f, c in counts.items() if f is not None and c >= 0.01 * n)
    q = {r.vertriebskanal: r for r in sketches.approx_revenue_quantiles(df.withColumn("erloeswert_tsd_eur", F.col("erloeswert_tsd_eur").cast("decimal(18,3)"))).collect()}
    for ch, r in q.items():
        vals = sorted(float(x) for c, _, x in rows if c == ch)
        for target, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = vals.index(float(got))
            assert abs(rank - target * len(vals)) <= 0.01 * len(vals) + vals.count(float(got))
    sample = sketches.stratified_sample(df, 0.01, 42)
    assert sample.exceptAll(df).count() == 0
    assert sorted(map(str, sample.collect())) == sorted(map(str, sketches.stratified_sample(df, 0.01, 42).collect()))
    k = sample.count()
    assert abs(k - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5 + 1
