"""Exact duplicates against grouping in plain Python."""

import hashlib
import random
import re

import pyspark.sql.functions as F

from bookingflow.llm import exact_dedup


def test_groups_equal_plain_python(spark):
    texts = [None, "", " ", "\t\n", "a b", "a  b", "a\x0bb ", " a b", "a b", "É", "x" * 200_000, *(f"t{i % 40}" for i in range(120))]
    rows = [(i * 3 % 500 + 1, t, "s", 0, 0) for i, t in enumerate(texts)] + [(1, None, "s", 0, 0), (None, "lone", "s", 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash string, keep_id int, _kept int").repartition(5)
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", t or ""), []).append(i)
    want = []
    for t, ids in groups.items():
        least = min((i for i in ids if i is not None), default=None)
        want += [(i, least, len(ids), i == least, hashlib.sha256(t.encode()).hexdigest()) for i in ids]
    got = [tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted((min((i for i in ids if i is not None), default=None) for ids in groups.values()), key=str)
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_buckets_split_when_full():
    r = random.Random(1)
    hashes = sorted({r.getrandbits(64) >> r.choice([0, 0, 20, 40]) for _ in range(3000)})
    buckets, done = exact_dedup.Buckets(0, 50), []
    for h in hashes:
        done += buckets.add(h, ("x",))
    done += buckets.close()
    assert [e[0] for e in done] == hashes
    members = {}
    for h, _, prefix, depth in done:
        assert (h ^ prefix) >> (64 - depth) == 0 if depth else True
        members.setdefault((prefix, depth), []).append(h)
    assert max(map(len, members.values())) <= 50
    ranges = sorted((p, p + (1 << (64 - d))) for p, d in members)
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_equal_hashes_are_told_apart_by_their_bytes():
    import pyarrow as pa

    batch = pa.RecordBatch.from_arrays(
        [pa.array([7, 7, 7, 9]), pa.array([b"a", b"b", b"a", b"c"]), pa.array([4, 2, 3, 1]), pa.array([1, 1, 2, 1])],
        ["hash", "text", "keep_id", "group_size"],
    )
    rows = [r for b in exact_dedup._own(1, 10)([batch]) for r in b.to_pylist()]
    assert [(r["hash"], r["keep_id"], r["group_size"]) for r in rows] == [(7, 3, 3), (7, 2, 1), (9, 1, 1)]


def test_texts_are_looked_up_in_their_own_bucket(spark, monkeypatch):
    build = exact_dedup.build_index

    def with_strays(docs, *columns):
        """Small buckets; the first one also has a copy of every other's entries."""
        index = build(docs, *columns, bucket_entries=5)
        assert index.select("depth").distinct().count() > 1
        first = index.orderBy("bucket").first()
        strays = index.filter(F.col("bucket") != first.bucket)
        return index.union(strays.withColumns({"bucket": F.lit(first.bucket), "depth": F.lit(first.depth), "group_size": F.lit(-1).cast("long")}))

    monkeypatch.setattr(exact_dedup, "build_index", with_strays)
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.concat(F.lit("é  "), F.col("id") % 300).alias("text"))
    got = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((r.id, r.keep_id, r.group_size) for r in got) == [(i, i % 300, 2) for i in range(600)]


def test_groups_equal_sql(spark, tables_dir):
    import duckdb

    from bookingflow.llm import jobs

    duck = duckdb.connect()
    duck.execute(f"CREATE VIEW documents AS SELECT * FROM '{tables_dir}/documents.parquet'")
    want = duck.execute(jobs.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert sorted(want) == sorted(map(tuple, jobs.exact_duplicate_groups(spark, tables_dir).collect()))
