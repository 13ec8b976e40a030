"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints are cut into ``max_distance // 2 + 1`` segments, so that of two fingerprints
within the distance at least one segment differs by one bit at most. Each fingerprint is
indexed under its segments with one bit deleted; equal entries meet in an equality join
and are verified on all 64 bits. Texts with equal fingerprints are merged first, and only
links between different fingerprints are made.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from bookingflow.operators.graph import connected_components
from bookingflow.plans.workspace import written

# Entries that share a key are compared with each other up to this number. A fuller key
# is split by a second deleted bit, after which equal entries need no comparison.
COMPARED_PER_KEY = 64
_BLOCK = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included: a bit is 1 if it is
    set in over half of their XXH64 hashes (seed 42). A-Z count as lower case, words end
    at ASCII white space. A text of fewer words is one shingle; no words give 0."""
    import numpy as np
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words, shingle_words = [b" ".join(words)], 1
    hash_of = partial(xxhash.xxh64_intdigest, seed=42)
    total = len(words) - shingle_words + 1
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, _BLOCK):
        part = words[start : start + _BLOCK + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        hashes = np.fromiter(map(hash_of, shingles), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """``id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""

    def fingerprints(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "fingerprint"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(fingerprints, f"id {id_type}, fingerprint long")


def _segments(max_distance: int) -> list[int]:
    """Bit masks of the segments, as signed longs."""
    n = max_distance // 2 + 1
    edges = [64 * i // n for i in range(n + 1)]
    return [_signed(((1 << b) - 1) ^ ((1 << a) - 1)) for a, b in zip(edges, edges[1:])]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _bits(mask: int) -> list[int]:
    return [b for b in range(64) if (mask >> b) & 1]


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """``low`` and ``high``: links that join all fingerprints within ``max_distance`` bits
    of each other, directly or over others within that distance.

    ``prints`` holds each ``fingerprint`` once. Deletion keys with one entry link nothing.
    """
    masks = _segments(max_distance)
    fp = F.col("fingerprint")
    entries = [
        F.struct(F.lit(64 * s + b).cast("short").alias("place"), fp.bitwiseAND(F.lit(_signed(mask & ~(1 << b) & ((1 << 64) - 1)))).alias("rest"))
        for s, mask in enumerate(masks)
        for b in _bits(mask)
    ]
    index = prints.select("fingerprint", F.explode(F.array(*entries)).alias("e")).select("fingerprint", "e.place", "e.rest")
    shared = index.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("place", "rest"))).filter("n > 1")
    shared = written(shared, "simhash-index")
    few = shared.filter(F.col("n") <= COMPARED_PER_KEY).groupBy("place", "rest").agg(F.collect_list("fingerprint").alias("all"))
    near = few.select("place", F.explode("all").alias("low"), "all").select(
        "low", F.explode(F.filter("all", lambda x: (x > F.col("low")) & _first_place(F.col("low"), x, F.col("place"), masks, max_distance))).alias("high")
    )
    return near.unionByName(_links_of_full_keys(shared.filter(F.col("n") > COMPARED_PER_KEY), max_distance))


def _first_place(a: Column, b: Column, place: Column, masks: list[int], max_distance: int) -> Column:
    """True if the two are near and ``place`` is the first key that they share, so that
    each pair comes from one key."""
    differ = a.bitwiseXOR(b)
    first = F.lit(None).cast("int")
    for s in reversed(range(len(masks))):
        inside = differ.bitwiseAND(F.lit(masks[s]))
        # One differing bit: only its own deletion hides it. None: the segment's first bit.
        bit = F.when(inside == 0, F.lit(_bits(masks[s])[0])).otherwise(_bit_number(inside))
        first = F.when(F.bit_count(inside) <= 1, F.lit(64 * s) + bit).otherwise(first)
    return (F.bit_count(differ) <= max_distance) & (place == first)


def _bit_number(one_bit: Column) -> Column:
    """The number of the only set bit."""
    return F.when(one_bit < 0, F.lit(63)).otherwise(F.bit_count(one_bit - 1))


def _links_of_full_keys(full: DataFrame, max_distance: int) -> DataFrame:
    """Links of the fingerprints under keys with many entries, without comparing pairs.

    Entries equal in all but ``max_distance`` deleted bits are all near each other, so a
    link from each to the smallest of them is enough. One bit is deleted already; the
    others are deleted here, in every way.
    """
    from itertools import combinations

    fp = F.col("fingerprint")
    members = full.select("fingerprint").distinct()
    deletions = (str(_signed(~sum(1 << b for b in bits) & ((1 << 64) - 1))) for bits in combinations(range(64), max_distance))
    masks = F.split(F.lit(" ".join(deletions)), " ").cast("array<long>")  # one constant, however many masks
    keyed = members.select("fingerprint", F.posexplode(masks).alias("place", "mask")).select("fingerprint", "place", fp.bitwiseAND(F.col("mask")).alias("rest"))
    cliques = keyed.groupBy("place", "rest").agg(F.min("fingerprint").alias("low"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return keyed.join(cliques, ["place", "rest"]).filter(fp > F.col("low")).select("low", fp.alias("high")).distinct()


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """One row per document: ``id``, ``fingerprint`` (signed long) and ``component``, the
    smallest id that links reach from it, itself included.

    Documents are linked if their fingerprints differ in ``max_distance`` bits or fewer.
    Null and empty texts have fingerprint 0 and are linked like any other. Rows with a
    null id keep a row and lend their component no id; other columns are not read.
    """
    if max_distance < 0 or shingle_words < 1:
        raise ValueError("max_distance must be 0 or more and shingle_words 1 or more")
    prints = written(with_fingerprint(docs, id_column, text_column, shingle_words), "simhash")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("id").alias("least")), "simhash")
    classes = connected_components(fingerprint_links(distinct, max_distance), "low", "high") if max_distance else None
    if classes is None:
        return prints.join(distinct, "fingerprint").select("id", "fingerprint", F.col("least").alias("component"))
    member = distinct.join(classes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("class")
    )
    member = written(member, "simhash")
    least = member.groupBy("class").agg(F.min("least").alias("component"))
    named = written(member.join(least, "class").select("fingerprint", "component"), "simhash")
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component")
