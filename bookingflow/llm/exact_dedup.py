"""Exact duplicates by an extendible-hash index on shared files.

Texts are equal when identical after each run of ASCII white space became one space. The
64-bit hash space is dealt to owner tasks in equal ranges. An owner reads its texts in
hash order, compares the bytes of those that share a hash, and writes one entry for each
different text into buckets. A full bucket is split by the next bit of the hash, which
doubles the part of the directory that it covers. Every document then finds its bucket in
the directory by its hash and looks its text up there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookingflow.llm.columns import WORD_SPACES
from bookingflow.plans.workspace import written

BUCKET_ENTRIES = 10_000


def normalised(text: Column | str) -> Column:
    """Each run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), f"[{WORD_SPACES}]+", " ")


def _normal_bytes(text: str | None) -> bytes:
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return b" " if raw else b""
    return b" " * raw[:1].isspace() + b" ".join(words) + b" " * raw[-1:].isspace()


def _merge_copies():
    """Map function: rows of one batch with equal texts become one, so that a text with
    very many copies reaches its owner as one row for each batch."""

    def merge(batches):
        import pyarrow as pa
        import xxhash

        for batch in batches:
            found: dict[bytes, list] = {}
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = found.setdefault(_normal_bytes(text.as_py()), [None, 0])
                own[1] += 1
                if key is not None and (own[0] is None or key < own[0]):
                    own[0] = key
            hashes = [xxhash.xxh64_intdigest(t, seed=42) for t in found]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([h - (1 << 64) if h >> 63 else h for h in hashes], pa.int64()),
                    pa.array(list(found), pa.binary()),
                    pa.array([k for k, _ in found.values()], batch.column(0).type),
                    pa.array([n for _, n in found.values()], pa.int64()),
                ],
                ["hash", "text", "keep_id", "group_size"],
            )

    return merge


class Buckets:
    """The buckets of one owner's range, filled in unsigned hash order.

    A bucket holds the hashes that start with the first ``depth`` bits of ``prefix``.
    """

    def __init__(self, depth: int, entries: int):
        self.least, self.entries, self.open, self.prefix, self.depth = depth, entries, [], 0, depth

    def _covers(self, h: int) -> bool:
        return (h ^ self.prefix) >> (64 - self.depth) == 0 if self.depth else True

    def close(self):
        """The open bucket's entries, each with the bucket's prefix and depth."""
        done = [(*e, self.prefix >> (64 - self.depth) << (64 - self.depth) if self.depth else 0, self.depth) for e in self.open]
        self.open = []
        return done

    def add(self, h: int, entry: tuple):
        """Takes an entry and returns those of the buckets that it closed."""
        done = []
        if self.open and not self._covers(h):
            done += self.close()
            # The largest bucket that holds h and none of the closed hashes.
            self.depth = max(self.least, 65 - (h ^ self.prefix).bit_length())
        if not self.open:
            self.prefix = h
        self.open.append((h, *entry))
        while len(self.open) > self.entries and self.open[0][0] != h:
            self.depth += 1  # split: entries whose next bit is 0 are complete
            if not self._covers(h):
                later = [e for e in self.open if (e[0] ^ h) >> (64 - self.depth) == 0]
                self.open = self.open[: len(self.open) - len(later)]
                done += self.close()
                self.open, self.prefix = later, later[0][0]
        return done


def _own(owner_bits: int, entries: int):
    """Map function of an owner task over texts in hash order: index entries."""

    def own(batches):
        import hashlib

        import pyarrow as pa

        columns = ["hash", "text_sha256", "keep_id", "group_size", "bucket", "depth"]

        def rows(done, id_type):
            signed = lambda h: h - (1 << 64) if h >> 63 else h
            data = [(signed(h), *rest, signed(bucket), depth) for h, *rest, bucket, depth in done]
            types = [pa.int64(), pa.string(), id_type, pa.int64(), pa.int64(), pa.int32()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*data), types)], columns)

        buckets, chain, current, id_type = Buckets(owner_bits, entries), [], None, None

        def end_of_chain():
            done = []
            for text, keep, n in chain:
                done += buckets.add(current, (hashlib.sha256(text).hexdigest(), keep, n))
            return done

        for batch in batches:
            id_type, done = batch.column(2).type, []
            for h, text, keep, n in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                h, text = h & ((1 << 64) - 1), text.as_py()
                if h != current:
                    done += end_of_chain()
                    chain, current = [], h
                same = next((c for c in chain if c[0] == text), None)
                if same is None:
                    chain.append([text, keep, n])
                else:
                    same[1] = min((k for k in (same[1], keep) if k is not None), default=None)
                    same[2] += n
            if done:
                yield rows(done, id_type)
        if current is not None and (done := end_of_chain() + buckets.close()):
            yield rows(done, id_type)

    return own


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Writes the index of ``docs`` and returns it: ``hash``, ``text_sha256``, ``keep_id``
    (smallest id of the text), ``group_size``, and its bucket's prefix and depth."""
    spark = docs.sparkSession
    id_type = docs.schema[id_column].dataType.simpleString()
    owner_bits = max(1, math.ceil(math.log2(int(spark.conf.get("spark.sql.shuffle.partitions")))))
    merged = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        _merge_copies(), f"hash long, text binary, keep_id {id_type}, group_size long"
    )
    owned = merged.repartitionById(1 << owner_bits, F.shiftrightunsigned("hash", 64 - owner_bits).cast("int"))
    # Within an owner's range all hashes have the same sign, so signed order is hash order.
    entries = owned.sortWithinPartitions("hash").mapInArrow(
        _own(owner_bits, bucket_entries), f"hash long, text_sha256 string, keep_id {id_type}, group_size long, bucket long, depth int"
    )
    return written(entries, "exact-index")


def _in_buckets(own: DataFrame, index: DataFrame) -> DataFrame:
    """``own`` with ``bucket``, found by ``hash`` in the directory: the bucket whose prefix
    are the first ``depth`` bits of the hash."""
    directory = index.select("bucket", "depth").distinct()
    depths = sorted(r["depth"] for r in directory.select("depth").distinct().collect())
    if not depths:
        return own.withColumn("bucket", F.lit(0).cast("long"))
    places = [F.struct(F.shiftleft(F.shiftrightunsigned("hash", 64 - d), 64 - d).alias("bucket"), F.lit(d).alias("depth")) for d in depths]
    return own.select("*", F.inline(F.array(*places))).join(F.broadcast(directory), ["bucket", "depth"]).drop("depth")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id``, ``keep_id`` (the smallest id with an equal text),
    ``group_size``, ``kept`` (it is that document) and ``text_sha256`` of the normalised
    text.

    Null counts as the empty text. Rows that repeat an id and its text are all kept here;
    ``drop_exact_duplicates`` leaves one. Ids may be null; a text that only such rows have
    has a null ``keep_id`` and they are kept.
    """
    index = build_index(docs, id_column, text_column)
    normal = docs.select(F.col(id_column).alias("id"), normalised(text_column).cast("binary").alias("text"))
    own = normal.select("id", F.xxhash64("text").alias("hash"), F.sha2("text", 256).alias("text_sha256"))
    found = _in_buckets(own, index).join(index.select("bucket", "text_sha256", "keep_id", "group_size"), ["bucket", "text_sha256"])
    return found.select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text no smaller id has; one of rows that
    repeat id and text."""
    keep = exact_duplicates(docs, id_column, text_column).filter("kept").select(F.col("id").alias("_kept_id")).distinct()
    kept = docs.join(keep, docs[id_column].eqNullSafe(keep["_kept_id"]), "left_semi")
    return kept.dropDuplicates([id_column, text_column])
