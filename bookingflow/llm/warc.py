"""WARC archives of web pages, written and read as tables of record chunks.

A payload travels as rows of record id and chunk number. The writer streams them into the
archive and the reader streams them out again, each carrying its SHA-1 along, so no task
holds an oversized record. Pages with equal payloads are stored once; the others are
revisit records that refer to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingflow.plans.workspace import written
from bookingflow.sources.files import filesystem, new_file

CHUNK_BYTES = 1 << 18
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DATE = "1970-01-01T00:00:00Z"  # pages carry no fetch time


def with_responses(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``pages`` (``id``, ``url``, ``payload``) with its ``size``, ``sha1`` and
    ``refers_to``: the largest id with the same payload of at least ``least_bytes``, null
    for that page itself and for smaller payloads."""
    narrow = pages.select("id", F.octet_length("payload").cast("long").alias("size"), F.sha1("payload").alias("sha1"))
    newest = narrow.filter(F.col("size") >= least_bytes).groupBy("size", "sha1").agg(F.max("id").alias("newest"), F.count(F.lit(1)).alias("n"))
    newest = newest.filter("n > 1").drop("n")
    hashed = pages.withColumns({"size": F.octet_length("payload").cast("long"), "sha1": F.sha1("payload")})
    refers = F.when(~F.col("id").eqNullSafe(F.col("newest")), F.col("newest"))
    return hashed.join(newest, ["size", "sha1"], "left").withColumn("refers_to", refers).drop("newest")


def chunk_rows(records: DataFrame) -> DataFrame:
    """One row for each ``CHUNK_BYTES`` of a payload: the record's columns, ``chunk`` and
    its ``data``. Revisits and empty payloads have one row without data."""
    last = F.when(F.col("refers_to").isNotNull() | (F.col("size") == 0), 0).otherwise(F.floor((F.col("size") - 1) / CHUNK_BYTES))
    numbered = records.select("*", F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("chunk"))
    data = F.when(F.col("refers_to").isNull(), F.substring("payload", F.col("chunk") * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)))
    return numbered.select("id", "url", "size", "sha1", "refers_to", "chunk", (F.col("chunk") == last).alias("last"), data.alias("data"))


def _head(id_, url, size, sha1, refers_to) -> bytes:
    import base64

    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if id_ is None else id_}>",
        f"WARC-Date: {_DATE}",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(http) + (size if refers_to is None else 0)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return ("\r\n".join(lines) + "\r\n\r\n").encode() + http


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", least_bytes: int = 1000) -> DataFrame:
    """Writes a record for every page to gzipped archives in ``folder``, one gzip member
    each, and returns the archives: ``name`` and ``records``.

    Null pages have an empty payload. Ids are integers or null; repeated rows give
    repeated records, and of equal payloads those with the largest id are responses.
    """
    own = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), F.coalesce(html_column, F.lit("")).cast("binary").alias("payload"))

    def write(batches):
        import hashlib
        import zlib

        import pyarrow as pa
        from pyspark import TaskContext

        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        name, records = f"pages-{TaskContext.get().partitionId():05d}.warc.gz", 0
        with new_file(folder, name) as out:
            batch = first
            while batch is not None:
                heads = zip(*(batch.column(i).to_pylist() for i in range(7)))
                for (id_, url, size, sha1, refers_to, chunk, last), data in zip(heads, batch.column(7)):
                    if chunk == 0:
                        member, digest = zlib.compressobj(1, wbits=31), hashlib.sha1()
                        out.write(member.compress(_head(id_, url, size, sha1, refers_to)))
                    data = data.as_py() or b""
                    digest.update(data)
                    out.write(member.compress(data))
                    if last:
                        if refers_to is None and digest.hexdigest() != sha1:
                            raise ValueError(f"page {id_}: its chunks don't add up to its digest")
                        out.write(member.compress(b"\r\n\r\n") + member.flush())
                        records += 1
                batch = next(batches, None)
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([records], pa.int64())], ["name", "records"])

    return written(chunk_rows(with_responses(own, least_bytes)).mapInArrow(write, "name string, records long"), "archives")


class _Stream:
    """Bytes of an archive, decompressed member by member as they are asked for."""

    def __init__(self, source):
        import zlib

        self.source, self.new, self.rest, self.member, self.raw = source, lambda: zlib.decompressobj(wbits=31), b"", None, b""

    def more(self) -> bool:
        while True:
            if self.member is None or self.member.eof:
                self.raw = (self.member.unused_data if self.member else b"") or self.raw or self.source.read(CHUNK_BYTES)
                if not self.raw:
                    return False
                self.member = self.new()
            elif not self.raw:
                self.raw = self.member.unconsumed_tail or self.source.read(CHUNK_BYTES)
                if not self.raw:
                    return False
            data, self.raw = self.member.decompress(self.raw, CHUNK_BYTES), b""
            self.raw = self.member.unconsumed_tail
            if data:
                self.rest += data
                return True

    def until(self, mark: bytes) -> bytes | None:
        while mark not in self.rest:
            if not self.more():
                return None
        found, self.rest = self.rest.split(mark, 1)
        return found

    def take(self, n: int) -> bytes:
        while not self.rest and self.more():
            pass
        found, self.rest = self.rest[:n], self.rest[n:]
        return found


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_archives(spark: SparkSession, archives: DataFrame, folder: str) -> DataFrame:
    """The records of ``archives`` as chunk rows: ``id``, ``type``, ``refers_to``,
    ``chunk``, its ``data``, and the payload's ``size`` and ``sha1`` up to and with this
    chunk. ``last`` marks the row whose size and digest are those of the full payload; a
    revisit has one row, with those of the payload that it refers to."""

    def read(batches):
        import base64
        import hashlib

        import pyarrow as pa

        columns = {"id": pa.int64(), "type": pa.string(), "refers_to": pa.int64(), "chunk": pa.int32(), "last": pa.bool_(), "size": pa.int64(), "sha1": pa.string(), "data": pa.binary()}

        def out(rows):
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), columns.values())], list(columns))

        files, root = filesystem(folder)
        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            with files.open_input_stream(f"{root}/{name}", compression=None) as source:
                stream, rows, held = _Stream(source), [], 0
                while (head := stream.until(b"\r\n\r\n")) is not None:
                    warc, http = _fields(head), stream.until(b"\r\n\r\n")
                    own, left = _page(warc["warc-record-id"]), int(warc["content-length"]) - len(http) - 4
                    if warc["warc-type"] == "revisit":
                        digest = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
                        rows.append((own, "revisit", _page(warc["warc-refers-to"]), 0, True, int(_fields(http)["content-length"]), digest, None))
                    else:
                        digest, size, chunk = hashlib.sha1(), 0, 0
                        while True:
                            data = stream.take(min(left, CHUNK_BYTES)) if left else b""
                            if left and not data:
                                raise EOFError(f"{name}: record {own} is cut short")
                            left, size = left - len(data), size + len(data)
                            digest.update(data)
                            rows.append((own, "response", None, chunk, not left, size, digest.hexdigest(), data))
                            chunk, held = chunk + 1, held + len(data)
                            if held >= 16 * CHUNK_BYTES:
                                yield out(rows)
                                rows, held = [], 0
                            if not left:
                                break
                    stream.until(b"\r\n\r\n")
                if rows:
                    yield out(rows)

    schema = "id long, type string, refers_to long, chunk int, last boolean, size long, sha1 string, data binary"
    count = max(1, archives.count())
    return archives.select("name").repartition(count).mapInArrow(read, schema)
