"""Token ids of documents as binary files with keyed access.

``ids-NNNNN.bin`` hold the raw ids, little-endian and as narrow as the vocabulary allows,
of ascending ranges of document keys. ``index-NNNNN.npz`` hold minimal perfect hashes from
a key to its file, offset and length, with a fingerprint for each slot, so that a lookup
reads one slot however many documents there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from bookingflow.llm.word_encoder import word_encoder
from bookingflow.plans.workspace import written
from bookingflow.sources.files import filesystem, new_file

KEYS_PER_INDEX = 50_000


def _index_of(key, indexes: int):
    """The index file that holds a key."""
    return F.pmod(F.xxhash64(key), F.lit(indexes)).cast("int")


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> dict:
    """Writes all documents in ascending order of their integer ids, ``end_id`` after each,
    and returns the layout that ``read_token_files`` needs.

    Null and empty texts have the end id alone. Of rows that repeat an id, each is written
    and the key finds the first; rows without an id are written first and have no key.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("key"), F.col(text_column).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches):
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        words = word_encoder(tokenizer_path)
        width, end = np.dtype(words.dtype).itemsize, np.array([end_id], dtype=words.dtype).tobytes()
        part, at = TaskContext.get().partitionId(), 0
        with new_file(folder, f"ids-{part:05d}.bin") as out:
            for batch in batches:
                lengths = []
                for text in batch.column(1):
                    ids = words.encode_bytes(text.as_py()) + end
                    out.write(ids)
                    lengths.append(len(ids) // width)
                lengths = np.array(lengths, dtype=np.int64)
                starts = at + np.cumsum(lengths) - lengths
                at += int(lengths.sum())
                file = np.full(len(lengths), part, dtype=np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(file), pa.array(starts), pa.array(lengths)], ["key", "file", "start", "length"])

    in_order = rows.repartitionByRange(parts, "key").sortWithinPartitions("key")
    places = written(in_order.mapInArrow(write, "key long, file int, start long, length long"), "token-places")
    indexes = places.count() // KEYS_PER_INDEX + 1

    def index(batches):
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        from bookingflow.llm.perfect_hash import PerfectHash, fingerprints

        table = pa.Table.from_batches(batches)
        if not table.num_rows:
            return
        key, file, start, length = (table.column(i).to_numpy() for i in range(4))
        key, first = np.unique(key, return_index=True)  # rows come in file order
        hashed = PerfectHash.of(key)
        slot = np.argsort(hashed.slots(key))
        part = TaskContext.get().partitionId()
        with new_file(folder, f"index-{part:05d}.npz") as out:
            out.write(_npz(
                bits=np.packbits(hashed.bits), n_bits=len(hashed.bits), sizes=hashed.sizes, fingerprint=fingerprints(key[slot].astype(np.uint64)),
                part=file[first][slot], start=start[first][slot], length=length[first][slot],
            ))
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([len(key)], pa.int64())], ["index", "keys"])

    keyed = places.filter("key is not null").repartitionById(indexes, _index_of("key", indexes)).sortWithinPartitions("file", "start")
    written(keyed.mapInArrow(index, "index int, keys long"), "token-indexes")
    return {"folder": folder, "indexes": indexes, "parts": parts, "dtype": _dtype(tokenizer_path), "places": places}


def _dtype(tokenizer_path: str) -> str:
    from tokenizers import Tokenizer

    from bookingflow.llm.word_encoder import id_dtype

    return id_dtype(max(Tokenizer.from_file(tokenizer_path).get_vocab(with_added_tokens=True).values()) + 1)


def _npz(**arrays) -> bytes:
    import io

    import numpy as np

    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


class KeyIndex:
    """One index file, for lookups of many keys at once."""

    def __init__(self, folder: str, part: int):
        import io

        import numpy as np

        from bookingflow.llm.perfect_hash import PerfectHash

        files, root = filesystem(folder)
        with files.open_input_file(f"{root}/index-{part:05d}.npz") as file:
            self.data = dict(np.load(io.BytesIO(file.read())))
        self.hash = PerfectHash(np.unpackbits(self.data["bits"], count=int(self.data["n_bits"])).astype(bool), self.data["sizes"])

    def find(self, keys):
        """``(known, file, start, length)`` of each key."""
        import numpy as np

        from bookingflow.llm.perfect_hash import fingerprints

        slot = self.hash.slots(keys)
        known = (slot >= 0) & (self.data["fingerprint"][slot] == fingerprints(keys.astype(np.uint64)))
        return known, *(self.data[c][slot] for c in ("part", "start", "length"))


def read_token_files(keys: DataFrame, layout: dict, key_column: str = "doc_id") -> DataFrame:
    """The documents of ``keys`` from the files: ``key``, ``start`` (ids of all documents
    before it) and ``ids`` (little-endian unsigned 32-bit integers).

    Keys are looked up index by index and payloads read file by file in file order.
    Unknown and null keys give no row, but for one in 65,536 strangers that a fingerprint
    takes for a known key.
    """
    folder, dtype, indexes = layout["folder"], layout["dtype"], layout["indexes"]

    def find(batches):
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        index = None
        for batch in batches:
            if not batch.num_rows:
                continue
            index = index or KeyIndex(folder, TaskContext.get().partitionId())
            key = batch.column(0).to_numpy()
            known, *place = index.find(key)
            yield pa.RecordBatch.from_arrays([pa.array(np.asarray(x)[known]) for x in (key, *place)], ["key", "file", "start", "length"])

    def read(batches):
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        files, root = filesystem(folder)
        width, source = np.dtype(dtype).itemsize, None
        for batch in batches:
            source = source or files.open_input_file(f"{root}/ids-{TaskContext.get().partitionId():05d}.bin")
            start, length = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            for a in range(0, batch.num_rows, 500):
                ids = [np.frombuffer(source.read_at(int(n) * width, int(s) * width), dtype=dtype).astype("<u4").tobytes() for s, n in zip(start[a : a + 500], length[a : a + 500])]
                own = batch.slice(a, 500)
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), own.column(2), pa.array(ids, pa.binary())], ["key", "file", "start", "ids"])

    wanted = keys.select(F.col(key_column).cast("long").alias("key")).filter("key is not null")
    places = wanted.repartitionById(indexes, _index_of("key", indexes)).mapInArrow(find, "key long, file int, start long, length long")
    payloads = places.repartitionById(layout["parts"], F.col("file")).sortWithinPartitions("start").mapInArrow(read, "key long, file int, start long, ids binary")
    # Ids in earlier files: one row for each file.
    files = layout["places"].groupBy("file").agg(F.sum("length").alias("n"))
    before = files.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before"))
    return payloads.join(F.broadcast(before), "file").select("key", (F.col("start") + F.col("before")).alias("start"), "ids")


def read_document(spark: SparkSession, layout: dict, key: int):
    """The ids of one document as a numpy array, or None."""
    import numpy as np

    index = spark.range(1).select(_index_of(F.lit(key).cast("long"), layout["indexes"])).first()[0]
    try:
        known, file, start, length = KeyIndex(layout["folder"], index).find(np.array([key]))
    except FileNotFoundError:
        return None
    if not known[0]:
        return None
    files, root = filesystem(layout["folder"])
    width = np.dtype(layout["dtype"]).itemsize
    with files.open_input_file(f"{root}/ids-{int(file[0]):05d}.bin") as source:
        return np.frombuffer(source.read_at(int(length[0]) * width, int(start[0]) * width), dtype=layout["dtype"])
