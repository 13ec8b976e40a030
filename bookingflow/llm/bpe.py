"""BPE encoding and decoding of documents with reuse of shared passages.

Texts are cut where a rolling hash of the last bytes has a fixed pattern, so that
documents that share a passage share its chunks too. Documents are dealt by their
smallest chunk hash, which brings copies and near copies to the same task in a row, and
each chunk is encoded once there. At the joins between chunks the text from the last word
start of one to the first word start of the next is encoded again: both places are token
boundaries of the whole text, so the parts agree exactly with an encoding of the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingflow.llm.word_encoder import WordEncoder, word_encoder

CHUNK_BITS = 9  # a cut every 512 bytes on average
WINDOW_STEPS = 5  # the rolling hash sees 2 ** 5 bytes
CHUNKS_KEPT = 20_000
SLICE_BYTES = 2 << 20  # texts whose ids leave a task together


def chunk_cuts(raw: bytes) -> list[int]:
    """Offsets at which a new chunk starts, never inside a character."""
    import numpy as np

    data = np.frombuffer(raw, dtype=np.uint8)
    if len(data) < 2:
        return []
    # Multiplying by an odd number spreads a byte over the high bits.
    rolling = (data.astype(np.uint32) + np.uint32(1)) * np.uint32(2654435761)
    width = 1
    for _ in range(WINDOW_STEPS):
        wider = rolling.copy()
        wider[width:] += rolling[:-width] * np.uint32(pow(5, width, 1 << 32))
        rolling, width = wider, 2 * width
    cut = (rolling[:-1] >> np.uint32(32 - CHUNK_BITS)) == 0
    cut &= (data[1:] & 0xC0) != 0x80
    return (np.flatnonzero(cut) + 1).tolist()


def chunks(text: str) -> list[str]:
    raw = text.encode()
    cuts = [0, *chunk_cuts(raw), len(raw)]
    return [raw[a:b].decode() for a, b in zip(cuts, cuts[1:])]


def _word_start(text: str, last: bool) -> int | None:
    """The first or last space with a non-space character on both sides."""
    at = text.rfind(" ", 0, len(text) - 1) if last else text.find(" ", 1)
    while at > 0 and at + 1 < len(text):
        if not text[at - 1].isspace() and not text[at + 1].isspace():
            return at
        at = text.rfind(" ", 0, at) if last else text.find(" ", at + 1)
    return None


class ChunkEncoder:
    """Encodes whole texts from the chunks that it has encoded before."""

    def __init__(self, words: WordEncoder):
        self.words, self.known = words, {}

    def _chunk(self, text: str) -> tuple[str, bytes | None, str]:
        """Text before the first word start, ids up to the last one, text after it."""
        found = self.known.get(text)
        if found is None:
            first, last = _word_start(text, False), _word_start(text, True)
            found = (text, None, "") if first is None else (text[:first], self.words.encode_bytes(text[first:last]), text[last:])
            if len(self.known) >= CHUNKS_KEPT:
                self.known.clear()
            if len(text) <= 16 << CHUNK_BITS:
                self.known[text] = found
        return found

    def encode_bytes(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(token in text for token in self.words.added):
            return self.words.encode_bytes(text)
        done, loose = [], ""
        for chunk in chunks(text):
            head, ids, tail = self._chunk(chunk)
            loose += head
            if ids is not None:
                done += [self.words.encode_bytes(loose), ids]
                loose = tail
        return b"".join([*done, self.words.encode_bytes(loose)])


def _passage_key(texts):
    """The smallest chunk hash of each text, mixed; 0 for empty ones. Long texts have many
    chunks and so small hashes; mixing keeps them from meeting in a few tasks."""
    import pandas as pd
    import xxhash

    least = (min(map(xxhash.xxh64_intdigest, chunks(t))) if t else 0 for t in texts)
    return pd.Series([k * 0x9E3779B97F4A7C15 % (1 << 63) for k in least], dtype="int64")


def encode_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", decode: bool = False) -> DataFrame:
    """``id`` and ``token_ids`` of every row: the ids that the tokenizer file gives for the
    whole text without special tokens around it. Null and empty texts have none. With
    ``decode``, ``decoded`` is the text that the ids give again.

    Ranges of (passage key, id) keep tasks even, also if most rows are copies of one text.
    ``tokenizer_path`` is read on the executors, where it must exist.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_column].dataType.simpleString()
    keyed = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn("key", F.pandas_udf(_passage_key, "long")("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = keyed.repartitionByRange(parts, "key", "id").sortWithinPartitions("key").select("id", "text")

    def encode(batches):
        import numpy as np
        import pyarrow as pa

        words = word_encoder(tokenizer_path)
        encoder = ChunkEncoder(words)

        def out(ids, packed):
            values = np.frombuffer(b"".join(packed), dtype=words.dtype).astype(np.int32)
            ends = np.cumsum([0, *(len(p) // np.dtype(words.dtype).itemsize for p in packed)]).astype(np.int32)
            columns = {"id": ids, "token_ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(values))}
            if decode:
                columns["decoded"] = pa.array([words.decode(np.frombuffer(p, words.dtype).tolist()) for p in packed], pa.string())
            return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

        for batch in batches:
            start, packed, size = 0, [], 0
            for i, text in enumerate(batch.column(1)):
                packed.append(encoder.encode_bytes(text.as_py()))
                size += len(packed[-1])
                if size >= SLICE_BYTES:
                    yield out(batch.column(0).slice(start, i + 1 - start), packed)
                    start, packed, size = i + 1, [], 0
            if packed:
                yield out(batch.column(0).slice(start), packed)

    return dealt.mapInArrow(encode, f"id {id_type}, token_ids array<int>" + ", decoded string" * decode)


def decode_ids(tokenizer_path: str):
    """A column function from ``token_ids`` to their text, special tokens included."""

    def decode(ids):
        import pandas as pd

        words = word_encoder(tokenizer_path)
        return pd.Series([None if x is None else words.decode(x.tolist()) for x in ids], dtype="object")

    return F.pandas_udf(decode, "string")
