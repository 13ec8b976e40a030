"""Ids and texts equal to those of the tokenizers library, and files that give them back."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from bookingflow.llm import bpe, perfect_hash, token_files
from bookingflow.llm.word_encoder import WordEncoder
from bookingflow.plans.workspace import new_run_dir

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PARTS = ["a", "the", " ", "  ", "\n", "\t", "'s", "'", "é", "ß", "1", "23", "!!", "$$$", " ", " ", "\x1c", "\x85", "漢字", "🙂", "\r\n", " .", "l'été", "can't", "<|endoftext|>", "\x00", "_", "x"]


@pytest.fixture(scope="module")
def words():
    return WordEncoder(PATH)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_words_and_chunks_give_the_library_ids(words, library, monkeypatch):
    r = random.Random(1)
    monkeypatch.setattr(bpe, "CHUNK_BITS", 3)  # many short chunks, so many joins
    chunked = bpe.ChunkEncoder(words)
    shared = " ".join(r.choice(["some", "shared", "words", "ünd", "more."]) for _ in range(60))
    for i in range(4000):
        text = "".join(r.choice(PARTS) for _ in range(r.randint(0, 12))) + (shared if i % 9 == 0 else "")
        want = library.encode(text, add_special_tokens=False).ids
        assert words.encode(text).tolist() == want
        assert np.frombuffer(chunked.encode_bytes(text), words.dtype).tolist() == want
        assert words.decode(want) == library.decode(want, skip_special_tokens=False)
    assert words.encode(None).tolist() == []


def test_chunks_are_shared_and_whole():
    r = random.Random(4)
    passage = " ".join(f"w{r.randrange(10**6)}é" for _ in range(3000))
    a, b = bpe.chunks("x " + passage), bpe.chunks("another start " + passage + " end")
    assert "".join(a) == "x " + passage and len(set(a) & set(b)) > 0.9 * len(a) > 20


TEXTS = [None, "", " ", "one", "Two words.\nAnd a line", "copy " * 300, "copy " * 300, "copy " * 300 + "end", "漢字🙂 x", "a" * 3000, "<|endoftext|> here"]


def test_documents_encode_and_decode(spark, library):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, "one", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    coded = bpe.encode_documents(docs, PATH, decode=True)
    got = coded.select("*", bpe.decode_ids(PATH)("token_ids").alias("text")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.token_ids == library.encode(TEXTS[r.id] or "", add_special_tokens=False).ids
        assert r.text == r.decoded == (TEXTS[r.id] or "")
    assert bpe.encode_documents(docs.limit(0), PATH).count() == 0


def test_perfect_hash_has_a_slot_for_each_key():
    keys = np.unique(np.random.default_rng(1).integers(-(1 << 63), 1 << 63, 20_000)).astype(np.uint64)
    hashed = perfect_hash.PerfectHash.of(keys)
    assert sorted(hashed.slots(keys)) == list(range(len(keys)))
    assert (perfect_hash.PerfectHash.of(keys[:0]).slots(keys[:3]) == -1).all()


def test_token_files_round_trip(spark, library, monkeypatch):
    monkeypatch.setattr(token_files, "KEYS_PER_INDEX", 4)
    rows = [(7 * i - 20, t, 0) for i, t in enumerate(TEXTS)] + [(None, "no id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    layout = token_files.write_token_files(docs, new_run_dir(spark, "ids"), PATH)
    got = {r.key: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_token_files(docs, layout).collect()}
    start = len(library.encode("no id").ids) + 1  # rows without an id come first
    for key, text, _ in rows[:-1]:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert got.pop(key) == (start, ids)
        start += len(ids)
    assert not got
    assert token_files.read_document(spark, layout, 1).tolist() == [*library.encode("one").ids, 0]
    assert token_files.read_document(spark, layout, 99) is None
    empty = token_files.write_token_files(docs.limit(0), new_run_dir(spark, "ids"), PATH)
    assert token_files.read_token_files(docs.limit(0), empty).count() == 0
