"""All stages of the corpus pipeline over texts made up for the test."""

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

STOPS = "the of and to in is it was for on".split()


def prose(rng, n=80):
    return " ".join(rng.choice(STOPS) if rng.random() < 0.4 else "".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(3, 8))) for _ in range(n))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
def test_pipeline_keeps_each_text_once_and_encodes_it(spark, scratch):
    rng = random.Random(4)
    clean = [prose(rng) for _ in range(40)]
    rows = [(i, t, "en", "web" if i % 4 else "news") for i, t in enumerate(clean)]
    rows += [(100 + i, t.replace(" ", "  "), "en", "web") for i, t in enumerate(clean[:10])]  # equal up to white space
    rows += [(200, "$$$ " * 50, "en", "web"), (201, "short", "en", "web"), (202, None, None, None), (None, prose(rng), "en", "web"), (3, clean[3], "en", "web")]
    rows += [(300, "Кошка сидела на крыше и смотрела на птиц, которые прилетели утром из леса к реке.", "ru", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)
    docs.write.parquet(f"{scratch}/documents.parquet")

    good = corpus_pipeline.keep_good_quality(spark, docs, scratch)
    assert {r.doc_id for r in good.collect()} == {r[0] for r in rows} - {200, 201, 202}
    once = corpus_pipeline.drop_exact_copies(spark, good, scratch)
    assert sorted((r.doc_id for r in once.collect()), key=repr) == sorted([*range(40), 300, None], key=repr)
    near = corpus_pipeline.drop_near_copies(spark, once, scratch)
    assert near.columns == docs.columns and near.count() == 42

    found = corpus_pipeline.run(spark, scratch).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r[0]: r[1] for r in rows}
    assert found and {r.doc_id for r in found} <= {*range(40), 300, None}
    for r in found:
        if r.doc_id is not None:
            assert list(r.token_ids) == tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
    assert corpus_pipeline.STAGES[-1][1](spark, docs.limit(0), scratch).count() == 0
