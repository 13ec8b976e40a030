"""Gradients against finite differences, and accuracy on documents held out from training."""

import os

import numpy as np
import pyspark.sql.functions as F

from bookingflow.llm import language


def test_gradients_equal_finite_differences():
    model = language.LanguageModel(["a", "b"], seed=3)
    words, labels = [b"abc", b"z", b"hello"], np.array([0, 1, 1])
    for part in (model.forth.p, model.rear.p, model.out):
        for k in part:
            part[k] = part[k].astype(np.float64)
    data, mask = language._steps(words)

    def loss():
        logs, _ = model._positions(data, mask)
        return -(logs[:, np.arange(3), labels] * mask).sum()

    keep = ([], [])
    logs, states = model._positions(data, mask, keep)
    error = np.exp(logs)
    error[:, np.arange(3), labels] -= 1
    error = error * mask[:, :, None]
    d = error @ model.out["w"].T
    grads = model.rear.back(data[::-1], mask[::-1], keep[1], d[::-1, :, language.HIDDEN :])
    for name, at in (("u", (2, 5)), ("u", (1, 15)), ("c", (3, 4)), ("x", (ord("l"), 30)), ("x", (256, 2))):
        values, step = model.rear.p[name], 1e-2
        old = values[at]
        values[at] = old + step
        high = loss()
        values[at] = old - step
        low = loss()
        values[at] = old
        assert abs((high - low) / (2 * step) - grads[name][at]) < 1e-3 + 0.02 * abs(grads[name][at])


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train_model(docs.filter(~held))
    got = language.predict_languages(docs.filter(held), model).join(docs.select(F.col("doc_id").alias("id"), "lang"), "id")
    right, total, least, most = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"), F.min("score"), F.max("score")).first()
    assert total > 200 and right > 0.97 and 0 <= least <= most <= 1

    # Half of one language and half of another is less certain than either alone.
    longest = {r["lang"]: r["text"][:2000] for r in docs.filter(held & (F.length("text") > 2000) & F.col("lang").isNotNull()).orderBy("doc_id").collect()}
    (_, one), (_, other) = sorted(longest.items())[:2]
    rows = [(1, one), (2, other), (3, f"{one} {other}"), (4, "½ ② 3²")]
    scores = {r.id: (r.lang_pred, r.score) for r in language.predict_languages(spark.createDataFrame(rows, "doc_id int, text string"), model).collect()}
    assert scores[3][1] < min(scores[1][1], scores[2][1]) and scores[4] == ("und", 0.0)


def test_odd_rows(spark):
    rows = [(1, None, "en", 0), (2, "", "en", 0), (3, "123 !!", "de", 0), (4, "words in a text", None, 0), (5, "the word " * 9000, "en", 0), (6, "das Wort", "de", 0), (6, "das Wort", "de", 0), (None, "x" * 5000, "de", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    got = sorted(language.predict_languages(docs, language.train_model(docs)).collect(), key=str)
    assert len(got) == len(rows)
    assert {r.id for r in got if r.lang_pred == "und"} == {1, 2, 3} and all(r.lang_pred in ("en", "de") for r in got if r.id in (4, 5, 6))
    empty = docs.limit(0)
    assert language.predict_languages(empty, language.train_model(empty)).count() == 0
    assert {r.lang_pred for r in language.predict_languages(docs, language.train_model(empty)).collect()} == {"und"}


def test_copies_displace_no_text_from_training(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_DOCUMENTS", 20)
    seen = []
    monkeypatch.setattr(language.LanguageModel, "train", lambda self, words, labels, seed: seen.extend(zip(words, labels)))
    # Made-up words; one text has nearly all rows of its language.
    few = ["eins", "zwei", "drei", "vier"]
    rows = [("oft", "de")] * 5000 + [(w, "de") for w in few] + [(f"en{i}", "en") for i in range(300)] + [("un", "fr")]
    language.train_model(spark.createDataFrame(rows, "text string, lang string").repartition(3))
    assert sorted(w.decode() for w, k in seen if k == 0) == sorted(["oft", *few])
    assert len({w for w, k in seen if k == 1}) == len([w for w, k in seen if k == 1]) == 20
    assert [w for w, k in seen if k == 2] == [b"un"]
