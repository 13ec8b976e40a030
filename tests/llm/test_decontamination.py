"""Benchmark passages in documents, against a plain search. All texts are made up."""

import random
import re

from bookingflow.llm import decontamination as D


def plain_search(text, items, window):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, found = set(), set()
    for item, passage in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), passage or ""))
        n = min(window, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add("" if item is None else str(item))
    return len(words), hit, sorted(found)


def made_up(rng, n, letters="abcé"):
    return " ".join(rng.choice(letters) for _ in range(n))


def test_overlaps_equal_a_plain_search(spark, monkeypatch):
    rng = random.Random(3)
    items = [(i, made_up(rng, rng.choice((0, 1, 3, 4, 9, 30)))) for i in range(12)] + [(3, "b b b b b"), (None, "A-a.A a"), (20, None), (20, "..."), (21, "c1 c1")]
    docs = [(i, made_up(rng, rng.choice((0, 2, 5, 40)))) for i in range(60)] + [(None, "x A,a a"), (7, None), (7, ""), (8, "C1\n c1 É é")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n_words int").repartition(4)
    bench = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, n_words int")
    for block_words, piece_words in ((10**6, 10**4), (25, 7)):
        monkeypatch.setattr(D, "BLOCK_WORDS", block_words)
        monkeypatch.setattr(D, "PIECE_WORDS", piece_words)
        got = [(r.id, r.n_words, {n for s in r.spans for n in range(s.start, s.end)}, r["items"]) for r in D.benchmark_overlaps(frame, bench, window=4).collect()]
        want = [(i, *plain_search(t, items, 4)) for i, t in docs]
        assert sorted(got, key=repr) == sorted(want, key=repr)


def test_spans_are_cut_and_covered_documents_go(spark):
    bench = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    rest = "Some words of the text that nobody else has written."
    rows = [(1, f"{rest} One two, THREE four! {rest}"), (2, "one two three four five."), (3, None), (4, rest), (4, rest), (None, "two three four five " + rest)]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, items string")
    got = D.decontaminated(docs, bench, window=4).collect()
    assert sorted(got, key=repr) == sorted([(1, f"{rest} ! {rest}", "s"), (3, None, "s"), (4, rest, "s"), (4, rest, "s"), (None, " " + rest, "s")], key=repr)
    assert D.decontaminated(docs.limit(0), bench).count() == 0
    assert D.decontaminated(docs, bench.limit(0)).count() == len(rows)
    assert D.decontaminated(docs, bench, window=4, longest_span=4).filter("doc_id = 1").first().text == rows[0][1]
