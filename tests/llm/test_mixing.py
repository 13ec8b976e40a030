"""Targets against hand-computed shares, and mixes that come near them."""

import random

from bookingflow.llm import mixing


def test_targets_share_the_excess_again():
    got = mixing.source_targets([("b", 10), ("a", 100), (None, 50), ("c", 0)], (1, 2, 3), 3.0)
    # a weighs 1, b 2, c 3 but is empty, null 1: b stops at 30 and leaves 130 to two equals.
    assert got == [("a", 100, 65.0), ("b", 10, 30.0), ("c", 0, 0.0), (None, 50, 65.0)]
    assert mixing.source_targets([], (1,), 3.0) == []


def test_taken_words_come_near_the_targets(spark):
    r = random.Random(2)
    rows = [(i, "w " * r.randint(1, 400) + ("\nw" * r.randint(0, 9)), r.choice(["a", "a", "a", "b", "c", "d", None]), 0) for i in range(900)]
    rows += [(900, None, "a", 0), (901, "", None, 0), (902, " \t", "only-empty", 0), (3, rows[3][1], rows[3][2], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    source_of = {i: s for i, _, s, _ in rows}
    taken, target = {}, {}
    for x in got:
        assert 0 <= x.copies <= 3 and x.size == len((dict((i, t) for i, t, *_ in rows)[x.id] or "").split())
        s = source_of[x.id]
        taken[s] = taken.get(s, 0) + x.copies * x.size
        target[s] = x.target
    assert abs(sum(target.values()) - sum(x.size for x in got)) < 1e-3
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] for s in target), (taken, target)
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted(got) == sorted(again)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_inclusion_follows_the_odds(spark):
    # Made-up texts: half of them repeat one line, so their odds are a tenth.
    rows = [(i, "\n".join([f"w{i}"] * 10) if i % 2 else "\n".join(f"w{i} {k}"[:7] for k in range(10)).replace(" ", ""), "a" if i < 4000 else "b") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = [x for x in mixing.mix_sources(docs, weights=(1, 1)).collect() if x.id < 4000]  # a gives 3000 of its 4000
    varied, repeated = (sum(x.copies for x in got if x.id % 2 == k) for k in (0, 1))
    assert varied + repeated == 3000 and varied > 1.3 * repeated


def test_probabilities_add_up_to_the_sample_and_are_kept(spark):
    # Made-up texts of 10 words whose lines repeat more or less.
    rows = [(i, "\n".join(f"w{i} {k % (1 + i % 5)}" for k in range(5)), "a" if i < 400 else "b") for i in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    runs, counts, probability = 10, {}, {}
    for seed in range(runs):
        for x in mixing.mix_sources(docs, weights=(1, 1), seed=seed).filter("id < 400").collect():
            counts[x.id % 5] = counts.get(x.id % 5, 0) + x.copies / 80 / runs
            probability[x.id] = x.probability
    assert abs(sum(10 * p for p in probability.values()) - 3500) < 1e-6  # half of all 7000 words
    for kind, observed in counts.items():
        assert abs(observed - probability[kind]) < 0.05, (kind, observed, probability[kind])


def test_documents_without_words_and_ids_are_never_multiplied(spark):
    rows = [(None, "a b c", "x"), (None, "a b d", "x"), (7, "e f", "y"), (7, "e f g", "y"), (7, "", "y"), (8, None, "y"), (9, "w " * 500, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert max(r.copies for r in mixing.mix_sources(docs).collect()) <= 3
    mixed = mixing.mixed_documents(docs)
    found = [tuple(r) for r in mixed.collect()]
    assert mixed.columns == docs.columns and set(found) <= set(rows) and all(found.count(r) <= 3 for r in rows)
    assert found.count(rows[0]) == found.count(rows[1]) == 3
