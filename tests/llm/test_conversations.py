"""Repair of conversations, against all edit sequences. All turns are made up for the test."""

import hashlib
import itertools
import random
import re

from bookingflow.llm import conversations


def cheapest(turns):
    """Cost, initials and repaired turns of the best repair, from trying every one."""
    seen, choices = set(), []
    for role, text in turns:
        last = text.strip(" \t\n\v\f\r")[-1:]
        must_go = not last or (role, text) in seen
        seen.add((role, text))
        extra = 0 if last in tuple(".!?") else 3
        stay = [] if must_go else [(extra, "K", [(role, text)])] + [(3 + extra, "R", [(r, text)]) for r in ("user", "assistant")]
        choices.append([(4, "D", []), *stay])
    inserts = [(3 * n, "I" * n, [(r, "") for r in rs]) for n in range(3) for rs in itertools.product(("user", "assistant"), repeat=n)]
    steps = [inserts]
    for choice in choices:
        steps += [choice, inserts]
    best = None
    for way in itertools.product(*steps):
        cost, edits = sum(w[0] for w in way), "".join(w[1] for w in way)
        if best and (cost, edits) >= best[:2]:
            continue
        left = [t for w in way for t in w[2]]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in left)):
            best = cost, edits, left
    return best


def test_repairs_equal_the_best_of_all(spark):
    rng = random.Random(7)
    made = {i: [(rng.choice(("user", "assistant", "system", "tool", "")), rng.choice(("Yes.", "No", " ", "Why?", "So!\n"))) for _ in range(i % 4)] for i in range(64)}
    rows = [(i, t, role, text, "x") for i, turns in made.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, edit string").repartition(5)
    ids = spark.createDataFrame([(i,) for i in made], "conv_id long")
    got = {r.id: r for r in conversations.audit_repairs(frame, ids).collect()}
    assert len(got) == len(made)
    for i, turns in made.items():
        cost, edits, left = cheapest(turns)
        assert (got[i].cost, got[i].audit) == (cost, edits), turns
        assert got[i].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()


def test_counts_and_odd_rows(spark):
    rows = [
        (1, None, "system", "Be kind."), (1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (1, 5, "assistant", "Hello"), (1, 9, None, None),
        (None, 1, "user", "A?"), (None, 2, "assistant", "B."),
    ]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.id: r for r in conversations.audit_repairs(frame).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (5, 1, 1, 1, 2)
    assert (one.cost, one.audit) == (11, "KKDKD")
    assert (got[None].cost, got[None].audit, got[None].gaps) == (0, "KK", 0)
    assert conversations.audit_repairs(frame.limit(0)).count() == 0


def test_a_conversation_over_many_batches_keeps_its_state(spark):
    n = 3000
    frame = spark.range(n).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Line ', id, '.') as text")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        found = conversations.audit_repairs(frame.filter("turn != 1000")).collect()
        turns = conversations.repaired_turns(frame.filter("turn != 1000")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert [(r.gaps, r.illegal, r.cost) for r in found] == [(1, 1, 3)]
    assert found[0].audit == "K" * 1000 + "I" + "K" * 1999
    assert [t.new_role for t in turns] == ["user", "assistant"] * (n // 2) and turns[1000].edit == "insert"
