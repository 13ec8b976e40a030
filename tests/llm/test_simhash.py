"""Near duplicates against a comparison of all pairs."""

import random

import xxhash

from bookingflow.llm import simhash


def brute_fingerprint(text, k):
    words = [w for w in (text or "").encode().lower().translate(bytes.maketrans(b"\t\n\x0b\f\r", b"     ")).split(b" ") if w]
    shingles = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def brute_components(prints, distance):
    """prints: {id: fingerprint}"""
    left, found = dict(prints), {}
    while left:
        todo, group = [left.popitem()], []
        while todo:
            i, f = todo.pop()
            group.append(i)
            near = [j for j, g in left.items() if (f ^ g).bit_count() <= distance]
            todo += [(j, left.pop(j)) for j in near]
        found |= dict.fromkeys(group, min(group))
    return found


def test_fingerprint_of_odd_texts():
    for text in [None, "", " \n", "One", "one two", "a b c", "A\tB\x0bC d e É ß", "x " * 70_000 + "y"]:
        assert simhash.fingerprint(text, 3) == brute_fingerprint(text, 3)
    assert simhash.fingerprint("ONE two three", 3) == simhash.fingerprint("one\ntwo  three ", 3)


def _links_agree(spark, values, distance):
    frame = spark.createDataFrame([(simhash._signed(v),) for v in values], "fingerprint long")
    links = [(r.low, r.high) for r in simhash.fingerprint_links(frame, distance).collect()]
    bits = (1 << 64) - 1
    assert all(((a & bits) ^ (b & bits)).bit_count() <= distance for a, b in links)
    parent = {simhash._signed(v): simhash._signed(v) for v in values}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    want = brute_components({simhash._signed(v): v for v in values}, distance)
    assert {v: root(v) for v in parent} == want


def test_links_join_all_near_fingerprints(spark):
    r = random.Random(3)
    values = {0, (1 << 64) - 1, 1 << 63, 1, 3, 1 << 31, 1 << 32, (1 << 31) | (1 << 63)}
    for _ in range(60):
        v = r.getrandbits(64)
        values.add(v)
        for _ in range(r.randint(0, 4)):
            v ^= sum({1 << r.randrange(64) for _ in range(r.randint(1, 3))})
            values.add(v)
    for distance in (1, 2, 3):
        _links_agree(spark, values, distance)


def test_full_keys_are_split_by_a_second_bit(spark, monkeypatch):
    monkeypatch.setattr(simhash, "COMPARED_PER_KEY", 3)
    r = random.Random(5)
    centre = r.getrandbits(64)
    values = {centre} | {centre ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)) for _ in range(60)}
    _links_agree(spark, values, 2)


def test_documents_with_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(400))
    texts = [None, "", " ", base, base, base.replace("w7 ", "v7 "), "short", "SHORT", base + " end", "other words here"]
    rows = [(i + 5, t, "x", i) for i, t in enumerate(texts)] + [(5, None, "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component int")
    got = simhash.near_duplicates(docs).collect()
    prints = {i: brute_fingerprint(t, 3) for i, t, *_ in rows}
    want = brute_components(prints, 2)
    assert sorted((r.id, r.fingerprint & ((1 << 64) - 1), r.component) for r in got) == sorted((i, prints[i], want[i]) for i, *_ in rows)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
