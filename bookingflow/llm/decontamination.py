"""Removal of benchmark passages from training texts, by a suffix automaton of all items.

The automaton of the benchmark's words has a state for every set of passages that end at
the same places in the items. Words of a training text stream through it; at each word it
knows the longest run of words, ending there, that some item holds as well. Runs of
``window`` words or more are hits, and so are whole items that are shorter.

A benchmark is cut into overlapping pieces and its pieces into blocks of at most
``BLOCK_WORDS`` words, each with an automaton of its own, so that neither the driver nor a
task holds more than one block. Texts pass the blocks one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingflow.plans.workspace import written

BLOCK_WORDS = 1_000_000
PIECE_WORDS = 10_000

# Words are runs of ASCII letters and digits and of all characters beyond ASCII. In UTF-8
# the latter are the bytes from 80 on. A-Z count as a-z, any other byte is a space.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class Automaton:
    """The suffix automaton of the word sequences of benchmark items.

    ``pieces`` has (item, words, whole): ``whole`` if the piece is an entire item.
    """

    def __init__(self, pieces: list[tuple[str, list[bytes], bool]], window: int):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.window = [-1], [0], window
        for _, words, _ in pieces:
            last = 0
            for word in words:
                last = self._extend(last, word)
        by_length = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        # The state of the last ``window`` words, for states of at least as many.
        self.last_window = [-1] * len(self.link)
        for state in by_length:
            if self.length[state] >= window:
                above = self.link[state]
                self.last_window[state] = self.last_window[above] if self.length[above] >= window else state
        self.items: list[set[str]] = [set() for _ in self.link]
        self.short: list[tuple[tuple[int, str], ...]] = [()] * len(self.link)
        for item, words, whole in pieces:
            state = 0
            for n, word in enumerate(words, 1):
                state = self.next[state][word]
                if n >= window:
                    self.items[self.last_window[state]].add(item)
            if whole and 0 < len(words) < window:
                self.short[state] += ((len(words), item),)
        for state in by_length:  # short items also end where a longer passage ends
            self.short[state] += self.short[self.link[state]]

    def _state(self, length: int, next_: dict[bytes, int], link: int) -> int:
        self.next.append(next_)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the passage of state ``last`` followed by ``word``."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: bytes, known: int) -> int:
        """Gives the shorter passages of state ``known`` a state of their own."""
        short = self._state(self.length[last] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = short
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = short
            last = self.link[last]
        return short

    def overlaps(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of word numbers (the end excluded) that lie in a hit, and the items hit."""
        next_, link, length, window = self.next, self.link, self.length, self.window
        state, matched, spans, found = 0, 0, [], set()
        for at, word in enumerate(words, 1):
            to = next_[state].get(word)
            while to is None and state:
                state = link[state]
                matched = length[state]
                to = next_[state].get(word)
            if to is None:
                continue
            state, matched = to, matched + 1
            hit = 0
            if matched >= window:
                hit = matched
                found |= self.items[self.last_window[state]]
            for n, item in self.short[state]:
                if n <= matched:
                    hit = max(hit, n)
                    found.add(item)
            if hit:
                start = at - hit
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, at))
        return spans, found


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _pieces(items: DataFrame, id_column: str, text_column: str, window: int) -> DataFrame:
    """Pieces of the items' words; neighbours share ``window - 1`` words, so that every
    window lies in one piece."""

    def cut(batches):
        import pandas as pd

        for batch in batches:
            rows = []
            for item, text in zip(batch["item"], batch["text"]):
                words = words_of(text)
                for start in range(0, max(len(words) - window + 1, 1), PIECE_WORDS):
                    rows.append((item, b" ".join(words[start : start + PIECE_WORDS + window - 1]), len(words) < window))
            yield pd.DataFrame(rows, columns=["item", "words", "whole"])

    item = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    own = items.select(item.alias("item"), F.coalesce(text_column, F.lit("")).alias("text"))
    return written(own.mapInPandas(cut, "item string, words binary, whole boolean").filter("octet_length(words) > 0"), "benchmark")


def _blocks(pieces: DataFrame) -> Iterator[list[tuple[str, list[bytes], bool]]]:
    """The pieces, in blocks of ``BLOCK_WORDS`` words; an empty block if there are none."""
    block, size = [], 0
    for row in pieces.toLocalIterator():
        words = bytes(row["words"]).split()
        if block and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((row["item"], words, row["whole"]))
        size += len(words)
    yield block


def _match(block, window: int):
    """Map function: adds what a block's automaton finds to the last three columns."""

    def match(batches):
        import pyarrow as pa

        automaton = Automaton(block.value, window)
        for batch in batches:
            texts, spans_before, items_before = batch.column("text"), batch.column("spans").to_pylist(), batch.column("items").to_pylist()
            n_words, spans, items = [], [], []
            for text, before, others in zip(texts, spans_before, items_before):
                words = words_of(text.as_py())
                new, found = automaton.overlaps(words)
                n_words.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in _joined([*new, *((s["start"], s["end"]) for s in before)])])
                items.append(sorted(found.union(others)))
            types = [batch.schema.field(c).type for c in ("n_words", "spans", "items")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-3], *(pa.array(v, t) for v, t in zip((n_words, spans, items), types))], batch.schema.names
            )

    return match


def _with_overlaps(docs: DataFrame, items: DataFrame, window: int, item_id_column: str, item_text_column: str) -> DataFrame:
    """``docs``, whose column ``text`` is searched, with ``n_words``, ``spans``, ``items``."""
    found = docs.select("*", F.lit(0).cast("long").alias("n_words"), F.expr("cast(array() as array<struct<start: long, end: long>>)").alias("spans"), F.expr("cast(array() as array<string>)").alias("items"))
    schema = found.schema
    for n, block in enumerate(_blocks(_pieces(items, item_id_column, item_text_column, window))):
        found = written(found, "overlaps") if n else found
        found = found.mapInArrow(_match(docs.sparkSession.sparkContext.broadcast(block), window), schema)
    return found


def benchmark_overlaps(
    docs: DataFrame, items: DataFrame, window: int = 10, id_column: str = "doc_id", text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text"
) -> DataFrame:
    """``id``, ``n_words``, ``spans`` and ``items`` of every document.

    ``spans`` are the runs of words (numbered from 0, the end excluded) that lie in a
    passage of ``window`` words of an item, or in a whole item of fewer; ``items`` the ids
    of these items as sorted texts. Upper and lower case of A-Z are the same. Null texts
    have no words, items without words are never found, a null item id counts as the empty
    text and items that share an id as one. Repeated documents are each answered.
    """
    own = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return _with_overlaps(own, items, window, item_id_column, item_text_column).drop("text")


def _without(spans: str = "spans"):
    """Column function: a text without the words of the given spans."""
    import re

    word = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

    def cut(texts, spans):
        import pandas as pd

        out = []
        for text, own in zip(texts, spans):
            if text is not None and len(own):
                raw, parts, at = text.encode(), [], 0
                places = [m.span() for m in word.finditer(raw)]
                for span in own:
                    parts.append(raw[at : places[span["start"]][0]])
                    at = places[span["end"] - 1][1]
                text = b"".join([*parts, raw[at:]]).decode()
            out.append(text)
        return pd.Series(out, dtype="object")

    return cut


def decontaminated(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    longest_span: int = 0,
    most_covered: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """``docs`` without benchmark passages: spans of more than ``longest_span`` words are cut
    from the texts, and documents go of which more than the share ``most_covered`` lies in
    spans. All columns stay; nulls are treated as in :func:`benchmark_overlaps`."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_column).alias("text"))
    found = _with_overlaps(packed, items, window, item_id_column, item_text_column)
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    kept = found.filter(covered <= F.lit(most_covered) * F.col("n_words"))
    long_spans = F.filter("spans", lambda s: s["end"] - s["start"] > longest_span)
    text = F.when(F.size(long_spans) > 0, F.pandas_udf(_without(), "string")("text", long_spans)).otherwise(F.col("text"))
    return kept.select(*[text.alias(c) if c == text_column else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
