"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a word's bytes in both directions and gives every byte position a
probability for each language; a document pools those of all its positions. Its state
starts afresh at every word, so a word that occurs again needs no second evaluation. It is
trained here in numpy by backpropagation through time.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = 12
WORD_BYTES = 24  # longer words are read in pieces
# The training sample: this many different texts of each language at most, and words of each.
TRAINING_DOCUMENTS = 300
TRAINING_WORDS = 100
WORDS_KEPT = 500_000
SLICE_CHARS = 4_000_000

_LETTER = re.compile(r"[^\W\d_]")


def _has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in _LETTER.finditer(text))  # the pattern takes ½ and ② too


def _sigmoid(x):
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Direction:
    """One gated recurrent layer. Gates: update z, reset r, candidate c."""

    def __init__(self, rng):
        h = HIDDEN
        self.p = {
            "x": rng.normal(0, 0.3, (257, 3 * h)).astype(np.float32),
            "u": rng.normal(0, h**-0.5, (h, 2 * h)).astype(np.float32),
            "c": rng.normal(0, h**-0.5, (h, h)).astype(np.float32),
        }

    def run(self, data, mask, keep=None):
        """States after each step, ``[step, word, unit]``; ``keep`` collects what training needs."""
        h, n = HIDDEN, data.shape[1]
        state, states = np.zeros((n, h), np.float32), np.empty((len(data), n, h), np.float32)
        for t, step in enumerate(data):
            x = self.p["x"][step]
            gates = _sigmoid(x[:, : 2 * h] + state @ self.p["u"])
            z, r = gates[:, :h], gates[:, h:]
            candidate = np.tanh(x[:, 2 * h :] + (r * state) @ self.p["c"])
            new = state + mask[t][:, None] * z * (candidate - state)
            if keep is not None:
                keep.append((state, z, r, candidate))
            states[t] = state = new
        return states

    def back(self, data, mask, keep, d_states):
        """Gradients of the parameters from those of the states, last step first."""
        h = HIDDEN
        grad = {k: np.zeros_like(v) for k, v in self.p.items()}
        d = np.zeros_like(d_states[0])
        for t in range(len(data) - 1, -1, -1):
            state, z, r, candidate = keep[t]
            d = d + d_states[t]
            live = mask[t][:, None] * d
            d_candidate = live * z * (1 - candidate**2)
            d_z = live * (candidate - state) * z * (1 - z)
            d_reset = d_candidate @ self.p["c"].T
            d_r = d_reset * state * r * (1 - r)
            grad["c"] += (r * state).T @ d_candidate
            d_gates = np.concatenate([d_z, d_r], axis=1)
            grad["u"] += state.T @ d_gates
            np.add.at(grad["x"], data[t], np.concatenate([d_gates, d_candidate], axis=1))
            d = d - live * z + d_reset * r + d_gates @ self.p["u"].T
        return grad


def _steps(words: list[bytes]):
    """``[step, word]`` byte numbers with 256 around the word, and the mask of real steps."""
    size = max(map(len, words)) + 2
    padded = np.frombuffer(b"".join(w.ljust(size - 1, b"\0") + b"\0" for w in words), np.uint8).reshape(len(words), size)
    length = np.array([len(w) for w in words])[:, None]
    place = np.arange(size)[None, :]
    data = np.where((place == 0) | (place > length), 256, np.roll(padded, 1, axis=1))
    return data.T.astype(np.int64), (place < length + 2).T.astype(np.float32)


class LanguageModel:
    def __init__(self, labels: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.labels, self.forth, self.rear = labels, Direction(rng), Direction(rng)
        self.out = {"w": rng.normal(0, 0.2, (2 * HIDDEN, len(labels))).astype(np.float32), "b": np.zeros(len(labels), np.float32)}

    def _positions(self, data, mask, keep=(None, None)):
        """Log probabilities ``[step, word, label]`` and the states below them."""
        forth = self.forth.run(data, mask, keep[0])
        rear = self.rear.run(data[::-1], mask[::-1], keep[1])[::-1]
        states = np.concatenate([forth, rear], axis=2)
        scores = states @ self.out["w"] + self.out["b"]
        scores -= scores.max(axis=2, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=2, keepdims=True)), states

    def train(self, words: list[bytes], labels: np.ndarray, epochs: int = 6, batch: int = 512, rate: float = 0.01, seed: int = 0) -> None:
        """Adam steps on the cross entropy of every position."""
        rng, parts = np.random.default_rng(seed), [self.forth.p, self.rear.p, self.out]
        first, second, count = [{k: np.zeros_like(v) for k, v in p.items()} for p in parts], [{k: np.zeros_like(v) for k, v in p.items()} for p in parts], 0
        for epoch in range(epochs):
            order = rng.permutation(len(words))
            for at in range(0, len(order), batch):
                own = order[at : at + batch]
                data, mask = _steps([words[i] for i in own])
                keep = ([], [])
                logs, states = self._positions(data, mask, keep)
                error = np.exp(logs)
                error[:, np.arange(len(own)), labels[own]] -= 1
                error *= mask[:, :, None] / mask.sum()
                d_states = error @ self.out["w"].T
                grads = [
                    self.forth.back(data, mask, keep[0], d_states[:, :, :HIDDEN]),
                    self.rear.back(data[::-1], mask[::-1], keep[1], d_states[::-1, :, HIDDEN:]),
                    {"w": np.einsum("twh,twl->hl", states, error), "b": error.sum(axis=(0, 1))},
                ]
                count += 1
                step = rate * (1 - epoch / epochs)
                for p, g, m, v in zip(parts, grads, first, second):
                    for k in p:
                        m[k] += 0.1 * (g[k] - m[k])
                        v[k] += 0.001 * (g[k] ** 2 - v[k])
                        p[k] -= step * (m[k] / (1 - 0.9**count)) / (np.sqrt(v[k] / (1 - 0.999**count)) + 1e-8)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Mean log probabilities over each word's positions, ``[word, label]``."""
        pieces = [(i, raw[a : a + WORD_BYTES]) for i, w in enumerate(words) for raw in [w.encode()] for a in range(0, len(raw), WORD_BYTES)]
        pieces.sort(key=lambda p: len(p[1]))  # little padding
        total, steps = np.zeros((len(words), len(self.labels))), np.zeros(len(words))
        for at in range(0, len(pieces), 4096):
            part = pieces[at : at + 4096]
            data, mask = _steps([p for _, p in part])
            logs, _ = self._positions(data, mask)
            own = [i for i, _ in part]
            np.add.at(total, own, (logs * mask[:, :, None]).sum(axis=0))
            np.add.at(steps, own, mask.sum(axis=0))
        return (total / np.maximum(steps, 1)[:, None]).astype(np.float32)


class DocumentScorer:
    """Pools word scores; remembers the words that it has seen."""

    def __init__(self, model: LanguageModel):
        self.model, self.place, self.scores = model, {}, np.zeros((0, len(model.labels)), np.float32)

    def _learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.place]
        if len(self.place) + len(new) > WORDS_KEPT:
            self.place, self.scores, new = {}, self.scores[:0], list(words)
        if new:
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
            self.scores = np.concatenate([self.scores, self.model.word_scores(new)])

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Label and certainty; ``und`` and 0 for texts without a letter. The certainty is the
        label's probability by the mean over all words, so that a long text of two languages
        stays uncertain."""
        words = [t.split() if t and self.model.labels and _has_letter(t) else [] for t in texts]
        self._learn({w for own in words for w in own})
        labels, scores = [], []
        for own in words:
            if not own:
                labels.append("und")
                scores.append(0.0)
                continue
            pooled = self.scores[np.fromiter(map(self.place.__getitem__, own), np.int64, len(own))].sum(axis=0, dtype=np.float64)
            share = np.exp((pooled - pooled.max()) / len(own))
            labels.append(self.model.labels[int(pooled.argmax())])
            scores.append(float(share.max() / share.sum()))
        return labels, scores


def _training_texts(rows: DataFrame, seed: int) -> dict[str, list[list[str]]]:
    """Words of the texts to train on, for every label of ``rows``: its
    ``TRAINING_DOCUMENTS`` different texts with the smallest hashes, or all if it has fewer.

    Copies count once, so a text with very many of them displaces no other."""
    rows = rows.withColumn("hash", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 1))
    bits = F.length(F.bin("hash"))
    sizes: dict[str, dict[int, int]] = {}
    for label, n_bits, n in rows.select("label", "hash").distinct().groupBy("label", bits.alias("bits")).count().collect():
        sizes.setdefault(label, {})[n_bits] = n
    if len(sizes) < 2:
        return {label: [] for label in sizes}
    # The smallest hashes are those of fewest bits: how many bits give a label enough texts.
    most = {}
    for label, own in sizes.items():
        texts = 0
        for n_bits in sorted(own):
            if texts < TRAINING_DOCUMENTS:
                texts, most[label] = texts + own[n_bits], n_bits
    enough = F.create_map(*[F.lit(x) for pair in most.items() for x in pair])
    # Words in an order that depends on the text alone, so that any copy gives the same.
    mixed = F.array_sort(F.transform(F.split("text", r"\s+"), lambda w, i: F.struct(F.xxhash64(F.lit(seed), i).alias("at"), w.alias("word"))))
    picked = rows.filter(bits <= enough[F.col("label")]).select("label", "hash", F.slice(mixed, 1, TRAINING_WORDS)["word"].alias("words"))
    found: dict[str, list] = {label: [] for label in sizes}
    for label, hash_, words in picked.dropDuplicates(["label", "hash"]).collect():
        found[label].append((hash_, words))
    return {label: [words for _, words in sorted(own)[:TRAINING_DOCUMENTS]] for label, own in found.items()}


def train_model(labelled: DataFrame, text_column: str = "text", label_column: str = "lang", seed: int = 0) -> LanguageModel:
    """Trains on a bounded sample of the rows of ``labelled`` that have text and label:
    ``TRAINING_DOCUMENTS`` different texts of each label, chosen by their hash, and
    ``TRAINING_WORDS`` words from all over each text. Labels come from all rows."""
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).alias("label")).filter("text is not null and label is not null")
    texts = _training_texts(rows, seed)
    labels = sorted(texts)
    model = LanguageModel(labels, seed)
    pairs = sorted((w.encode()[:WORD_BYTES], k) for k, label in enumerate(labels) for words in texts[label] for w in words if _has_letter(w))
    if pairs:
        model.train([w for w, _ in pairs], np.array([k for _, k in pairs]), seed=seed)
    return model


def predict_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``lang_pred`` and ``score`` (0 to 1) of every row, from its whole text.

    ``und`` with score 0 for null texts, texts without a letter, and if the model has no
    labels. Repeated rows stay repeated."""
    id_type = docs.schema[id_column].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few thousand numbers

    def predict(batches):
        import pyarrow as pa

        scorer = DocumentScorer(shared.value)
        for batch in batches:
            start, texts, size = 0, [], 0
            for i, text in enumerate(batch.column(1)):
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= SLICE_CHARS or i + 1 == batch.num_rows:
                    labels, scores = scorer.predict(texts)
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), pa.array(labels, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])
                    start, texts, size = i + 1, [], 0

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(predict, f"id {id_type}, lang_pred string, score double")
