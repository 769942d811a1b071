"""Language identification with a bidirectional gated recurrent network over bytes.

The network labels every byte of a text with language probabilities; a
document's probabilities are their mean over its letters. Texts are read in
windows of a fixed number of bytes, so memory does not depend on their length.
It is trained in numpy by backpropagation through time on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.llm.corpus import byte_slices, map_batches

UNDETERMINED = "und"
WINDOW_BYTES = 64
HIDDEN = 8
#: Training takes about this many documents of each language, and a passage of this many characters from each.
SAMPLE_DOCUMENTS = 800
SAMPLE_CHARACTERS = 256
EPOCHS = 5
BATCH_WINDOWS = 256
RATE = 0.01

#: Weight of each byte when a document's probabilities are pooled: ASCII letters and parts of other characters.
LETTER = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)], np.float32)


class ByteGru:
    """Weights of the network and its two passes; arrays are laid out as (time, unit, window)."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 1):
        random = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        self.weights = {"out": random.normal(0, 0.3, (len(languages), 2 * hidden)), "out_bias": np.zeros((len(languages), 1))}
        for side in ("right", "left"):
            self.weights[f"{side}_in"] = random.normal(0, 0.3, (3 * hidden, 256))
            self.weights[f"{side}_state"] = random.normal(0, hidden**-0.5, (3 * hidden, hidden))
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _run(self, codes: np.ndarray, side: str, steps: list | None = None) -> np.ndarray:
        """States of one direction, from before the first byte on; ``steps`` gathers what training needs."""
        table, recurrent, h = self.weights[f"{side}_in"], self.weights[f"{side}_state"], self.hidden
        states = np.zeros((len(codes) + 1, h, codes.shape[1]), np.float32)
        space = np.empty((3 * h, codes.shape[1]), np.float32)
        for t, row in enumerate(codes if side == "right" else codes[::-1]):
            before = states[t]
            inputs = np.take(table, row.astype(np.intp), axis=1, mode="clip", out=space if steps is None else None)
            fed = recurrent @ before
            gates = inputs[: 2 * h]
            gates += fed[: 2 * h]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            update, reset = gates[:h], gates[h:]
            new = reset * fed[2 * h :]
            new += inputs[2 * h :]
            np.tanh(new, out=new)
            after = np.subtract(before, new, out=states[t + 1])
            after *= update
            after += new
            if steps is not None:
                steps.append((update, reset, new, fed[2 * h :]))
        return states

    def position_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Language probabilities (time, language, window) at each byte of ``codes`` (time, window)."""
        return self._softmax(self._run(codes, "right")[1:], self._run(codes, "left")[:0:-1])

    def _softmax(self, right: np.ndarray, left: np.ndarray) -> np.ndarray:
        out, h = self.weights["out"], self.hidden
        scores = out[:, :h] @ right
        scores += out[:, h:] @ left
        scores += self.weights["out_bias"]
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through time of the mean cross-entropy over all letters."""
        kept: dict[str, list] = {"right": [], "left": []}
        runs = {side: self._run(codes, side, kept[side]) for side in kept}
        right, left = runs["right"][1:], runs["left"][:0:-1]
        error = self._softmax(right, left)
        error[:, labels, np.arange(codes.shape[1])] -= 1
        weight = LETTER[codes]
        error *= (weight / max(1.0, float(weight.sum())))[:, None, :]
        h, out = self.hidden, self.weights["out"]
        found = {"out": np.concatenate([(error @ x.transpose(0, 2, 1)).sum(0) for x in (right, left)], 1), "out_bias": error.sum((0, 2))[:, None]}
        for side, columns in (("right", out[:, :h]), ("left", out[:, h:])):
            states, order = runs[side], codes if side == "right" else codes[::-1]
            from_output = columns.T @ (error if side == "right" else error[::-1])
            d_inputs = np.empty((len(order), 3 * h, codes.shape[1]), np.float32)
            recurrent = np.zeros_like(self.weights[f"{side}_state"])
            back = np.zeros_like(states[0])
            for t in range(len(order) - 1, -1, -1):
                update, reset, new, fed = kept[side][t]
                total = back + from_output[t]
                d_new = total * (1 - update) * (1 - new * new)
                d_inputs[t, :h] = total * (states[t] - new) * update * (1 - update)
                d_inputs[t, h : 2 * h] = d_new * fed * reset * (1 - reset)
                d_inputs[t, 2 * h :] = d_new
                d_fed = np.concatenate([d_inputs[t, : 2 * h], d_new * reset])
                recurrent += d_fed @ states[t].T
                back = total * update + self.weights[f"{side}_state"].T @ d_fed
            found[f"{side}_in"] = _by_byte(order, d_inputs)
            found[f"{side}_state"] = recurrent
        return found

    def fit(self, codes: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, seed: int = 1) -> ByteGru:
        """Adam over shuffled batches of windows."""
        random = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            for chosen in np.array_split(random.permutation(len(labels)), -(-len(labels) // BATCH_WINDOWS)):
                step += 1
                for k, g in self.gradients(codes[:, chosen], labels[chosen]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    self.weights[k] -= RATE * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        return self


def _by_byte(codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (time, unit, window) over the places of each of the 256 byte values."""
    flat = codes.ravel()
    order = np.argsort(flat, kind="stable")
    present, first = np.unique(flat[order], return_index=True)
    sums = np.zeros((values.shape[1], 256), np.float32)
    sums[:, present] = np.add.reduceat(values.transpose(1, 0, 2).reshape(values.shape[1], -1)[:, order], first, axis=1)
    return sums


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut joined texts into windows, filled up with zero bytes: codes (time, window) and each window's text."""
    counts = -(-np.diff(offsets) // WINDOW_BYTES)
    owner = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    starts = offsets[owner] + (np.arange(len(owner)) - first[owner]) * WINDOW_BYTES
    places = starts + np.arange(WINDOW_BYTES)[:, None]
    codes = data[np.minimum(places, len(data) - 1)] if len(data) else np.zeros(places.shape, np.uint8)
    return np.where(places < offsets[owner + 1], codes, 0).astype(np.uint8), owner


def training_passages(docs: DataFrame, usable: Column, documents: int = SAMPLE_DOCUMENTS) -> list[tuple[str, str]]:
    """A bounded sample of (language, passage): about ``documents`` rows of each language, wherever they lie."""
    labelled = docs.where(usable & F.col("lang").isNotNull() & (F.length("text") > 0)).select("doc_id", "lang", "text")
    shares = {r.lang: min(1.0, documents / r.n) for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    place = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(1))).cast("int") + 1
    sample = labelled.sampleBy("lang", shares, seed=1)
    return [(r.lang, r.passage) for r in sample.select("lang", F.col("text").substr(place, F.lit(SAMPLE_CHARACTERS)).alias("passage")).collect()]


def train(passages: list[tuple[str, str]]) -> ByteGru | None:
    """Fit the network to passages with known language; None without any."""
    languages = sorted({lang for lang, _ in passages})
    if not languages:
        return None
    parts = [text.encode() for _, text in passages]
    codes, owner = windows(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]))
    labels = np.array([languages.index(lang) for lang, _ in passages])[owner]
    return ByteGru(languages).fit(codes, labels)


def has_letter(text: np.ndarray) -> bool:
    """Whether any character of a text in UTF-8 is a letter."""
    return bool(LETTER[text[text < 128]].any()) or any(c.isalpha() for c in text.tobytes().decode())


def identify(docs: DataFrame, network: ByteGru | None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the pooled probability of that language, to each row.

    Texts that are null or have no letter get ``und`` and 0, and so do all
    texts if there was nothing to learn from. Old columns of these names are
    replaced; all others and repeated rows stay.
    """
    base = docs.drop("lang_pred", "score")
    if network is None:
        return base.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    text_column, columns = base.columns.index("text"), [*base.columns, "lang_pred", "score"]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for _, data, offsets in byte_slices(batch.column(text_column)):
                pooled = pool(network, data, offsets)
                totals = pooled.sum(1)
                best = pooled.argmax(1)
                for i, total in enumerate(totals.tolist()):
                    known = total > 0 and has_letter(data[offsets[i] : offsets[i + 1]])
                    names.append(network.languages[best[i]] if known else UNDETERMINED)
                    scores.append(float(pooled[i, best[i]]) / total if known else 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], columns)

    return map_batches(base, label, base.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema)


def pool(network: ByteGru, data: np.ndarray, offsets: np.ndarray, at_once: int = 1 << 11) -> np.ndarray:
    """Sums over each text's letters of the language probabilities at their places."""
    totals = np.zeros((len(offsets) - 1, len(network.languages)))
    codes, owner = windows(data, offsets)
    for first in range(0, len(owner), at_once):
        part = codes[:, first : first + at_once]
        found = (network.position_probabilities(part) * LETTER[part][:, None]).sum(0).T
        np.add.at(totals, owner[first : first + at_once], found)
    return totals
