"""Language-model scoring with a hashed maximum-entropy model.

The next word depends on hashed features of the words before it: the last one,
the last two together, and words further back on their own. Its probability is
a product of two softmaxes: over word classes, then over the words of the
class. The model's vocabulary is the most frequent words; it grows with the
corpus. Each remaining word belongs to a group by its last byte; the model
predicts the group, and within it a word has its share of the group's training
tokens.

Counts and weights come from the whole training corpus. Each document is
learned once, in one of a few rounds: the tasks of a round take gradient steps
on their own documents, and a tree of reducers averages what they have changed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from opslake.llm.corpus import byte_slices, map_batches, mix, stored
from opslake.llm.words import hashed_words

GROUPS = 32
CLASS_ROWS, WORD_ROWS = 1 << 14, 1 << 15
FEATURES = 5
#: Counts of this many frequent words go to every task; those of the others are joined.
SENT_WORDS = 1 << 18
#: A task of a training round learns about this many tokens before changes are averaged.
TASK_TOKENS = 1 << 21
ROUNDS, STEP_TOKENS, RATE = 3, 2048, 0.5

#: Lower case for A to Z.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
END = np.uint64(GROUPS - 1) | (mix(np.array([12345], np.uint64))[0] & ~np.uint64(GROUPS - 1))


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed tokens of each text, an end token after each, and where each text's begin.

    The lowest bits of a token are its group: the last byte's lowest bits.
    """
    lower = LOWER[data]
    hashes, _, last, first = hashed_words(lower, offsets)
    if len(hashes):
        hashes = (hashes & ~np.uint64(GROUPS - 1)) | (lower[last - 1] % GROUPS).astype(np.uint64)
    return np.insert(hashes, first[1:], END), first + np.arange(len(first))


def count_tokens(texts: DataFrame) -> DataFrame:
    """How often each token occurs in a column ``text``: (``token``, ``n``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.uint64), *(tokens(data, offsets)[0] for _, data, offsets in byte_slices(batch.column(0)))]
            unique, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(unique.view(np.int64)), pa.array(n)], ["token", "n"])

    return map_batches(texts, count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def class_words(total: int) -> int:
    """Words per class, and classes, of the model after ``total`` training tokens."""
    return max(16, round(2 * total ** (1 / 6)))


@dataclass
class Vocabulary:
    """Frequent tokens in order of their hashes, with counts and numbers in the model, and corpus totals."""

    known: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray  # below side * side: a word of the model; side * side: any other
    side: int  # words per class, and classes
    total: int
    distinct: int
    group_totals: np.ndarray  # tokens of each group outside the model's vocabulary
    group_distinct: np.ndarray

    @classmethod
    def from_counts(cls, counts: DataFrame, sent: int = SENT_WORDS) -> Vocabulary:
        rows = counts.orderBy(F.desc("n"), "token").limit(sent).toArrow()
        token, n = rows["token"].to_numpy().view(np.uint64), rows["n"].to_numpy()
        order = np.argsort(token)
        totals, distinct = np.zeros(GROUPS, np.int64), np.zeros(GROUPS, np.int64)
        for r in counts.groupBy(F.pmod("token", F.lit(GROUPS)).alias("g")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect():
            totals[r.g], distinct[r.g] = r.n, r.v
        total, different = int(totals.sum()), int(distinct.sum())
        side = class_words(total)
        numbers = np.minimum(np.arange(len(token)), side * side)
        top = (token[: side * side] % np.uint64(GROUPS)).astype(np.int64)
        totals -= np.bincount(top, n[: side * side], GROUPS).astype(np.int64)
        distinct -= np.bincount(top, minlength=GROUPS)
        return cls(token[order], n[order], numbers[order], side, total, different, totals, distinct)

    def look_up(self, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1: not among those sent) and model number of each token."""
        if not len(self.known):
            return np.full(len(token), -1), np.full(len(token), self.side**2)
        place = np.minimum(np.searchsorted(self.known, token), len(self.known) - 1)
        found = self.known[place] == token
        return np.where(found, self.counts[place], -1), np.where(found, self.numbers[place], self.side**2)

    def outcomes(self, token: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """What the model predicts for each token: its number, or ``side * side`` plus its group."""
        return numbers + np.where(numbers < self.side**2, 0, (token % np.uint64(GROUPS)).astype(np.int64))

    def base_size(self) -> float:
        """Denominator of the smoothed share of a token among all."""
        return self.total + 0.5 * (self.distinct + 1)

    def group_sizes(self) -> np.ndarray:
        """The same within each group of the words outside the model."""
        return self.group_totals + 0.5 * (self.group_distinct + 1)


@dataclass
class MaxEnt:
    """Hashed weights: a row of class scores, and a row of word scores per class, for each feature."""

    classes: np.ndarray
    words: np.ndarray

    @classmethod
    def empty(cls, side: int) -> MaxEnt:
        return cls(np.zeros((CLASS_ROWS, side + GROUPS), np.float32), np.zeros((WORD_ROWS, side), np.float32))

    def classes_of(self, outcome: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class of each outcome, and its word in the class (-1 for groups, which are classes of their own)."""
        side = self.words.shape[1]
        inside = outcome < side * side
        return np.where(inside, outcome // side, outcome - side * side + side), np.where(inside, outcome % side, -1)

    def scores(self, features: np.ndarray, outcome: np.ndarray) -> np.ndarray:
        """Log10 probability of each outcome, as ``Vocabulary.outcomes`` numbers them."""
        total = np.zeros(len(outcome))
        for first in range(0, len(outcome), STEP_TOKENS):
            part = slice(first, first + STEP_TOKENS)
            kind, word = self.classes_of(outcome[part])
            total[part] = np.log(self._softmax(self.classes, class_rows(features[part]))[np.arange(len(kind)), kind])
            inner = np.flatnonzero(word >= 0)
            chance = self._softmax(self.words, word_rows(features[part][inner], kind[inner]))
            total[first + inner] += np.log(chance[np.arange(len(inner)), word[inner]])
        return total / np.log(10)

    @staticmethod
    def _softmax(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
        scores = weights.take(rows[:, 1], 0)
        same = len(rows) > 0 and (rows[:, 0] == rows[0, 0]).all()  # the empty context's row, of classes
        scores += weights[rows[0, 0]] if same else weights.take(rows[:, 0], 0)
        for k in range(2, FEATURES):
            scores += weights.take(rows[:, k], 0)
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= 1 / scores.sum(1, keepdims=True)
        return np.maximum(scores, 1e-30, out=scores)

    def fit(self, features: np.ndarray, outcome: np.ndarray, squares: list[np.ndarray]) -> None:
        """One pass of gradient steps, each row with its own falling rate."""
        for first in range(0, len(outcome), STEP_TOKENS):
            part = slice(first, first + STEP_TOKENS)
            kind, word = self.classes_of(outcome[part])
            inner = np.flatnonzero(word >= 0)
            self._step(self.classes, squares[0], class_rows(features[part]), kind)
            self._step(self.words, squares[1], word_rows(features[part][inner], kind[inner]), word[inner])

    def _step(self, weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, outcome: np.ndarray) -> None:
        if not len(rows):
            return
        error = self._softmax(weights, rows)
        error[np.arange(len(outcome)), outcome] -= 1
        flat = rows.astype(np.uint16).ravel()  # 16-bit integers are sorted in linear time
        order = np.argsort(flat, kind="stable")
        row, first, n = np.unique(flat[order], return_index=True, return_counts=True)
        order //= FEATURES
        gradient = error.take(order[first], 0)
        if len(several := np.flatnonzero(n > 1)):
            starts = np.cumsum(n[several]) - n[several]
            gradient[several] = np.add.reduceat(error.take(order[np.repeat(n > 1, n)], 0), starts, axis=0)
        squares[row] += np.einsum("ij,ij->i", gradient, gradient)
        gradient *= (RATE / np.sqrt(squares[row] + 1))[:, None]
        weights[row] = weights.take(row, 0) - gradient


def context_features(token: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashes of what stands before each token of its text: nothing, one word, two, and words two and three back."""
    place = np.arange(len(token)) - np.repeat(first[:-1], np.diff(first))
    back = [np.where(place >= k, np.roll(token, k), np.uint64(0)) for k in (1, 2, 3)]
    parts = [np.zeros_like(token), back[0], mix(back[0]) + back[1], back[1], back[2]]
    return np.stack([mix(x + np.uint64(k << 59)) for k, x in enumerate(parts)], 1)


def class_rows(features: np.ndarray) -> np.ndarray:
    return (features % np.uint64(CLASS_ROWS)).astype(np.int64)


def word_rows(features: np.ndarray, kind: np.ndarray) -> np.ndarray:
    return (mix(features + kind.astype(np.uint64)[:, None]) % np.uint64(WORD_ROWS)).astype(np.int64)


def fit_rounds(texts: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS, task_tokens: int = TASK_TOKENS) -> MaxEnt:
    """Fit the weights on every row of ``doc_id`` and ``text``, each in one of the rounds.

    A weight changes by the mean over the tasks that met its feature, so rare
    features learn as fast as frequent ones.
    """
    context = texts.sparkSession.sparkContext
    tasks = -(-vocabulary.total // (rounds * task_tokens)) or 1
    model = MaxEnt.empty(vocabulary.side)
    for number in range(rounds):
        sent = context.broadcast((model, vocabulary))

        def change(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            before, known = sent.value
            own = MaxEnt(before.classes.copy(), before.words.copy())
            squares = [np.zeros(CLASS_ROWS, np.float32), np.zeros(WORD_ROWS, np.float32)]
            for batch in batches:
                for _, data, offsets in byte_slices(batch.column(0)):
                    token, first = tokens(data, offsets)
                    own.fit(context_features(token, first), known.outcomes(token, known.look_up(token)[1]), squares)
            parts = [(a - b).astype(np.float16) for a, b in ((own.classes, before.classes), (own.words, before.words))]
            parts += [(s > 0).astype(np.uint8) for s in squares]
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in parts], ["classes", "words", "class_tasks", "word_tasks"])

        mine = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == number).select("text").coalesce(tasks)
        changes = map_batches(mine, change, "classes binary, words binary, class_tasks binary, word_tasks binary")
        total = changes.rdd.map(read_change).treeAggregate(None, add_changes, add_changes, depth=3)
        if total is None:  # no documents
            continue
        classes, words, class_tasks, word_tasks = (x.astype(kind) for x, kind in zip(total, ("f4", "f4", "i4", "i4"), strict=True))
        model.classes += classes.reshape(model.classes.shape) / np.maximum(class_tasks, 1)[:, None]
        model.words += words.reshape(model.words.shape) / np.maximum(word_tasks, 1)[:, None]
    return model


def read_change(row: Row) -> list[np.ndarray]:
    """What one task changed, in half precision, and which rows of weights it met."""
    return [np.frombuffer(x, kind) for x, kind in zip(row, ("f2", "f2", "u1", "u1"), strict=True)]


def add_changes(one: list[np.ndarray] | None, other: list[np.ndarray] | None) -> list[np.ndarray] | None:
    """The sum of two tasks' changes, in single precision; None stands for no task."""
    if one is None or other is None:
        return other if one is None else one
    return [np.add(a, b, dtype=kind) for a, b, kind in zip(one, other, ("f4", "f4", "i4", "i4"), strict=True)]


PART_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, score double, others array<long>"


def score_texts(docs: DataFrame, usable: Column, sent_words: int = SENT_WORDS) -> DataFrame:
    """Score every text after learning from those where ``usable`` (an expression of ``doc_id``) holds.

    Returns per document ``n_tokens``, ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score`` (smoothed unigram log10
    probability) and ``score`` (the model's). Null and empty texts have the end
    token alone. Rows that repeat an id are scored together; so are rows
    without an id. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    training = texts.where(usable)
    counts = stored(count_tokens(training.select("text")), "token-counts")
    vocabulary = Vocabulary.from_counts(counts, sent_words)
    model = fit_rounds(training, vocabulary)
    sent = docs.sparkSession.sparkContext.broadcast((model, vocabulary))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = sent.value
        base_size, group_sizes = known.base_size(), known.group_sizes()
        for batch in batches:
            for at, data, offsets in byte_slices(batch.column(1)):
                token, first = tokens(data, offsets)
                count, number = known.look_up(token)
                found = model.scores(context_features(token, first), known.outcomes(token, number))
                share = np.log10(np.maximum(count, 0) + 0.5)
                group = np.log10(group_sizes)[(token % np.uint64(GROUPS)).astype(np.int64)]
                here = count >= 0
                base = np.where(here, share, 0) - np.log10(base_size)
                found += np.where(number < known.side**2, 0, np.where(here, share, 0) - group)
                away = np.flatnonzero(~here)
                ends = np.searchsorted(away, first).astype(np.int32)
                sums = [np.add.reduceat(x, first[:-1]) for x in (here.astype(np.int64), base, found)]
                others = pa.ListArray.from_arrays(pa.array(ends), pa.array(token[away].view(np.int64)))
                columns = [batch.column(0).slice(at, len(first) - 1), pa.array(np.diff(first)), *map(pa.array, sums), others]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score", "others"])

    parts = stored(map_batches(texts, score, PART_SCHEMA), "lm-scores")
    rare = parts.select("doc_id", F.explode("others").alias("token")).join(counts, "token", "left")
    rare = rare.groupBy("doc_id").agg(F.count("n").alias("n_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("share"))
    rare = rare.select("doc_id", F.lit(0).cast("long").alias("n_tokens"), "n_known", F.col("share").alias("base_score"), F.col("share").alias("score"))
    both = parts.drop("others").unionByName(rare)
    summed = both.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
    return summed.withColumn("train_tokens", F.lit(vocabulary.total).cast("long"))
