"""Benchmark decontamination with a generalised suffix automaton of test items.

The automaton holds every run of words of all benchmark items. Training words
stream through it one by one; it tracks the longest run that ends at the
current word and also occurs in an item. Where that run reaches the window
length, the words belong to leaked text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from opslake.llm.corpus import map_batches, stored, text_bytes

WINDOW_WORDS = 10
#: Benchmark text in one automaton. A larger benchmark is matched in several passes over the corpus.
BLOCK_BYTES = 1_000_000
#: A document of which a larger share is leaked text goes as a whole.
MAX_COVERAGE = 0.5

#: ASCII letters in lower case, digits and all bytes of non-ASCII characters stay; other characters separate words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

#: Words of the document, spans ``[first, last)`` of leaked words in order, and ids of the items they come from.
LEAKS = (
    StructType()
    .add("n_words", LongType())
    .add("spans", ArrayType(StructType().add("first", LongType()).add("last", LongType())))
    .add("items", ArrayType(StringType()))
)
LEAKS_ARROW = pa.struct(
    [("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))), ("items", pa.list_(pa.string()))]
)


class SuffixAutomaton:
    """All runs of words of the given items, with the items in which a state's runs occur."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW_WORDS):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[set[int]] = [set()]
        self.names = [name for name, _ in items]
        shorts: list[tuple[int, list[bytes]]] = []
        for number, (_, words) in enumerate(items):
            if 0 < len(words) < window:
                shorts.append((number, words))
            last = 0
            for word in words if len(words) >= window else ():
                last = self._extend(last, word, ends)
                ends[last].add(number)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            ends[self.link[state]] |= ends[state] if self.length[self.link[state]] >= window else set()
        self.items = [tuple(x) for x in ends]
        #: Items shorter than a window, by first word and length.
        self.short: dict[bytes, list[tuple[int, list[bytes]]]] = {}
        for number, words in shorts:
            self.short.setdefault(words[0], []).append((number, words))

    def _extend(self, last: int, word: bytes, ends: list[set[int]]) -> int:
        if word in self.next[last]:
            at = self.next[last][word]
            return at if self.length[at] == self.length[last] + 1 else self._split(last, word, at, ends)
        new = self._add(self.length[last] + 1, {}, ends)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state < 0:
            self.link[new] = 0
        else:
            at = self.next[state][word]
            self.link[new] = at if self.length[at] == self.length[state] + 1 else self._split(state, word, at, ends)
        return new

    def _add(self, length: int, edges: dict[bytes, int], ends: list[set[int]]) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(0)
        ends.append(set())
        return len(self.link) - 1

    def _split(self, state: int, word: bytes, at: int, ends: list[set[int]]) -> int:
        """Separate the shorter runs of state ``at`` that are reached from ``state``."""
        part = self._add(self.length[state] + 1, dict(self.next[at]), ends)
        self.link[part], self.link[at] = self.link[at], part
        while state >= 0 and self.next[state].get(word) == at:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Spans ``[first, last)`` of words inside occurring windows, merged, and the numbers of the items hit."""
        edges, link, lengths, items, window = self.next, self.link, self.length, self.items, self.window
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        state = run = 0
        root = edges[0]
        for i, word in enumerate(words):
            if word not in root:
                state = run = 0
                continue
            while word not in edges[state]:
                state = link[state]
                run = lengths[state]
            state = edges[state][word]
            run += 1
            if run >= window:
                while lengths[link[state]] >= window:
                    found.update(items[state])
                    state = link[state]
                    run = lengths[state]
                found.update(items[state])
                spans.append((i + 1 - window, i + 1))
        for word in self.short.keys() & set(words) if self.short else ():
            for number, run_words in self.short[word]:
                at = -1
                while True:
                    try:
                        at = words.index(word, at + 1)
                    except ValueError:
                        break
                    if words[at : at + len(run_words)] == run_words:
                        spans.append((at, at + len(run_words)))
                        found.add(number)
        return merged(spans), found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words in as few spans as possible, in order."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(last, out[-1][1])
        else:
            out.append((first, last))
    return out


@lru_cache(maxsize=1)
def automaton(items: tuple[tuple[str, bytes], ...], window: int) -> SuffixAutomaton:
    """The automaton of a block of items, built once per Python worker."""
    return SuffixAutomaton([(name, text.translate(WORD_BYTES).split()) for name, text in items], window)


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add a column ``leaks`` that tells which words of ``text`` occur in the benchmark's items.

    Words are runs of letters, digits and non-ASCII characters, compared with
    A to Z in lower case. A word is leaked if it lies in ``window`` consecutive
    words that an item has too, or in a whole item that is shorter. Null
    texts and items have no words; an empty benchmark finds nothing; an item
    without an id counts under the id ``""``. An old column ``leaks`` is
    replaced; all others stay, and so do repeated rows.

    The benchmark is cut into blocks of bounded size, each collected and sent
    to the tasks in turn, so that its size limits neither driver nor tasks.
    """
    return _search(docs, benchmark, window, block_bytes)


def _search(docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int, max_coverage: float | None = None) -> DataFrame:
    """``find_leaks``, or with ``max_coverage`` what is left without the leaks, in the same pass over the texts."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    schema = StructType([f for f in docs.schema if f.name.lower() != "leaks"]).add("leaks", LEAKS)
    found = docs.drop("leaks").withColumn("leaks", F.lit(None).cast(LEAKS))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).collect()
        chosen = docs.sparkSession.sparkContext.broadcast(tuple(sorted((r.name, r.text.encode()) for r in rows)))
        matcher = _matcher(chosen, schema.names.index("text"), window)
        if block + 1 < blocks:
            found = stored(map_batches(found, matcher, schema), "leaks")
    if max_coverage is None:
        return map_batches(found, matcher, schema)
    clean = lambda batches: (without_leaks(batch, max_coverage) for batch in matcher(batches))
    return map_batches(found, clean, StructType(schema.fields[:-1]))


def _matcher(items: Broadcast, text_column: int, window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = automaton(items.value, window)
        for batch in batches:
            leaks = []
            for text, earlier in zip(text_bytes(batch.column(text_column)), batch.column(batch.num_columns - 1).to_pylist(), strict=True):
                words = text.translate(WORD_BYTES).split()
                spans, found = known.match(words)
                names = {known.names[i] for i in found}
                if earlier and earlier["spans"]:
                    spans = merged(spans + [(x["first"], x["last"]) for x in earlier["spans"]])
                    names |= set(earlier["items"])
                leaks.append({"n_words": len(words), "spans": [{"first": a, "last": b} for a, b in spans], "items": sorted(names)})
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(leaks, LEAKS_ARROW)], batch.schema.names)

    return match


def leaked_words(leaks: str = "leaks") -> Column:
    """How many words the spans of a ``leaks`` column cover."""
    return F.aggregate(F.col(leaks)["spans"], F.lit(0).cast("long"), lambda total, x: total + x["last"] - x["first"])


def remove_leaks(docs: DataFrame, benchmark: DataFrame, max_coverage: float = MAX_COVERAGE, window: int = WINDOW_WORDS) -> DataFrame:
    """Cut leaked spans out of the texts; drop documents of which more than ``max_coverage`` is leaked.

    Documents without a leak stay as they are, and the columns are those of ``docs``.
    """
    return _search(docs, benchmark, window, BLOCK_BYTES, max_coverage).select([c for c in docs.columns if c.lower() != "leaks"])


def without_leaks(batch: pa.RecordBatch, max_coverage: float) -> pa.RecordBatch:
    """Cut the spans of the last column, ``leaks``, out of ``text``, and drop rows with too many of them."""
    texts, kept = [], []
    for text, leaks in zip(batch.column("text").to_pylist(), batch.column("leaks").to_pylist(), strict=True):
        spans = [(x["first"], x["last"]) for x in leaks["spans"]]
        kept.append(sum(last - first for first, last in spans) <= max_coverage * leaks["n_words"])
        texts.append(without_spans(text, spans) if spans else text)
    names = batch.schema.names[:-1]
    columns = [pa.array(texts, batch.schema.field("text").type) if c == "text" else batch.column(c) for c in names]
    return pa.RecordBatch.from_arrays(columns, names).filter(pa.array(kept, pa.bool_()))


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans and what stands between them."""
    data = text.encode()
    words = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(WORD_BYTES))]
    parts, at = [], 0
    for first, last in spans:
        parts.append(data[at : words[first][0]])
        at = words[last - 1][1]
    return b"".join([*parts, data[at:]]).decode()
