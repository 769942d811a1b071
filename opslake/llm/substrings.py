"""Removal of long repeated passages with prefix-partitioned suffix trees.

A passage is repeated if a window of a fixed number of words occurs twice
anywhere in the corpus. Comparing all suffixes of all texts would move the
corpus many times over, so suffixes are first sorted out by prefix:

* Each window has an anchor, the eight-word run in it with the smallest hash.
  Equal windows have equal anchors at the same place, so windows whose anchor
  occurs once are unique and go no further.
* The others are dealt out by anchor, their shared prefix. All windows of an
  anchor together make one small suffix tree; its internal nodes at window
  depth or deeper are the repeats.
* An anchor with too many suffixes for one tree gets the longest prefix of all,
  the whole window, for which counting is enough.

Documents that equal another one word for word are set aside first: all of
their windows repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.corpus import byte_slices, map_batches, stored, text_bytes
from opslake.llm.words import hashed_runs, hashed_words

WINDOW_WORDS = 35
PREFIX_WORDS = 8
#: Anchors that occur more often get whole windows as prefixes.
TREE_MEMBERS = 500
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()

TEXT_SCHEMA = "doc_id long, n_words long, content string, anchors array<long>"
SUFFIX_SCHEMA = "prefix long, doc_id long, first int, last int, words binary"


def anchored_runs(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: the anchor's hash, and the first and last word at which a window begins.

    ``first`` tells where each text's words begin; windows lie within a text.
    """
    prefix = min(PREFIX_WORDS, window)
    wide = window - prefix + 1
    values = hashed_runs(np.concatenate([hashes, np.zeros(window, np.uint64)]), prefix)
    places = np.arange(len(values))
    reach = 1
    while reach < wide:
        step = min(reach, wide - reach)
        later = values[step:] < values[:-step]
        values, places = np.where(later, values[step:], values[:-step]), np.where(later, places[step:], places[:-step])
        reach += step
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    starts = np.flatnonzero(np.arange(len(hashes)) + window <= first[1:][owner])
    if not len(starts):
        return np.empty(0, np.uint64), starts, starts
    new = np.ones(len(starts), bool)
    new[1:] = (places[starts[1:]] != places[starts[:-1]]) | (np.diff(starts) != 1)
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], len(starts)) - 1
    return values[starts[begins]], starts[begins], starts[ends]


def _texts(docs: DataFrame, window: int) -> DataFrame:
    """Per document its number of words, a digest of them, and the anchors of its windows."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in byte_slices(batch.column(1)):
                hashes, _, _, first = hashed_words(data, offsets)
                anchors, begin, _ = anchored_runs(hashes, first, window)
                ends = np.searchsorted(begin, first).astype(np.int32)
                raw = data.tobytes()
                content = [hashlib.sha256(b" ".join(raw[a:b].split())).hexdigest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(content)), pa.array(np.diff(first)), pa.array(content), pa.ListArray.from_arrays(pa.array(ends), pa.array(anchors.view(np.int64)))],
                    ["doc_id", "n_words", "content", "anchors"],
                )

    return map_batches(docs, describe, TEXT_SCHEMA)


def _suffixes(repeated: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """The words behind each repeated anchor's windows; for frequent anchors, one row per window, named by its hash.

    Each document concerned also has a row with its text, with ``first`` -1.
    """
    wanted = repeated.groupBy("doc_id").agg(F.collect_set(F.struct("prefix", "frequent")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            for at, data, offsets in byte_slices(batch.column(1), 1):
                hashes = hashed_words(data, offsets)[0]
                words = (hashes >> np.uint64(32)).astype("<u4").tobytes()
                doc_id = batch.column(0)[at].as_py()
                rows.append((None, doc_id, -1, -1, data.tobytes()))
                size += len(data)
                frequent = {x["prefix"]: x["frequent"] for x in batch.column(2)[at].as_py()}
                whole = None
                anchors, begin, end = anchored_runs(hashes, np.array([0, len(hashes)]), window)
                for anchor, first, last in zip(anchors.view(np.int64).tolist(), begin.tolist(), end.tolist(), strict=True):
                    if anchor not in frequent:
                        continue
                    if frequent[anchor]:
                        whole = hashed_runs(hashes, window).view(np.int64) if whole is None else whole
                        rows += [(int(whole[k]), doc_id, k, k, None) for k in range(first, last + 1)]
                    else:
                        rows.append((anchor, doc_id, first, last, words[4 * first : 4 * (last + window)]))
                if len(rows) > 50_000 or size > 1 << 24:
                    yield _suffix_batch(rows)
                    rows, size = [], 0
            yield _suffix_batch(rows)

    return map_batches(docs.join(wanted, "doc_id").select("doc_id", "text", "wanted"), cut, SUFFIX_SCHEMA)


def _suffix_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 5
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["prefix", "doc_id", "first", "last", "words"])


def repeated_windows(members: list[bytes], window: int) -> list[list[int]]:
    """For each member (words of four bytes), which of its windows occur again among the members.

    The sorted suffixes are the leaves of their suffix tree in order, and two
    neighbours meet in its node at the depth of their common prefix.
    """
    size = 4 * window
    numbers: dict[bytes, list[int]] = {}
    for i, words in enumerate(members):
        numbers.setdefault(words, []).append(i)
    found: list[list[int]] = [[] for _ in members]
    leaves: list[tuple[bytes, int, int]] = []
    if any(len(same) == 1 for same in numbers.values()):
        leaves = sorted((words[at : at + size], same[0], at // 4) for words, same in numbers.items() for at in range(0, len(words) - size + 1, 4))
    again = {leaf[1:] for pair in zip(leaves, leaves[1:], strict=False) if pair[0][0] == pair[1][0] for leaf in pair}
    for words, same in numbers.items():
        every = range((len(words) - size) // 4 + 1)
        chosen = list(every) if len(same) > 1 else [k for k in every if (same[0], k) in again]
        for i in same:
            found[i] = chosen
    return found


def _tree_repeats(suffixes: DataFrame, window: int) -> DataFrame:
    """Spans of windows that repeat, from one suffix tree per anchor."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix, group = None, []
        out: list[tuple[int, int, int]] = []

        def close() -> None:
            if len(group) > 1:
                for (doc_id, first, _), starts in zip(group, repeated_windows([g[2] for g in group], window), strict=True):
                    begin = None
                    for k in starts:
                        if begin is None or k != last + 1:
                            if begin is not None:
                                out.append((doc_id, first + begin, first + last + window))
                            begin = k
                        last = k
                    if begin is not None:
                        out.append((doc_id, first + begin, first + last + window))

        for batch in batches:
            for own, *member in zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True):
                if own != prefix:
                    close()
                    prefix, group = own, []
                group.append(member)
            yield _span_batch(out)
            out = []
        close()
        yield _span_batch(out)

    ordered = suffixes.repartition("prefix").sortWithinPartitions("prefix").select("prefix", "doc_id", "first", "words")
    return map_batches(ordered, search, "doc_id long, first int, last int")


def _span_batch(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.int32()), strict=True)], ["doc_id", "first", "last"])


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, tree_members: int = TREE_MEMBERS) -> DataFrame:
    """Remove every word that lies in a window of ``window`` words which occurs again anywhere.

    Returns per document ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256``
    (of the kept words, joined by one space) and ``kept_text``, which is null
    where nothing or everything was removed. Words are runs of bytes other than
    ASCII white space. Null texts have none. ``doc_id`` must be unique; rows
    without one count as unrepeated. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = stored(_texts(texts, window), "window-anchors")
    long_ones = found.where((F.col("n_words") >= window) & F.col("doc_id").isNotNull())
    contents = stored(long_ones.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies")), "contents")
    runs = long_ones.join(contents.select("doc_id"), "doc_id").select("doc_id", F.explode("anchors").alias("prefix"))
    counts = runs.groupBy("prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = runs.join(counts, "prefix").withColumn("frequent", F.col("n") > tree_members)
    suffixes = stored(_suffixes(repeated, texts, window), "suffixes")
    frequent = suffixes.where("words is null").select("prefix", "doc_id", "first")
    again = frequent.groupBy("prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    spans = _tree_repeats(suffixes.where("words is not null and first >= 0"), window).unionAll(
        frequent.join(again, "prefix").select("doc_id", "first", (F.col("first") + window).alias("last"))
    )
    spans = spans.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    spans = spans.join(contents.where("copies = 1").select("doc_id"), "doc_id")
    partly = stored(_without_spans(suffixes.where("first < 0").select("doc_id", F.col("words").alias("text")).join(spans, "doc_id")), "partly-repeated")
    copied = contents.where("copies > 1").select("content", F.lit(True).alias("copied"))
    all_words = found.select("doc_id", "n_words", "content").join(copied, "content", "left").join(partly, "doc_id", "left")
    gone = F.col("copied").isNotNull() & F.col("doc_id").isNotNull()
    return all_words.select(
        "doc_id",
        "n_words",
        F.when(gone, F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(gone, F.lit(EMPTY_SHA256)).otherwise(F.coalesce("kept", "content")).alias("kept_sha256"),
        "kept_text",
    )


def _without_spans(docs: DataFrame) -> DataFrame:
    """Cut spans of words out of the texts they belong to."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                words = text.split()
                keep = np.ones(len(words), bool)
                for span in spans:
                    keep[span["first"] : span["last"]] = False
                kept = b" ".join([words[i] for i in np.flatnonzero(keep).tolist()])
                rows.append((doc_id, int(len(words) - keep.sum()), hashlib.sha256(kept).hexdigest(), kept.decode() or None))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "removed", "kept", "kept_text"])

    return map_batches(docs.select("doc_id", "text", "spans"), cut, "doc_id long, removed long, kept string, kept_text string")
