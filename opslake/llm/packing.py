"""Best-fit packing of tokenised documents into fixed-length training sequences.

Documents become token ids with one end id each. Documents longer than a
sequence are cut into full pieces and a rest, so no token is lost. The pieces
are dealt into random groups of bounded size; each group places its pieces,
longest first, into the open sequence with the least room that still fits,
which a segment tree over room sizes finds in logarithmic time. Groups are
large enough that their last, partly filled sequences hardly count.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.corpus import map_batches, map_groups, stored, text_bytes

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Pieces placed together. A group leaves about one sequence partly filled.
GROUP_PIECES = 4096
#: The same where the ids travel along and take memory.
GROUP_PIECES_WITH_IDS = 1536
#: Words whose ids a task remembers; beyond it, the memory starts afresh.
REMEMBERED_WORDS = 1_200_000
#: Bytes of text whose new words are learned together.
LEARNED_BYTES = 1 << 20
#: ASCII punctuation that never merges with a letter before it; an apostrophe may (``'s``).
MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACE_SCHEMA = PIECE_SCHEMA + ", sequence_id long, offset long"
SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens int, input_ids array<int>, position_ids array<int>, "
    "cu_seqlens array<int>, doc_ids array<long>, pieces array<int>"
)


def only_letters(word: bytes) -> bool:
    """Whether a UTF-8 word has nothing but letters, also once it is normalised and in lower case."""
    return word.isalpha() or (not word.isascii() and normalize("NFC", word.decode()).lower().isalpha())


class WordTokenizer:
    """Token ids of whole texts, remembering the ids of each word.

    Valid for tokenizers that lower-case letters and drop white space before
    they merge letters, so that a word's ids don't depend on its neighbours.
    Only special tokens spelled out in a text can span words or lie inside one;
    such a text goes to the tokenizer whole.

    Letters and the punctuation after them are learned apart, as the tokenizer
    splits them anyway. Nothing of ASCII letters is left to normalise or to
    split, so they go straight to the tokenizer's model, which takes a fraction
    of the time.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.special = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: Iterator[bytes]) -> Iterator[bytes]:
        """The ids of each UTF-8 text as little-endian unsigned 32-bit integers.

        New words are learned for many texts at once, while what the tokenizer needs for it is still in the processor's cache.
        """
        waiting: list[list[bytes] | bytes] = []  # the words of each text, or its ids
        size = 0
        for text in texts:
            lower = text.lower()
            if any(token in lower for token in self.special):
                waiting.append(np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes())
            else:
                waiting.append(lower.split())
            size += len(text)
            if size > LEARNED_BYTES:
                yield from self._encode_words(waiting)
                waiting, size = [], 0
        yield from self._encode_words(waiting)

    def _encode_words(self, texts: list[list[bytes] | bytes]) -> Iterator[bytes]:
        words = set(chain.from_iterable(text for text in texts if isinstance(text, list)))
        if missing := words.difference(self.known):
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
                missing = words
            self._learn(missing)
        for text in texts:
            yield b"".join(map(self.known.__getitem__, text)) if isinstance(text, list) else text

    def _learn(self, words: set[bytes]) -> None:
        marked = []
        for word in words:
            letters = word.rstrip(MARKS)
            if len(letters) < len(word) and only_letters(letters):
                marked.append((word, letters, word[len(letters) :]))
        parts = words.difference(word for word, _, _ in marked)
        for _, letters, end in marked:
            parts.add(letters)
            parts.add(end)
        parts.difference_update(self.known.keys() & parts)
        plain = [part for part in parts if part.isalpha()]
        if others := list(parts.difference(plain)):
            self._learn_any(others)
        found = [[token.id for token in self.model.tokenize(part.decode())] for part in plain]
        data, at = np.array(list(chain.from_iterable(found)), "<u4").tobytes(), 0
        for part, ids in zip(plain, found, strict=True):
            self.known[part] = data[at : at + 4 * len(ids)]
            at += 4 * len(ids)
        self.known.update((word, self.known[letters] + self.known[end]) for word, letters, end in marked)

    def _learn_any(self, words: list[bytes]) -> None:
        found = self.tokenizer.encode([w.decode() for w in words], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        owner = np.array(found.word_ids, np.int64)
        ends = np.searchsorted(owner, np.arange(len(words) + 1)) * 4
        data = ids.tobytes()
        self.known.update((w, data[a:b]) for w, a, b in zip(words, ends[:-1].tolist(), ends[1:].tolist(), strict=True))


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs."""
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, tokens: int = SEQUENCE_TOKENS, id_type: str | None = None) -> DataFrame:
    """Tokenise ``doc_id`` and ``text`` into pieces of at most ``tokens`` ids.

    A null or empty text has the end id alone. With ``id_type``, a numpy type,
    a column ``ids`` holds the ids as bytes of that type.
    The definition file is read here and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([END_ID], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition.value)
        for batch in batches:
            rows: list[tuple] = []
            waiting = 0
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(text_bytes(batch.column(1))), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * tokens)):
                    part = ids[at : at + 4 * tokens]
                    kept = np.frombuffer(part, "<u4").astype(id_type).tobytes() if id_type else b""
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), kept))
                waiting += len(ids)
                if waiting > 1 << 22:
                    yield _batch(rows, id_type is not None)
                    rows, waiting = [], 0
            yield _batch(rows, id_type is not None)

    schema = PIECE_SCHEMA + ", ids binary" if id_type else PIECE_SCHEMA
    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), pieces, schema)


def _batch(rows: list[tuple], with_ids: bool) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 6
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    kept = len(names) if with_ids else len(names) - 1
    arrays = [pa.array(c, k) for c, k in zip(columns[:kept], kinds, strict=False)]
    return pa.RecordBatch.from_arrays(arrays, names[:kept])


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length; every length is between 1 and ``capacity``.

    Leaf ``r`` of the segment tree tells whether an open bin has ``r`` places
    left, and an inner node the largest such ``r`` below it. The tightest bin for a
    length is the first leaf at or right of it that is taken.
    """
    size = 1 << capacity.bit_length()
    tree = [-1] * (2 * size)
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]

    def update(room: int) -> None:
        node = room + size
        tree[node] = room if rooms[room] else -1
        while node > 1:
            node >>= 1
            most = max(tree[2 * node], tree[2 * node + 1])
            if tree[node] == most:
                break
            tree[node] = most

    def tightest(length: int) -> int:
        node = length + size
        if tree[node] >= 0:
            return length
        while node > 1:
            if not node & 1 and tree[node + 1] >= 0:
                node += 1
                while node < size:
                    node = 2 * node if tree[2 * node] >= 0 else 2 * node + 1
                return node - size
            node >>= 1
        return -1

    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room = tightest(length)
        if room < 0:
            room, chosen = capacity, opened
            opened += 1
        else:
            chosen = rooms[room].pop()
            if not rooms[room]:
                update(room)
        bins[i], offsets[i] = chosen, capacity - room
        if left := room - length:
            rooms[left].append(chosen)
            if len(rooms[left]) == 1:
                update(left)
    return bins, offsets


def in_sequence_order(table: pa.Table, tokens: int, id_type: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Place the pieces of a group: their order by place, sequences and offsets in that order, and all ids back to back."""
    bins, offsets = best_fit_decreasing(table["length"].to_numpy(), tokens)
    order = np.lexsort((offsets, bins))
    ids = table["ids"].combine_chunks().take(pa.array(order))
    return order, bins[order], offsets[order], np.frombuffer(b"".join(ids.to_pylist()), id_type)


def grouped(pieces: DataFrame, size: int = GROUP_PIECES) -> DataFrame:
    """Add a random group number; groups hold about ``size`` pieces however many there are."""
    groups = -(-pieces.count() // size) or 1
    return pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))


def place_pieces(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece its sequence and its offset there. ``pieces`` is read twice, so store it first."""

    def place(key: tuple, table: pa.Table) -> pa.Table:
        bins, offsets = best_fit_decreasing(table["length"].to_numpy(), tokens)
        table = table.drop(["group"])
        table = table.append_column("sequence_id", pa.array(bins + (key[0].as_py() << 32)))
        return table.append_column("offset", pa.array(offsets))

    return map_groups(grouped(pieces.select("doc_id", "piece", "start", "length", "ids_crc32")), "group", place, PLACE_SCHEMA)


def build_sequences(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per training sequence from pieces with ids.

    ``input_ids`` holds the pieces back to back, ``cu_seqlens`` where each
    starts and the last one ends, and ``position_ids`` counts from 0 in each.
    """

    def build(key: tuple, table: pa.Table) -> pa.Table:
        word_tokenizer.cache_clear()  # of earlier tasks in this worker
        order, bins, offsets, ids = in_sequence_order(table, tokens, "<i4")
        lengths = table["length"].to_numpy()[order]
        ends = np.cumsum(lengths)
        positions = np.arange(ends[-1], dtype=np.int32) - np.repeat(ends - lengths, lengths).astype(np.int32)
        heads = np.flatnonzero(np.diff(bins, prepend=-1))
        members = np.append(heads, len(order)).astype(np.int32)
        places = np.append(0, ends)[members].astype(np.int32)
        begins = offsets.astype(np.int32)
        lists = lambda borders, items: pa.ListArray.from_arrays(pa.array(borders), items)
        sizes = np.diff(places)
        return pa.table(
            {
                "sequence_id": bins[heads] + (key[0].as_py() << 32),
                "n_tokens": sizes,
                "input_ids": lists(places, pa.array(ids)),
                "position_ids": lists(places, pa.array(positions)),
                "cu_seqlens": lists(members + np.arange(len(members), dtype=np.int32), pa.array(np.insert(begins, members[1:], sizes))),
                "doc_ids": lists(members, table["doc_id"].combine_chunks().take(pa.array(order))),
                "pieces": lists(members, table["piece"].combine_chunks().take(pa.array(order))),
            }
        )

    return map_groups(grouped(pieces, GROUP_PIECES_WITH_IDS), "group", build, SEQUENCE_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer_file: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where every token of every document goes: one row per piece.

    Texts that are null or empty give one piece with the end id; repeated rows
    are packed as often as they occur; an empty table gives no rows; columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    return place_pieces(stored(token_pieces(docs, tokenizer_file, tokens), "pieces"), tokens)


def packed_sequences(docs: DataFrame, tokenizer_file: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The training sequences themselves, with ids, segment ends and positions."""
    return build_sequences(stored(token_pieces(docs, tokenizer_file, tokens, "<i4"), "pieces"), tokens)
