import os
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from opslake.llm.packing import WordTokenizer, best_fit_decreasing, pack_documents, packed_sequences


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


TEXTS = [
    (1, "The cat, the CAT and the hat."),
    (2, None),
    (3, ""),
    (4, "word " * 700),
    (5, "It's 42 degrees — Été <|endoftext|> \x1c x"),
    (6, "It's 42 degrees — Été <|endoftext|> \x1c x"),
    (7, "a <|endoftext|>b<|ENDOFTEXT|> c"),
    (None, "no id"),
]


def ids_of(text, tokenizer_file):
    return [*Tokenizer.from_file(tokenizer_file).encode(text or "", add_special_tokens=False).ids, 1]


def best_fit_by_search(lengths, capacity):
    """Plain best fit decreasing: how much is in each bin."""
    bins = []
    for n in sorted(lengths, reverse=True):
        fits = [b for b in range(len(bins)) if bins[b] + n <= capacity]
        if fits:
            bins[max(fits, key=bins.__getitem__)] += n
        else:
            bins.append(n)
    return sorted(bins)


@given(st.lists(st.integers(1, 37), max_size=60))
def test_best_fit_equals_search(lengths):
    bins, offsets = best_fit_decreasing(np.array(lengths, np.int64), 37)
    used = np.bincount(bins, lengths).astype(int).tolist() if lengths else []
    assert sorted(used) == best_fit_by_search(lengths, 37)
    for b in set(bins.tolist()):
        ends = 0
        for i in sorted(np.flatnonzero(bins == b), key=lambda i: offsets[i]):
            assert offsets[i] == ends
            ends += lengths[i]


def test_plain_words_go_straight_to_the_model(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        words = WordTokenizer(file.read())
    given_whole, learn_any = [], words._learn_any
    words._learn_any = lambda found: given_whole.extend(found) or learn_any(found)
    text = "Plain words, (don't) plain. x.'s it's; WORDS... a_b? café! Ünder x\u0338= e\u0301. İ. \u0958. é.— 12,5 a1b2. ab'."
    found = [np.frombuffer(ids, "<u4").tolist() for ids in words.encode(iter([text.encode(), b"", b"words."]))]
    assert found == [ids_of(t, tokenizer_file)[:-1] for t in (text, "", "words.")]
    assert not {b"plain", b"words", b"words,", b"plain.", b"words..."} & set(given_whole)


def test_every_token_gets_a_place(documents, tokenizer_file):
    rows = pack_documents(documents(TEXTS), tokenizer_file, tokens=256).collect()
    for doc_id, text in TEXTS:
        ids = ids_of(text, tokenizer_file)
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 256)))
        assert [r.start for r in own] == list(range(0, len(ids), 256))
        for r in own:
            part = ids[r.start : r.start + r.length]
            assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
    for sequence in {r.sequence_id for r in rows}:
        ends = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == ends
            ends += r.length
        assert ends <= 256


def test_sequences_give_the_documents_back(documents, tokenizer_file):
    found = {}
    for row in packed_sequences(documents(TEXTS), tokenizer_file, tokens=256).collect():
        assert row.n_tokens == len(row.input_ids) == row.cu_seqlens[-1] <= 256
        for k, (doc_id, piece) in enumerate(zip(row.doc_ids, row.pieces, strict=True)):
            first, last = row.cu_seqlens[k], row.cu_seqlens[k + 1]
            assert row.position_ids[first:last] == list(range(last - first))
            found[doc_id, piece] = row.input_ids[first:last]
    for doc_id, text in TEXTS:
        whole = [x for key in sorted(k for k in found if k[0] == doc_id) for x in found[key]]
        assert whole == ids_of(text, tokenizer_file)


def test_no_documents(documents, tokenizer_file):
    assert pack_documents(documents([(1, "x")]).limit(0), tokenizer_file).count() == 0
    assert packed_sequences(documents([(1, "x")]).limit(0), tokenizer_file).count() == 0
