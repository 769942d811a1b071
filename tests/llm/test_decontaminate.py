import re

from hypothesis import given, settings
from hypothesis import strategies as st

from opslake.llm.decontaminate import SuffixAutomaton, find_leaks, leaked_words, remove_leaks, without_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def search(words, items, window):
    """Hit words and items by comparing every window with every position."""
    hit, found = set(), set()
    for name, item in items:
        size = min(window, len(item))
        for start in range(len(item) - size + 1) if item else ():
            for at in range(len(words) - size + 1):
                if words[at : at + size] == item[start : start + size]:
                    hit |= set(range(at, at + size))
                    found.add(name)
    return hit, found


letters = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


@settings(max_examples=300)
@given(letters, st.lists(letters, max_size=4))
def test_automaton_equals_search(words, items):
    named = [(str(i), item) for i, item in enumerate(items)]
    automaton = SuffixAutomaton(named, window=3)
    spans, found = automaton.match(words)
    assert ({i for a, b in spans for i in range(a, b)}, {str(i) for i in found}) == search(words, named, 3)


PASSAGE = "one two three four five six seven eight nine ten eleven"
DOCS = [
    (1, f"Before, {PASSAGE.upper()}; after that many more words follow here so that the leak is a small part of it all, really."),
    (2, PASSAGE),
    (3, None),
    (4, ""),
    (5, "one two three four five six seven eight nine"),
    (6, "say café au lait now and then"),
    (6, "say café au lait now and then"),
    (7, "word " * 30000 + PASSAGE),
]
ITEMS = [("b", PASSAGE + " twelve"), ("a", PASSAGE), ("short", "Café au LAIT!"), ("none", None), ("empty", " . "), (None, "zero one two three four five six seven eight nine ten")]


def test_leaks_equal_brute_force_for_one_and_several_blocks(spark, documents):
    benchmark = spark.createDataFrame(ITEMS, "item_id string, text string")
    for block in (1_000_000, 60):
        rows = find_leaks(documents(DOCS), benchmark, block_bytes=block).withColumn("hit", leaked_words()).collect()
        assert len(rows) == len(DOCS)
        for r in rows:
            words = words_of(r.text)
            if len(words) < 1000:
                hit, found = search(words, [(i or "", words_of(t)) for i, t in ITEMS], 10)
                assert (r.leaks.n_words, r.hit, r.leaks["items"]) == (len(words), len(hit), sorted(found))
            else:
                assert (r.leaks.n_words, r.hit) == (len(words), 11)


def test_leaks_go_and_clean_text_stays(spark, documents):
    benchmark = spark.createDataFrame(ITEMS, "item_id string, text string")
    docs = documents(DOCS)
    clean = remove_leaks(docs, benchmark)
    assert clean.schema == docs.schema
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert 2 not in texts
    assert texts[1] == "Before, ; after that many more words follow here so that the leak is a small part of it all, really."
    assert (texts[3], texts[4], texts[5]) == (None, "", DOCS[4][1])
    assert texts[7] == "word " * 30000


def test_spans_are_cut_between_characters():
    assert without_spans("été ab, über (cd) z", [(1, 3)]) == "été  (cd) z"


def test_empty_tables(spark, documents):
    nothing = spark.createDataFrame([], "item_id string, text string")
    assert find_leaks(documents(DOCS), nothing).where(leaked_words() > 0).count() == 0
    assert remove_leaks(documents(DOCS).limit(0), nothing).count() == 0
