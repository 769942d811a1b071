import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from opslake.llm import lm


def made_up_texts():
    """Two made-up languages whose words follow each other in a fixed order most of the time."""
    random = np.random.default_rng(2)
    rows = []
    for i in range(300):
        kind, words, at = "ab"[i % 2], [], 0
        for _ in range(60):
            at = (at + 1) % 30 if random.random() < 0.8 else int(random.integers(30))
            words.append(f"{kind}{at}x")
        rows.append((i, " ".join(words)))
    return [*rows, (1000, None), (1001, ""), (1002, "Never SEEN never seen"), (1003, "A1X  a2x\ta3x\n"), (None, "a1x")]


def split(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.mark.parametrize("sent", [lm.SENT_WORDS, 20])
def test_base_equals_brute_force_and_model_beats_it(documents, sent):
    rows = made_up_texts()
    used = lambda i: i is None or i % 5 != 1
    counts = Counter(w for i, t in rows if used(i) for w in split(t))
    total = sum(counts.values())
    size = total + 0.5 * (len(counts) + 1)
    found = {r.doc_id: r for r in lm.score_texts(documents(rows), F.coalesce(F.col("doc_id") % 5 != 1, F.lit(True)), sent).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        words = split(text)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(found[i].base_score, sum(math.log10((counts[w] + 0.5) / size) for w in words), rel_tol=1e-9)
    held_out = [r for i, r in found.items() if i is not None and i < 300 and i % 5 == 1]
    if sent > 60:
        assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)


def test_probabilities_of_all_outcomes_sum_to_one():
    random = np.random.default_rng(1)
    empty = lm.MaxEnt.empty(20)
    model = lm.MaxEnt(*(random.normal(size=x.shape).astype(np.float32) for x in (empty.classes, empty.words)))
    features = lm.context_features(np.array([5, 6, 7], np.uint64), np.array([0, 3]))[2:]
    every = np.arange(20 * 20 + lm.GROUPS)
    assert abs((10 ** model.scores(np.repeat(features, len(every), 0), every)).sum() - 1) < 1e-4


def test_changes_travel_in_half_precision_and_add_up_in_single():
    change = [np.full(4, 1 / 3, "f2"), np.full(4, 2048, "f2"), np.ones(4, "u1"), np.ones(4, "u1")]
    one = lm.read_change([x.tobytes() for x in change])
    assert [x.nbytes for x in one] == [8, 8, 4, 4]
    total = one
    for _ in range(299):
        total = lm.add_changes(total, one)
    assert total[0].dtype == np.float32 and np.allclose(total[0], 300 * float(change[0][0]), rtol=1e-5)
    assert total[1].tolist() == [300 * 2048] * 4 and total[2].tolist() == [300] * 4


def test_no_documents(documents):
    assert lm.score_texts(documents([(1, "x")]).limit(0), F.lit(True)).count() == 0
