import os
from collections import Counter

import pytest

import corpus_pipeline
from opslake.llm.corpus import read_table, stored


def normal(text):
    return " ".join((text or "").split())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_stage_takes_effect_and_keeps_the_columns(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    docs = read_table(spark, root, "documents")
    start, schema, kept = docs.count(), docs.schema, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
        assert docs.schema == schema, name
        kept.append(docs.toPandas())
    language, exact, near, clean = kept
    assert start * 0.95 < len(language) <= start
    assert Counter(map(normal, exact.text)).most_common(1)[0][1] == 1
    assert set(map(normal, exact.text)) == set(map(normal, language.text))
    assert 0 < len(near) <= len(exact) and set(near.doc_id) <= set(exact.doc_id)
    changed = near.merge(clean, on="doc_id", suffixes=("_before", ""))
    assert len(near) - len(clean) + (changed.text_before != changed.text).sum() < 0.05 * len(near)
    sequences = corpus_pipeline.STAGES[-1][1](spark, docs, root).toPandas()
    assert {i for ids in sequences.doc_ids for i in ids} == set(clean.doc_id)
    assert (sequences.n_tokens <= 4096).all()


def test_no_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0
