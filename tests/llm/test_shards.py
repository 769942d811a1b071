import os
import zlib

import numpy as np
import pytest

from opslake.llm.shards import shard_arrays, smallest_id_type, write_shards
from tests.llm.test_packing import TEXTS, ids_of


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_shards_give_the_documents_back(spark, documents, tokenizer_file, tmp_path):
    path = str(tmp_path / "shards")
    index = write_shards(documents(TEXTS), tokenizer_file, path, tokens=256).collect()
    found, sequences = {}, 0
    for shard in spark.read.parquet(path).collect():
        ids, ends, positions = shard_arrays(shard)
        sequences += len(ids)
        for s in shard.sequences:
            own, ends = ends[: len(s.doc_ids) + 1], ends[len(s.doc_ids) + 1 :]
            assert own[0] == 0 and own[-1] == s.n_tokens and not ids[s.row, s.n_tokens :].any()
            place = next(r for r in index if (r.shard, r.row) == (shard.shard, s.row))
            assert place.file.endswith(".parquet") and place.doc_ids == s.doc_ids
            assert place.ids_crc32 == zlib.crc32(ids[s.row, : s.n_tokens].astype("<u4").tobytes())
            for key, first, last in zip(zip(s.doc_ids, s.pieces), own, own[1:]):
                assert positions[s.row, first:last].tolist() == list(range(last - first))
                found[key] = ids[s.row, first:last].tolist()
        assert not len(ends)
    assert sequences == len(index)
    for doc_id, text in TEXTS:
        whole = [x for key in sorted(k for k in found if k[0] == doc_id) for x in found[key]]
        assert whole == ids_of(text, tokenizer_file)


def test_ids_fit_their_type(tokenizer_file):
    assert np.dtype(smallest_id_type(tokenizer_file)).itemsize == 2


def test_no_documents(documents, tokenizer_file, tmp_path):
    assert write_shards(documents([(1, "x")]).limit(0), tokenizer_file, str(tmp_path / "none")).count() == 0
