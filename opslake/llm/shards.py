"""Training sequences as binary shards that a training job reads without parsing.

A shard is one row of a Parquet table and holds the sequences of one group of
pieces: a matrix of token ids with one sequence per row, the cumulative lengths
of the documents' pieces in each sequence, and the places where positions start
again from 0. Spark commits the files of a finished task as a whole, so a lost
executor leaves no half shard and no shard twice.
"""

from __future__ import annotations

import json
import zlib
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.corpus import map_groups, stored
from opslake.llm.packing import SEQUENCE_TOKENS, grouped, in_sequence_order, token_pieces, word_tokenizer

SHARD_SCHEMA = (
    "shard long, id_type string, width int, input_ids binary, cu_seqlens binary, position_resets binary, "
    "sequences array<struct<row: int, n_tokens: int, ids_crc32: long, doc_ids: array<long>, pieces: array<int>>>"
)


def smallest_id_type(tokenizer_file: str) -> str:
    """The smallest unsigned type that holds every id of a tokenizer."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = json.load(file)
    ids = [*definition["model"]["vocab"].values(), *(token["id"] for token in definition["added_tokens"])]
    return "<u2" if max(ids) < 1 << 16 else "<u4"


def build_shards(pieces: DataFrame, id_type: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per shard from pieces with ids; ``pieces`` is read twice, so store it first."""

    def build(key: tuple, table: pa.Table) -> pa.Table:
        word_tokenizer.cache_clear()  # of earlier tasks in this worker
        order, bins, offsets, ids = in_sequence_order(table, tokens, id_type)
        heads = np.flatnonzero(np.diff(bins, prepend=-1))
        sizes = np.bincount(bins, table["length"].to_numpy()[order]).astype(np.int32)
        matrix = np.zeros((len(sizes), tokens), id_type)
        matrix[np.arange(tokens) < sizes[:, None]] = ids
        borders = np.append(heads, len(order)).astype(np.int32)
        of_sequence = lambda name: pa.ListArray.from_arrays(pa.array(borders), table[name].combine_chunks().take(pa.array(order)))
        sequences = {
            "row": pa.array(np.arange(len(sizes), dtype=np.int32)),
            "n_tokens": pa.array(sizes),
            "ids_crc32": pa.array([zlib.crc32(line[:n].astype("<u4")) for line, n in zip(matrix, sizes, strict=True)], pa.int64()),
            "doc_ids": of_sequence("doc_id"),
            "pieces": of_sequence("piece"),
        }
        rows = pa.StructArray.from_arrays(list(sequences.values()), list(sequences))
        return pa.table(
            {
                "shard": pa.array([key[0].as_py()], pa.int64()),
                "id_type": [id_type],
                "width": pa.array([tokens], pa.int32()),
                "input_ids": [matrix.tobytes()],
                "cu_seqlens": [np.insert(offsets, borders[1:], sizes).astype("<i4").tobytes()],
                "position_resets": [(bins * tokens + offsets).astype("<i4").tobytes()],
                "sequences": pa.ListArray.from_arrays(pa.array([0, len(sizes)], pa.int32()), rows),
            }
        )

    return map_groups(grouped(pieces), "group", build, SHARD_SCHEMA)


def write_shards(docs: DataFrame, tokenizer_file: str, path: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Write all documents as packed sequences to the new folder ``path``; return where each sequence is.

    One row per sequence: its ``file``, ``shard`` and ``row`` of the id matrix,
    ``n_tokens``, a checksum of its ids, and the documents and pieces in it.
    Null and empty texts have the end id alone; repeated rows are written as
    often as they occur; an empty table gives no shard; columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    spark, id_type = docs.sparkSession, smallest_id_type(tokenizer_file)
    pieces = stored(token_pieces(docs, tokenizer_file, tokens, id_type), "pieces")
    build_shards(pieces, id_type, tokens).write.option("compression", "zstd").parquet(path)
    written = spark.read.schema(SHARD_SCHEMA).parquet(path)
    return written.select(F.col("_metadata.file_path").alias("file"), "shard", F.inline("sequences"))


def shard_arrays(shard: Any) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Id matrix, cumulative segment lengths (back to back) and position ids of a shard's row.

    Each sequence's cumulative lengths begin with 0 and end with its number of
    tokens. Ids and positions after a sequence's end are padding.
    """
    ids = np.frombuffer(shard["input_ids"], shard["id_type"]).reshape(-1, shard["width"])
    resets = np.frombuffer(shard["position_resets"], "<i4")
    start = np.zeros(ids.size, np.int32)
    start[resets] = resets
    return ids, np.frombuffer(shard["cu_seqlens"], "<i4"), (np.arange(ids.size) - np.maximum.accumulate(start)).reshape(ids.shape)
