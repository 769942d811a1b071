"""Hard negatives for contrastive training, by a vertical scan over embedding columns.

Vectors are stored in blocks, one dimension after the other. For each anchor a
block's dimensions are read from the anchor's largest entry to its smallest.
What the unread dimensions can still add to a score lies between sums of the
block's smallest and largest entries; rows whose score can no longer reach a
wanted place leave the scan, and the few that stay get exact scores.

The work is a grid of (blocks of anchors, blocks of vectors) cells of bounded
size. A cell returns only the best rows of each anchor, which are then ranked
over all cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslake.llm.corpus import map_batches, map_groups, stored
from opslake.llm.vectors import matrix, whole_vectors

#: Vectors of a block, and blocks of either side in a cell of the grid.
BLOCK, SIDE = 4096, 16
#: A small table still makes so many cells, for as many tasks.
LEAST_CELLS = 32
#: Dimensions read between two looks at the bounds.
STRIDE = 16

BLOCK_SCHEMA = "ids array<long>, labels array<int>, columns binary, goals array<array<long>>"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn rows into blocks that hold the vectors dimension by dimension."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            columns = np.ascontiguousarray(matrix(part["x"]).T, np.int32).tobytes()
            yield pa.record_batch({
                "ids": pa.array([part["id"].to_pylist()], pa.list_(pa.int64())),
                "labels": pa.array([part["label"].to_pylist()], pa.list_(pa.int32())),
                "columns": pa.array([columns], pa.binary()),
                "goals": pa.array([part["goals"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
            })


def _best(scores: np.ndarray, count: int) -> int:
    """The ``count``-th largest score."""
    return np.partition(scores, len(scores) - count)[len(scores) - count]


class _Nearest:
    """Keeps the rows with the ``count`` highest scores, and one more, as the anchor is among them."""

    def __init__(self, count: int):
        self.count = count

    def eligible(self, labels: np.ndarray, label: int) -> np.ndarray:
        return labels == label

    def open(self, lower: np.ndarray, upper: np.ndarray, goals: list[int]) -> np.ndarray:
        return upper >= _best(lower, self.count + 1) if len(lower) > self.count else np.ones(len(lower), bool)

    def chosen(self, scores: np.ndarray, ids: np.ndarray, goals: list[int]) -> Iterator[tuple[int, np.ndarray]]:
        yield 0, np.lexsort((ids, -scores))[: self.count + 1]


class _Within:
    """Keeps, for each goal, the ``count`` highest scores between ``least`` and ``most`` percent of it."""

    def __init__(self, count: int, least: int, most: int):
        self.count, self.least, self.most = count, least, most

    def eligible(self, labels: np.ndarray, label: int) -> np.ndarray:
        return labels != label

    def open(self, lower: np.ndarray, upper: np.ndarray, goals: list[int]) -> np.ndarray:
        goals = [goal for goal in goals if goal >= 0]  # no score lies between 30 and 90 percent of a negative one
        if not goals:
            return np.zeros(len(lower), bool)
        possible = (100 * upper >= self.least * min(goals)) & (100 * lower <= self.most * max(goals))
        sure = lower[(100 * lower >= self.least * max(goals)) & (100 * upper <= self.most * min(goals))]
        return possible & (upper >= _best(sure, self.count)) if len(sure) >= self.count else possible

    def chosen(self, scores: np.ndarray, ids: np.ndarray, goals: list[int]) -> Iterator[tuple[int, np.ndarray]]:
        order = np.lexsort((ids, -scores))
        for place, goal in enumerate(goals):
            inside = (100 * scores[order] >= self.least * goal) & (100 * scores[order] <= self.most * goal)
            yield place, order[inside][: self.count]


def scan(anchor: np.ndarray, columns: np.ndarray, edges: np.ndarray, wanted: _Nearest | _Within, goals: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The rows of a block that may be wanted, and their exact scores.

    ``columns`` holds one dimension per line; ``edges`` the smallest and the
    largest entry of each.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = (edges * anchor)[:, order]
    least, most = (np.append(np.cumsum(side[::-1])[::-1], 0) for side in (ends.min(axis=0), ends.max(axis=0)))
    rows, scores = np.arange(columns.shape[1]), np.zeros(columns.shape[1], columns.dtype)
    for at in range(0, len(order), STRIDE):
        read, done = order[at : at + STRIDE], min(at + STRIDE, len(order))
        scores += anchor[read] @ columns[read]
        stays = wanted.open(scores + least[done], scores + most[done], goals)
        if done == len(order):
            rows, scores = rows[stays], scores[stays]
        elif 2 * np.count_nonzero(stays) < len(rows):
            rows, scores, columns = rows[stays], scores[stays], columns[:, stays]
        if not len(rows):
            break
    return rows, scores.astype(np.int64)


def _cell(wanted: _Nearest | _Within):
    """Scan all vectors of a grid cell for each of its anchors."""

    def run(key: tuple, cell: pa.Table) -> pa.Table:
        found: dict[str, list] = {"anchor_id": [], "place": [], "id": [], "score": []}
        sides: dict[bool, list] = {False: [], True: []}
        for row in cell.to_pylist():
            ids = np.array(row["ids"], np.int64)
            columns = np.frombuffer(row["columns"], np.int32).reshape(-1, len(ids))
            sides[row["anchors"]].append((ids, np.array(row["labels"], np.int32), columns, row["goals"]))
        largest = [max((int(np.abs(block[2]).max()) for block in side), default=0) for side in sides.values()]
        small = 100 * largest[0] * largest[1] * max((len(block[2]) for block in sides[True]), default=0) < 1 << 53
        kind = np.float64 if small else np.int64  # either way, all sums are exact
        asked = [(label, i, block) for block in sides[True] for i, label in enumerate(block[1].tolist())]
        for ids, labels, columns, _ in sides[False]:
            for label, group in groupby(sorted(asked, key=itemgetter(0)), key=itemgetter(0)):
                rows = np.flatnonzero(wanted.eligible(labels, label))
                if not len(rows):
                    continue
                eligible = columns[:, rows].astype(kind)
                edges = np.stack([eligible.min(axis=1), eligible.max(axis=1)])
                for _, i, (anchors, _, anchor_columns, goals) in group:
                    left, scores = scan(anchor_columns[:, i].astype(kind), eligible, edges, wanted, goals[i])
                    others = ids[rows[left]]
                    for place, chosen in wanted.chosen(scores, others, goals[i]):
                        chosen = chosen[others[chosen] != anchors[i]]
                        found["anchor_id"] += [anchors[i]] * len(chosen)
                        found["place"] += [place] * len(chosen)
                        found["id"] += others[chosen].tolist()
                        found["score"] += scores[chosen].tolist()
        return pa.table(found, pa.schema([("anchor_id", pa.int64()), ("place", pa.int32()), ("id", pa.int64()), ("score", pa.int64())]))

    return run


def _search(vectors: DataFrame, anchors: DataFrame, wanted: _Nearest | _Within) -> DataFrame:
    """The rows that ``wanted`` keeps for each anchor and place, ranked over all blocks of ``vectors``."""
    asked = stored(map_batches(anchors, _blocks, BLOCK_SCHEMA), "anchor-blocks")
    columns, lines = vectors.count(), asked.count()
    across = max(-(-columns // SIDE), min(columns, LEAST_CELLS), 1)
    down = max(-(-lines // SIDE), 1)

    def dealt(blocks: DataFrame, own: int, other: int, is_anchor: bool) -> DataFrame:
        mine, copies = F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(own)), F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        placed = blocks.withColumn("mine", mine).withColumn("copy", copies)
        line, column = ("mine", "copy") if is_anchor else ("copy", "mine")
        return placed.select((F.col(line) * across + F.col(column)).alias("cell"), F.lit(is_anchor).alias("anchors"), *blocks.columns)

    grid = dealt(vectors, across, down, False).unionByName(dealt(asked, down, across, True))
    found = map_groups(grid, "cell", _cell(wanted), "anchor_id long, place int, id long, score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted.count)


def mine_negatives(
    df: DataFrame,
    anchors: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: Column | str = "label",
    positives: int = 5,
    negatives: int = 10,
    least: int = 30,
    most: int = 90,
) -> DataFrame:
    """For each anchor and each of its best positives, the most similar rows with another label.

    ``anchors`` marks the anchors among the rows. Entries are rounded down to
    1/256; a score is the inner product of the rounded vectors. An anchor's
    positives are the ``positives`` other rows of its label with the highest
    scores. A negative has another label and a score between ``least`` and
    ``most`` percent of the positive's; nearer ones are likely mislabelled
    positives, farther ones teach nothing. Ties go to the smaller key.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null key or label,
    and rows whose vector is null, empty, of another length or has a null or
    non-finite entry, take no part. Rows that repeat a key count as one, the
    one with the smallest label and vector. An anchor without positives, or a
    positive without negatives, gives no rows; nor does an empty table. Other
    columns are ignored.
    """
    label = F.col(label) if isinstance(label, str) else label
    rows = whole_vectors(df, vector, F.col(key).cast("long").alias("id"), label.cast("int").alias("label"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull())
    rows = stored(rows.groupBy("id").agg(F.min(F.struct("label", "x", "anchor")).alias("row")).select("id", "row.*"), "labelled-vectors")
    no_goals = F.array().cast("array<long>").alias("goals")
    vectors = stored(map_batches(rows.select("id", "label", "x", no_goals), _blocks, BLOCK_SCHEMA), "vector-blocks")
    asked = rows.where("anchor")
    nearest = stored(_search(vectors, asked.select("id", "label", "x", no_goals), _Nearest(positives)), "positives")
    goals = nearest.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("best"))
    asked = asked.join(goals, F.col("id") == F.col("anchor_id")).select(asked["id"], "label", "x", F.col("best.score").alias("goals"))
    found = _search(vectors, asked, _Within(negatives, least, most))
    best = nearest.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(best, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
