"""Near-duplicate detection with DartMinHash signatures.

A document is the set of its five-word runs. Each run is a region of one unit
of weight into which darts fall at hashed, ever later times; each dart hits one
of the signature's coordinates, and the earliest dart of each coordinate is
kept. Two documents share a coordinate with the probability of their Jaccard
similarity, and a document needs few darts however long it is.

Documents that agree in a band of coordinates meet in a bucket. There, each is
first tied to its most similar members and to the most central one. Ties are
checked on the whole texts, and connected documents form a class. This joins
most copies at a cost that grows with the documents, not with their pairs.

Then every bucket whose members are not all in one class is searched in full:
all pairs of members from different classes are compared, and the likely ones
are checked on the whole texts as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.corpus import byte_slices, map_batches, mix, stored
from opslake.llm.words import hashed_runs, hashed_words

RUN_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4
COORDINATES = BANDS * ROWS
#: Members of a bucket compared at once; larger buckets are dealt into parts, and then every part meets every other.
PART = 400
#: The same where classes are searched in full; of twice as many members a task may hold the whole texts at once.
OPEN_PART = 200
#: Ties below this estimated similarity are not worth a check: four standard errors under the limit.
LEAST_ESTIMATE = SIMILARITY - 4 * (SIMILARITY * (1 - SIMILARITY) / COORDINATES) ** 0.5
TIES = 3


def run_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct five-word runs of each text, hashed and in order, and where each text's begin.

    A text of one to four words is a single run of all its words; one without words has none.
    """
    hashes, _, _, first = hashed_words(data, offsets)
    counts = np.diff(first)
    runs = hashed_runs(np.concatenate([hashes, np.zeros(RUN_WORDS - 1, np.uint64)]), RUN_WORDS)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - first[owner]
    whole = place + RUN_WORDS <= counts[owner]
    short = np.flatnonzero((counts > 0) & (counts < RUN_WORDS))
    for i in short.tolist():
        runs[first[i]] = hashed_runs(hashes[first[i] : first[i + 1]], int(counts[i]))[0]
    whole[first[short]] = True
    #: The text's number in the upper 16 bits keeps the runs of each text together when sorted.
    keys = np.sort((runs[whole] >> np.uint64(16)) | (owner[whole].astype(np.uint64) << np.uint64(48)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    keys = keys[new]
    return keys & np.uint64((1 << 48) - 1), np.searchsorted(keys, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(48))


def dart_minhash(elements: np.ndarray, first: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """Signatures (text, coordinate) of sets of hashed elements; sets without elements get zeros.

    Darts fall into an element's region one after the other, with exponential
    gaps. Only darts up to a set's deadline are thrown, chosen so that all
    coordinates are most likely hit; sets with a gap get a later deadline.
    """
    counts = np.diff(first)
    found = np.full((len(counts), size), np.iinfo(np.uint64).max)
    deadline = (size * np.log(size) + 2 * size) / np.maximum(counts, 1)
    open_sets = np.flatnonzero(counts)
    while len(open_sets):
        spans = counts[open_sets]
        owner = np.repeat(open_sets, spans)
        ids = elements[np.repeat(first[open_sets] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())]
        clock = np.zeros(len(ids))
        dart = 0
        while len(ids):
            dart += 1
            thrown = mix(ids + np.uint64(dart * 0xD1B54A32D192ED03 % (1 << 64)))
            clock -= np.log(((thrown >> np.uint64(12)).astype(np.float64) + 1) * 2.0**-52)
            hit = clock < deadline[owner]
            ids, owner, clock, thrown = ids[hit], owner[hit], clock[hit], mix(thrown[hit])
            #: The earliest dart wins: time in the upper bits, the dart's own hash in the lower ones.
            time = np.minimum(clock * (2.0**32 / (64.0 * size)), 2.0**32 - 1).astype(np.uint64)
            key = (time << np.uint64(32)) | (thrown >> np.uint64(32))
            np.minimum.at(found.reshape(-1), owner * size + (thrown % np.uint64(size)).astype(np.int64), key)
        open_sets = open_sets[(found[open_sets] == np.iinfo(np.uint64).max).any(1)]
        deadline[open_sets] *= 2
    found[counts == 0] = 0
    return found


#: Content hash of texts without words.
NO_RUNS = "0" * 33
SIGNATURE_SCHEMA = "doc_id long, content string, bands array<long>, marks binary"


def signatures(docs: DataFrame) -> DataFrame:
    """Per document the hash of its run set, its band hashes, and its coordinates at two bytes each."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in byte_slices(batch.column(1)):
                sets, first = run_sets(data, offsets)
                found = mix(dart_minhash(sets, first))
                bands = mix(hashed_bands(found))
                with np.errstate(over="ignore"):
                    sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(sets + np.uint64(k)))]) for k in (1, 2)]
                    content = [f"{a:016x}{b:016x}{n:x}" for a, b, n in zip(*(s[first[1:]] - s[first[:-1]] for s in sums), np.diff(first), strict=True)]
                ends = np.arange(len(found) + 1, dtype=np.int32) * BANDS
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(found)),
                        pa.array(content),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.reshape(-1).view(np.int64))),
                        pa.array([row.tobytes() for row in (found & np.uint64(0xFFFF)).astype("<u2")], pa.binary()),
                    ],
                    ["doc_id", "content", "bands", "marks"],
                )

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), sign, SIGNATURE_SCHEMA)


def hashed_bands(found: np.ndarray) -> np.ndarray:
    """One hash for each band of coordinates."""
    rows = found.reshape(len(found), BANDS, ROWS)
    total = np.zeros(rows.shape[:2], np.uint64)
    for i in range(ROWS):
        total = mix(total + rows[:, :, i])
    return total + np.arange(BANDS, dtype=np.uint64)


def tie_members(ids: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tie each member of one part to the most similar ones and to the most central one."""
    alike = np.zeros((len(ids), len(ids)), np.float32)
    for coordinate in marks.T:
        alike += coordinate[:, None] == coordinate
    alike /= COORDINATES
    np.fill_diagonal(alike, 0)
    nearest = np.argsort(-alike, axis=1, kind="stable")[:, :TIES]
    centre = np.full((len(ids), 1), alike.sum(1).argmax())
    others = np.concatenate([nearest, centre], 1)
    one, other = np.repeat(np.arange(len(ids)), others.shape[1]), others.reshape(-1)
    good = alike[one, other] >= LEAST_ESTIMATE
    return ids[one[good]], ids[other[good]]


def tie_small_parts(ids: np.ndarray, marks: np.ndarray, parts: np.ndarray, small: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All likely pairs of the parts with at most ``TIES`` + 1 members, for many parts at once."""
    found = []
    for step in range(1, TIES + 1):
        one = np.flatnonzero(small[:-step] & (parts[:-step] == parts[step:]))
        one = one[(marks[one] == marks[one + step]).mean(1) >= LEAST_ESTIMATE]
        found.append((ids[one], ids[one + step]))
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole parts, and where each part begins in them; rows come ordered by their first column, the part."""
    rest: list[pa.RecordBatch] = []

    def joined(found: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(found)
        return table, np.concatenate([[0], np.flatnonzero(np.diff(table.column(0).to_numpy())) + 1, [len(table)]])

    for batch in batches:
        parts = batch.column(0).to_numpy()
        last = int(np.searchsorted(parts, parts[-1])) if len(parts) else 0
        if last or (rest and len(parts) and rest[-1].column(0)[-1].as_py() != parts[0]):
            yield joined([*rest, batch.slice(0, last)])
            rest = []
        rest.append(batch.slice(last))
    if sum(map(len, rest)):
        yield joined(rest)


def marks_of(table: pa.Table) -> np.ndarray:
    """The coordinates in the column ``marks``, a row for each document."""
    return np.frombuffer(b"".join(table["marks"].to_pylist()), "<u2").reshape(len(table), COORDINATES)


def tie_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie the members of each part; rows (``part``, ``doc_id``, ``marks``) come ordered by part."""
    for table, first in whole_parts(batches):
        parts, ids, marks = table["part"].to_numpy(), table["doc_id"].to_numpy(), marks_of(table)
        sizes = np.diff(first)
        found = [tie_small_parts(ids, marks, parts, np.repeat(sizes <= TIES + 1, sizes))]
        found += [tie_members(ids[a : a + n], marks[a : a + n]) for a, n in zip(first[:-1], sizes, strict=True) if n > TIES + 1]
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])


def candidate_ties(signed: DataFrame) -> DataFrame:
    """Pairs (``a`` > ``b``) of documents worth a check, a few for each document."""
    placed = signed.select("doc_id", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / PART)
    met = placed.join(shared, "bucket").select("doc_id", F.xxhash64("bucket", F.pmod(F.xxhash64("doc_id", "bucket"), parts)).alias("part"))
    members = met.join(signed.select("doc_id", "marks"), "doc_id").select("part", "doc_id", "marks")
    return map_batches(members.repartition("part").sortWithinPartitions("part"), tie_parts, "a long, b long").distinct()


def likely_pairs(table: pa.Table, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block, the rows of its likely pairs whose documents are in different classes, most similar pairs first.

    A block compares its two sides, or a single side with itself. A pair that
    shares several buckets counts in that of its first shared band only.
    """
    sides, classes, bands, marks = table["side"].to_numpy(), table["class_id"].to_numpy(), table["band"].to_numpy(), marks_of(table)
    for start, end in zip(first[:-1], first[1:], strict=True):
        rows = np.arange(start, end)
        one, other = rows[sides[start:end] == 0], rows[sides[start:end] == 1]
        alone = not len(other)
        other = one if alone else other
        alike = np.zeros((len(one), len(other)), np.uint8)
        earlier = np.zeros(alike.shape, bool)
        for band in range(BANDS):
            shared = np.ones(alike.shape, bool)
            for coordinate in marks.T[band * ROWS : (band + 1) * ROWS]:
                equal = coordinate[one][:, None] == coordinate[other]
                alike += equal
                shared &= equal
            if len(one) and band < bands[start]:
                earlier |= shared
        likely = (alike >= LEAST_ESTIMATE * COORDINATES) & (classes[one][:, None] != classes[other]) & ~earlier
        x, y = np.nonzero(np.triu(likely) if alone else likely)
        order = np.argsort(-alike[x, y].astype(np.int16), kind="stable")
        yield one[x[order]], other[y[order]]


def open_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each block that are part of a likely pair; rows come ordered by block."""
    for table, first in whole_parts(batches):
        found = [np.unique(np.concatenate(pair)) for pair in likely_pairs(table, first)]
        yield from table.take(np.concatenate(found)).combine_chunks().to_batches()


def check_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the classes of each block: pairs whose whole texts reach the similarity.

    A pair whose classes are joined already, through links found before it in the same block, needs no check.
    """
    for table, first in whole_parts(batches):
        ids, classes, sets = table["doc_id"].to_pylist(), table["class_id"].to_pylist(), {}
        for at, data, offsets in byte_slices(table["text"].combine_chunks()):
            runs, begin = run_sets(data, offsets)
            sets |= {at + i: runs[begin[i] : begin[i + 1]] for i in range(len(begin) - 1)}
        links = []
        for one, other in likely_pairs(table, first):
            root: dict[int, int] = {}

            def find(name: int) -> int:
                while root.get(name, name) != name:
                    name = root[name]
                return name

            for x, y in zip(one.tolist(), other.tolist(), strict=True):
                a, b = find(classes[x]), find(classes[y])
                if a != b and similar(sets[x], sets[y]):
                    root[max(a, b)] = min(a, b)
                    links.append((max(ids[x], ids[y]), min(ids[x], ids[y])))
        yield pa.RecordBatch.from_arrays([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], ["a", "b"])


def open_links(signed: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (``a`` > ``b``) between documents that share a bucket but no class yet, from all likely pairs.

    Pairs never become rows: the task that compares a block's signatures also
    checks the texts of those documents that are part of a likely pair there.
    Buckets of up to ``TIES`` + 1 members are left out: all their pairs are ties already.
    """
    known = signed.join(classes, signed["doc_id"] == classes["member"], "left").select("doc_id", F.coalesce("root", "doc_id").alias("class_id"), "bands")
    placed = known.select("doc_id", "class_id", F.posexplode("bands").alias("band", "bucket"))
    mixed = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.min("class_id").alias("low"), F.max("class_id").alias("high"))
    mixed = mixed.where((F.col("members") > TIES + 1) & (F.col("low") < F.col("high"))).select("bucket")
    members = stored(placed.join(mixed, "bucket"), "open-members")
    #: A large class has parts of its own, which need not meet each other; members of small classes share parts.
    sizes = members.groupBy("bucket", "class_id").agg(F.count(F.lit(1)).alias("n"))
    shared = sizes.groupBy("bucket").agg(F.sum(F.when(F.col("n") <= OPEN_PART, F.col("n"))).alias("shared"))
    large = F.col("n") > OPEN_PART
    deals = sizes.join(shared, "bucket").select("bucket", "class_id", F.when(large, F.col("class_id")).alias("own"), F.ceil(F.when(large, F.col("n")).otherwise(F.col("shared")) / OPEN_PART).alias("deals"))
    part = F.xxhash64("bucket", F.xxhash64("own"), F.pmod(F.xxhash64("doc_id", "bucket"), "deals"))
    dealt = members.join(deals, ["bucket", "class_id"]).select("bucket", "band", "doc_id", "class_id", "own", part.alias("part"))
    parts = stored(dealt.select("bucket", "own", "part").distinct(), "open-parts")
    others = parts.select("bucket", F.col("own").alias("other_own"), F.col("part").alias("other"))
    meet = (F.col("part") <= F.col("other")) & F.coalesce(F.col("own") != F.col("other_own"), F.lit(True))
    blocks = parts.join(others, "bucket").where(meet).select("part", "other", F.xxhash64("part", "other").alias("block"))
    sides = blocks.select("part", "block", F.lit(0).alias("side")).unionAll(blocks.where("part < other").select("other", "block", F.lit(1)))
    sides = stored(dealt.join(sides, "part").select("doc_id", "class_id", "band", "block", "side"), "open-blocks")
    rows = sides.join(signed.select("doc_id", "marks"), "doc_id").select("block", "side", "band", "doc_id", "class_id", "marks")
    schema = "block long, side int, band int, doc_id long, class_id long, marks binary"
    wanted = stored(map_batches(rows.repartition("block").sortWithinPartitions("block"), open_members, schema), "open-texts")
    told = wanted.join(texts_of(wanted, docs), "doc_id").select(*wanted.columns, "text")
    return map_batches(told.repartition("block").sortWithinPartitions("block"), check_blocks, "a long, b long")


def texts_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents that ``ids`` names in its column ``doc_id``, however often.

    Both are stored, so that Spark knows how few they are: it then sends the ids to the texts, and moves only these texts.
    """
    named = stored(ids.select("doc_id").distinct(), "text-ids")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return stored(texts.join(named, "doc_id", "left_semi"), "texts")


def similar(one: np.ndarray, other: np.ndarray, similarity: float = SIMILARITY) -> bool:
    """Whether two ordered sets have at least this Jaccard similarity."""
    if min(len(one), len(other)) < similarity * max(len(one), len(other)) - 1e-9:
        return False
    both = np.sort(np.concatenate([one, other]), kind="stable")
    common = np.count_nonzero(both[1:] == both[:-1])
    return common >= similarity * (len(both) - common) - 1e-9


def checked_ties(ties: DataFrame, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The ties whose whole texts reach the similarity."""
    ties = stored(ties, "likely-ties")
    texts = texts_of(ties.select(F.explode(F.array("a", "b")).alias("doc_id")), docs)
    one = ties.join(texts.withColumnsRenamed({"doc_id": "a", "text": "one"}), "a")
    both = one.join(texts.withColumnsRenamed({"doc_id": "b", "text": "other"}), "b").select("a", "b", "one", "other")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for one, other in zip(batch.column(2).cast(pa.binary()).to_pylist(), batch.column(3).cast(pa.binary()).to_pylist(), strict=True):
                sets, first = run_sets(np.frombuffer(one + other, np.uint8), np.array([0, len(one), len(one) + len(other)]))
                common = len(sets) - len(np.unique(sets))
                good.append(common >= similarity * (len(sets) - common) - 1e-9)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(good, pa.bool_()))

    return map_batches(both, check, "a long, b long")


def connected(ties: DataFrame) -> DataFrame:
    """Smallest id of each tied document's class, as (``member``, ``root``).

    Alternates two steps until nothing changes: larger neighbours move to the
    smallest neighbour, then smaller ones do. Chains shorten by half each time.
    """
    ties = stored(ties.select("a", "b"), "ties")
    before = None
    while True:
        both = ties.unionAll(ties.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        ties = stored(moved.where("a <> b").unionAll(least.select("a", F.col("m").alias("b"))).distinct(), "ties")
        state = ties.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return ties.select(F.col("a").alias("member"), F.col("b").alias("root"))
        before = state


def near_classes(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the class's smallest ``doc_id``), ``class_size``, ``kept``.

    Documents are tied if at least 0.8 of their distinct five-word runs are
    common; a class is what ties connect. Equal run sets always share a class.
    Null and empty texts have no runs and are alone, and so are rows without an
    id, which stay. Repeated rows are one document. Other columns are ignored.
    """
    signed = stored(signatures(docs), "signatures")
    named = signed.where((F.col("content") != NO_RUNS) & F.col("doc_id").isNotNull())
    sets = named.groupBy("content").agg(F.min("doc_id").alias("first"))
    ones = stored(signed.join(sets.select(F.col("first").alias("doc_id"), "content"), ["doc_id", "content"]).dropDuplicates(["doc_id"]), "distinct-signatures")
    first = connected(checked_ties(candidate_ties(ones), docs))
    links = open_links(ones, first, docs).unionAll(first.select(F.col("member").alias("a"), F.col("root").alias("b")))
    ties = connected(links)
    roots = sets.join(ties, sets["first"] == ties["member"], "left").select("content", F.coalesce("root", "first").alias("class_id"))
    known = signed.select("doc_id", "content").distinct()
    found = known.join(roots, "content", "left").select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id"))
    sizes = stored(found.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size")), "class-sizes")
    sized = found.join(sizes, "class_id", "left")
    return sized.select("doc_id", "class_id", F.coalesce("class_size", F.lit(1)).alias("class_size"), F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)).alias("kept"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one document per class, with their own columns."""
    gone = near_classes(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
