"""Groups of documents whose sets of word 5-grams have a Jaccard similarity of 0.75 or more.

An exact set-similarity join in the size-aware, heavy-light manner:

1. Equal sets are one class; only its smallest document goes on.
2. Shingles are ordered from rare to common by a count sketch of fixed size over
   all documents. Two similar sets share at least ``r`` of the rarest
   ``n - ceil(0.75 n) + r`` shingles of each (n: a set's size). Small sets
   therefore list all pairs (r = 2) of these shingles, which hardly anything
   else shares; large sets list each one (r = 1). The size at which that changes
   has the least estimated cost. An error of the sketch costs time, never a link.
3. All documents under one listed key meet at the key's smallest document. Each
   such meeting is cut into blocks if it is large. Short parity bit strings first
   rule out sets that cannot be similar to any other there; for the rest, a scan of
   inverted lists counts exact overlaps and passes on a spanning forest of the links.
   So no pair is ever a row, whatever the size of a group of copies.
4. The forests' connected components are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.components import smallest_reachable
from arrears.llm.staging import match_ids, staged
from arrears.llm.words import hash_shingles, hash_words, mix, text_groups

WIDTH = 5
PERCENT = 75
HASH_BITS = 52  # leaves 12 bits of a sort key for the texts of a group
SKETCH_CELLS = 1 << 24
SKETCH_PART = 1 << 20
RANK_BITS = 8
BLOCK = 512
SHARED_KEY_COST = 20  # of comparing two sets, against one more key
LARGEST_SMALL = 64


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct shingle hashes, text number) sorted by both, of at most 4096 texts; short texts are one shingle."""
    words, text, _, _ = hash_words(data, offsets)
    length = np.bincount(text, minlength=len(offsets) - 1)
    runs = [hash_shingles(words, text, WIDTH)]
    for width in range(1, WIDTH):
        if (length == width).any():
            run, of = hash_shingles(words, text, width)
            runs.append((run[length[of] == width], of[length[of] == width]))
    hashes, of = (np.concatenate(x) for x in zip(*runs))
    keys = np.unique(of.astype(np.uint64) << np.uint64(HASH_BITS) | hashes >> np.uint64(64 - HASH_BITS))
    return keys & np.uint64((1 << HASH_BITS) - 1), (keys >> np.uint64(HASH_BITS)).astype(np.int64)


def _set_groups(batches: Iterator[pa.RecordBatch]):
    """(doc_ids, hashes, text numbers, set sizes) for groups of neighbouring rows of (doc_id, text)."""
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            rows = batch.slice(start, 4096)
            for row, end, data, offsets in text_groups(rows.column(1)):
                hashes, of = shingle_sets(data, offsets)
                yield rows.column(0)[row:end], hashes, of, np.bincount(of, minlength=end - row)


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document with its set's size and fingerprint; at the end the task's part of the count sketch."""
    names = ["doc_id", "n", "print_a", "print_b", "part", "counts"]
    sketch, total = np.zeros(SKETCH_CELLS, np.uint32), 0
    for ids, hashes, of, n in _set_groups(batches):
        np.add.at(sketch, (hashes % SKETCH_CELLS).astype(np.int64), 1)
        total += len(hashes)
        starts, full, prints = np.cumsum(n) - n, n > 0, []
        for salt in (0x5BD1E995, 0x27D4EB2F165667C5):
            value = np.zeros(len(n), np.uint64)
            if full.any():
                value[full] = np.add.reduceat(mix(hashes + np.uint64(salt)), starts[full])
            prints.append(pa.array(value.view(np.int64)))
        yield pa.RecordBatch.from_arrays([ids, pa.array(n), *prints, pa.nulls(len(n), pa.int32()),
                                          pa.nulls(len(n), pa.binary())], names)
    if total:
        none = pa.nulls(1, pa.int64())
        for part, counts in enumerate(sketch.reshape(-1, SKETCH_PART)):
            cells = np.flatnonzero(counts).astype(np.uint32)
            # Cell numbers and counts if few cells are used, else one byte for each cell.
            sparse = 5 * len(cells) < SKETCH_PART
            data = np.minimum(counts[cells] if sparse else counts, 255).astype(np.uint8).tobytes()
            yield pa.RecordBatch.from_arrays([none, none, none, none, pa.array([part], pa.int32()), pa.array(
                [cells.tobytes() + data if sparse else data], pa.binary())], names)


def rank_cells(counts: np.ndarray, mean: float) -> np.ndarray:
    """Ranks from 0 to 255 that rise with the count: evenly around the mean, then by its logarithm."""
    noise = np.sqrt(mean)
    steps = np.maximum(0, (counts - max(0.0, mean - 4 * noise)) / max(1.0, noise / 8))
    return np.minimum(255, np.where(steps < 128, steps, 128 + 8 * np.log2(np.maximum(steps, 128) / 128))).astype(np.uint8)


def _rank_parts(mean: float):
    """Add up the tasks' counts of one part of the sketch and rank its cells."""

    def rank(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SKETCH_PART, np.uint32)
        for batch in batches:
            for value in batch.column("counts"):
                data = np.frombuffer(value.as_buffer(), np.uint8)
                if len(data) == SKETCH_PART:
                    total += data
                else:
                    cells = len(data) // 5
                    total[data[:4 * cells].view(np.uint32)] += data[4 * cells:]
        above = np.maximum(0, total - mean - 4 * np.sqrt(mean) - 1).sum()
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([above]), pa.array(
            [rank_cells(total, mean).tobytes()], pa.binary())], ["part", "above", "ranks"])

    return rank


def prefix_length(n: np.ndarray, shared: int) -> np.ndarray:
    """How many of a set's first elements hold ``shared`` in common with any similar set, in a common order."""
    return np.where(n >= shared, n - -(-PERCENT * n // 100) + shared, 0)


def small_set_limit(sizes: dict[int, int], shared_share: float) -> int:
    """The largest size for which pairs of shingles cost less than single ones.

    ``sizes`` counts the sets by size; ``shared_share`` is the share of shingles
    that stand in several sets. Sets a little above the limit or below it list
    single shingles too, so that small and large sets meet.
    """
    def cost(limit: int) -> float:
        total = 0.0
        for n, sets in sizes.items():
            p = int(prefix_length(np.array(n), 1))
            if 2 <= n <= limit:
                total += sets * p * (p + 1) / 2 * (1 + SHARED_KEY_COST * shared_share**2)
            if n > PERCENT * limit / 100:
                total += sets * p * (1 + SHARED_KEY_COST * shared_share)
        return total

    return min(range(LARGEST_SMALL + 1), key=cost)


def _keys(rank: np.ndarray, limit: int):
    """Rows (key, doc_id): the shingles, or pairs of them, under which documents look for similar ones."""
    below = np.uint64(HASH_BITS - RANK_BITS)

    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, hashes, of, n in _set_groups(batches):
            # With the rank before the hash, one sort puts each set's rare shingles first.
            ranks = rank[(hashes % SKETCH_CELLS).astype(np.int64)].astype(np.uint64)
            order = np.sort(of.astype(np.uint64) << np.uint64(HASH_BITS) | ranks << below
                            | hashes >> np.uint64(RANK_BITS)) & np.uint64((1 << HASH_BITS) - 1)
            place = np.arange(len(order)) - (np.cumsum(n) - n)[of]
            size = n[of]
            single = (place < prefix_length(size, 1)) & (size > PERCENT * limit / 100) & (size > 1)
            keys, owners = [order[single]], [of[single]]
            length = np.where(size <= limit, prefix_length(size, 2), 0)
            for gap in range(1, int(length.max(initial=0))):
                first = np.flatnonzero(place + gap < length)
                keys.append(mix(mix(order[first]) + order[first + gap]))
                owners.append(of[first])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)),
                                              ids.take(pa.array(np.concatenate(owners)))], ["key", "doc_id"])

    return list_keys


def parity_bits(hashes: np.ndarray) -> bytes:
    """One bit for each cell that holds an odd number of the set's shingles; two cells or more per shingle."""
    cells = 1 << max(6, int(2 * len(hashes) - 1).bit_length())
    odd = np.bincount((hashes % cells).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _pack_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, hashes, _, n in _set_groups(batches):
        sets = np.split(hashes, np.cumsum(n)[:-1])
        yield pa.RecordBatch.from_arrays([ids, pa.array(n), pa.array([parity_bits(s) for s in sets], pa.binary()), pa.array(
            [s.tobytes() for s in sets], pa.binary())], ["doc_id", "n", "bits", "shingles"])


def possible_partners(n: np.ndarray, bits: list[bytes], side: np.ndarray) -> np.ndarray:
    """Whether each set may be similar to another one, on the other side if there are two.

    Sets that differ in d shingles differ in at most d parity bits, so bits that
    differ too much rule a pair out; a similar pair is never ruled out.
    """
    may, across = np.zeros(len(n), bool), side.min() != side.max()
    by_length: dict[int, list[int]] = {}
    for i, value in enumerate(bits):
        by_length.setdefault(len(value), []).append(i)
    tables = {k: (np.array(v), np.frombuffer(b"".join(bits[i] for i in v), np.uint64).reshape(len(v), -1)) for k, v in by_length.items()}
    for length, (rows, table) in tables.items():
        against = [(rows, table)]
        if 2 * length in tables:  # similar sizes are at most one step apart; a longer table folds onto a shorter one
            others, longer = tables[2 * length]
            half = longer.shape[1] // 2
            against.append((others, longer[:, :half] ^ longer[:, half:]))
        for others, other in against:
            for x, own in zip(rows, table):
                differ = np.bitwise_count(other ^ own).sum(1, dtype=np.int64)
                close = (100 + PERCENT) * differ <= (100 - PERCENT) * (n[others] + n[x])
                close &= (side[others] != side[x]) if across else (others != x)
                if close.any():
                    may[x] = True
                    may[others[close]] = True
    return may


def _possible_rows(rows: pa.Table) -> pa.Table:
    may = possible_partners(rows["n"].to_numpy(), [b.as_py() for b in rows["bits"]], rows["side"].to_numpy())
    return rows.filter(pa.array(may)).select(["meeting", "low", "high", "doc_id", "side"])


def similar_forest(sets: list[np.ndarray], side: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect whatever the sets' similarities connect, found by scanning inverted lists.

    If ``side`` holds two values, only sets on different sides are compared.
    """
    n = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), n)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    lists, members = shingles[order], owner[order]
    opens = np.flatnonzero(np.append(True, lists[1:] != lists[:-1]))
    length = np.diff(np.append(opens, len(lists)))
    of_list = np.repeat(np.arange(len(opens)), length)
    shared = length[of_list] > 1
    by_set = np.argsort(members[shared], kind="stable")
    own_lists = np.split(of_list[shared][by_set], np.cumsum(np.bincount(members[shared], minlength=len(sets)))[:-1])
    group, links = np.arange(len(sets)), []
    across = side.min() != side.max()
    for x, own in enumerate(own_lists):
        if not x or PERCENT * n[x] > 100 * len(own):
            continue
        size = length[own]
        places = np.repeat(opens[own] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        common = np.bincount(members[places], minlength=len(sets))[:x]
        close = 100 * common >= PERCENT * (n[x] + n[:x] - common)
        if across:
            close &= side[:x] != side[x]
        near = np.flatnonzero(close)
        groups, first = np.unique(group[near], return_index=True)
        for g, y in zip(groups, near[first]):
            if g != group[x]:
                links.append((x, int(y)))
                group[group == g] = group[x]
    return links


def _link_block(rows: pa.Table) -> pa.Table:
    """Links within one block of (doc_id, side, shingles)."""
    ids = rows["doc_id"].to_numpy()
    found = similar_forest([np.frombuffer(s.as_buffer(), np.uint64) for s in rows["shingles"]], rows["side"].to_numpy())
    return pa.table({"a": pa.array([int(ids[x]) for x, _ in found], pa.int64()),
                     "b": pa.array([int(ids[y]) for _, y in found], pa.int64())})


def near_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row.

    ``component_id`` is the smallest doc_id that links reach, a document's own
    included. Words are lower-cased (A-Z) runs without ASCII white space. A text
    of one to four words is one shingle; a null text or one without words has
    none and links to nothing. Rows that share a doc_id are one document in
    links; rows without a doc_id keep none. Other columns are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    profile = staged(rows.mapInArrow(
        _profile, "doc_id long, n long, print_a long, print_b long, part int, counts binary"), "near-copy-profile")
    sets = profile.where("part is null").select("doc_id", "n", "print_a", "print_b")
    total = sets.agg(F.sum("n")).first()[0] or 0
    rank, above = np.zeros(SKETCH_CELLS, np.uint8), 0.0
    for part in profile.where("part is not null").select("part", "counts").groupBy("part").applyInArrow(
            _rank_parts(total / SKETCH_CELLS), "part int, above double, ranks binary").toLocalIterator():
        rank[part.part * SKETCH_PART:(part.part + 1) * SKETCH_PART] = np.frombuffer(part.ranks, np.uint8)
        above += part.above
    sizes = {r.n: r["count"] for r in sets.where(F.col("n").between(2, 2 * LARGEST_SMALL)).groupBy("n").count().collect()}
    limit = small_set_limit(sizes, above / max(1, total))

    classes = sets.where("n > 0").groupBy("print_a", "print_b", "n").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows"))
    copies = staged(sets.join(classes.where("rows > 1"), ["print_a", "print_b", "n"]).where("doc_id <> first")
                    .select("doc_id", "first"), "near-copy-classes")

    shared_rank = spark.sparkContext.broadcast(rank)
    keys = staged(rows.where("doc_id is not null").mapInArrow(
        lambda batches: _keys(shared_rank.value, limit)(batches), "key long, doc_id long"), "near-copy-keys")
    centres = keys.groupBy("key").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last")).where("centre < last")
    meetings = staged(keys.join(centres, "key").where("doc_id <> centre").select("centre", "doc_id").distinct()
                      .join(copies.select("doc_id"), "doc_id", "left_anti"), "near-copy-meetings")

    # Only sets of similar size can be similar, so a meeting needs two sizes close enough.
    by_id = sets.groupBy("doc_id").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    sized = meetings.join(by_id, "doc_id").join(by_id.select(
        F.col("doc_id").alias("centre"), F.col("least").alias("centre_least"), F.col("most").alias("centre_most")), "centre")
    fits = (100 * F.col("most") >= PERCENT * F.col("centre_least")) & (100 * F.col("centre_most") >= PERCENT * F.col("least"))
    sizes = sized.groupBy("centre").agg((F.count("*") + 1).alias("members"), F.max(fits).alias("fits")) \
        .where("members > 2 or fits").drop("fits")
    meetings = meetings.join(sizes.select("centre"), "centre", "left_semi")
    members = meetings.select("centre", "doc_id").union(sizes.select("centre", "centre")).join(sizes, "centre")
    total = members.count()
    shingles = staged(match_ids(rows, members, "left_semi").mapInArrow(_pack_sets, "doc_id long, n long, bits binary, shingles binary"),
                      "near-copy-sets")

    # Small meetings share a block; a large one is cut into blocks, each of which meets itself and every other.
    cuts = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), cuts).cast("int")
    blocks = members.withColumns({"cuts": cuts, "own": own}).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))) \
        .select("doc_id", F.when(F.col("cuts") > 1, F.col("centre")).otherwise(
            -1 - F.pmod(F.xxhash64("centre"), F.lit(1 + total // BLOCK))).alias("meeting"),
            F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
            F.col("own").alias("side")).distinct()
    block = ["meeting", "low", "high"]
    possible = staged(blocks.join(shingles.select("doc_id", "n", "bits"), "doc_id").groupBy(*block).applyInArrow(
        _possible_rows, "meeting long, low int, high int, doc_id long, side int").distinct(), "near-copy-blocks")
    links = possible.join(shingles.select("doc_id", "shingles"), "doc_id").select(*block, "doc_id", "side", "shingles") \
        .groupBy(*block).applyInArrow(_link_block, "a long, b long")

    component = smallest_reachable(links.union(copies.select("doc_id", "first")))
    return sets.join(component, sets["doc_id"] == component["node"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
