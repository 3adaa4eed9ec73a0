"""Near-duplicate texts by SimHash fingerprints within a Hamming distance.

A fingerprint's bits are cut into segments, and each segment's number of set bits is one
coordinate of a point. Two fingerprints that differ in d bits lie at a Manhattan distance of
at most d, so a range join over the points finds every pair. The grid for that join: the
segments fall into ``groups``, and if the distance is at most d, all but d groups agree in
every coordinate. A cell is one choice of such groups with their coordinates, and pairs that
meet in a cell are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkit.llm.common import in_block_pairs, packed, stored, unpacked
from trailkit.llm.components import components

SEED = 42
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Cells of up to this many fingerprints are compared pair by pair, larger ones by search.
SMALL_CELL = 32
#: Fingerprints of one cell that a task holds at once.
CELL_LIMIT = 500_000
#: Shingles whose hashes are summed at once, at most 65535 so that 16-bit counters suffice.
RUN = 60_000


def shingle_hashes(text: str, shingle: int) -> np.ndarray:
    """The XXH64 of every run of ``shingle`` words; of the whole sequence if it is shorter."""
    from xxhash import xxh64_intdigest

    found = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not found:
        return np.empty(0, np.uint64)
    if len(found) <= shingle:
        return np.array([xxh64_intdigest(b" ".join(found), SEED)], np.uint64)
    joined = b" ".join(found)
    size = np.fromiter(map(len, found), np.int64, len(found))
    end = np.cumsum(size + 1) - 1
    start = (end - size).tolist()
    spans = zip(start, end[shingle - 1 :].tolist())
    return np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, len(found) - shingle + 1)


def majority(hashes: list[np.ndarray]) -> np.ndarray:
    """For each array, the bits that are set in over half of its hashes."""
    size = np.array([len(h) for h in hashes], np.int64)
    runs = -(-size // RUN)
    owner = np.repeat(np.arange(len(hashes)), runs)
    if not len(owner):
        return np.zeros(len(hashes), np.uint64)
    flat = np.concatenate(hashes)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    start = np.repeat(np.cumsum(size) - size, runs) + step * RUN
    total = np.zeros((len(hashes), 64), np.int64)
    lanes = np.uint64(0x0001000100010001)
    for bit in range(16):
        sums = np.add.reduceat((flat >> np.uint64(bit)) & lanes, start)
        for lane in range(4):
            np.add.at(total[:, bit + 16 * lane], owner, ((sums >> np.uint64(16 * lane)) & np.uint64(0xFFFF)).astype(np.int64))
    bits = 2 * total > size[:, None]
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprint(text: Column, shingle: int) -> Column:
    """The 64-bit SimHash of a text as a long. NULL and blank texts give 0."""

    @F.pandas_udf("long")
    def simhash(texts):
        import pandas as pd

        out, waiting, held = [], [], 0
        for text in texts:
            waiting.append(shingle_hashes(text or "", shingle))
            held += len(waiting[-1])
            if held > 1_000_000:
                out.append(majority(waiting))
                waiting, held = [], 0
        if waiting:
            out.append(majority(waiting))
        return pd.Series(np.concatenate(out).view(np.int64) if out else np.empty(0, np.int64))

    return simhash(text)


def groups_for(fingerprints: int, distance: int) -> int:
    """Groups of segments so that a cell holds some tens of unrelated fingerprints at most."""
    for groups in range(distance + 2, 16):
        if fingerprints < 32 * 2 ** (1.41 * 32 * (groups - distance) / groups):
            break
    return groups


def cells(prints: DataFrame, distance: int, groups: int) -> DataFrame:
    """One row for each grid cell that a fingerprint ``fp`` falls into: ``choice``, ``cell``, ``fp``."""
    # 32 segments of two bits; each pair of bits becomes its number of set bits: 0, 1 or 2
    odd = F.lit(0x5555555555555555)
    left, right = F.shiftrightunsigned("fp", 1).bitwiseAND(odd), F.col("fp").bitwiseAND(odd)
    counts = F.shiftleft(left.bitwiseAND(right), 1).bitwiseOR(left.bitwiseXOR(right))
    edges = [round(32 * g / groups) for g in range(groups + 1)]
    masks = [(1 << 2 * b) - (1 << 2 * a) for a, b in zip(edges, edges[1:])]
    kept = [sum(c) for c in combinations(masks, groups - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in kept]
    choices = F.array(*(F.col("counts").bitwiseAND(F.lit(m)) for m in signed))
    return prints.select("fp", counts.alias("counts")).select("fp", F.posexplode(choices).alias("choice", "cell"))


def links_in_cell(prints: np.ndarray, distance: int) -> list[np.ndarray]:
    """Links that connect all fingerprints of a cell that links within the distance connect.

    Searches outwards from one fingerprint at a time among those not reached yet, so a dense
    group costs a few passes and gives one link for each member, not one for each pair.
    """
    found, left = [], prints
    while len(left) > 1:
        start, left = left[0], left[1:]
        frontier = [start]
        while frontier and len(left):
            near = np.bitwise_count(left ^ frontier.pop()) <= distance
            if near.any():
                reached, left = left[near], left[~near]
                found.append(np.stack([reached, np.full(len(reached), start)]))
                frontier.extend(reached)
    return found


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints ``fp`` at most ``distance`` bits apart.

    Enough links to connect whatever is connected; not every pair of a dense group.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def answer(rows: pa.Table) -> pa.RecordBatch:
            key = np.stack([rows[c].to_numpy() for c in ("choice", "cell", "part_a", "part_b")])
            prints = rows["fp"].to_numpy().view(np.uint64)
            starts = np.flatnonzero(np.r_[True, (key[:, 1:] != key[:, :-1]).any(axis=0)])
            sizes = np.diff(np.r_[starts, len(prints)])
            found = []
            for at, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
                found += links_in_cell(prints[at : at + size], distance)
            left = np.repeat(np.where(sizes > SMALL_CELL, 0, sizes), sizes) - (np.arange(len(prints)) - np.repeat(starts, sizes))
            for step in range(1, SMALL_CELL):
                first = np.flatnonzero(left > step)
                if not len(first):
                    break
                a, b = prints[first], prints[first + step]
                near = np.bitwise_count(a ^ b) <= distance
                found.append(np.stack([a[near], b[near]]))
            links = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.empty((2, 0), np.uint64)
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in np.ascontiguousarray(links)], names=["a", "b"])

        for batch in batches:
            held.append(batch)
            rows = pa.Table.from_batches(held)
            if len(rows) < 200_000:
                continue
            last = np.stack([rows[c].to_numpy() for c in ("choice", "cell", "part_a", "part_b")])
            whole = np.flatnonzero((last != last[:, -1:]).any(axis=0))  # the last cell may go on
            if len(whole):
                cut = int(whole[-1]) + 1
                yield answer(rows.slice(0, cut))
                held = rows.slice(cut).to_batches()
        if sum(map(len, held)):
            yield answer(pa.Table.from_batches(held))

    prints = stored(prints, "fingerprints")
    found = cells(prints, distance, groups_for(prints.count(), distance))
    keys = ["choice", "cell"]
    parts = in_block_pairs(found, keys, F.col("fp"), CELL_LIMIT)
    keys += ["part_a", "part_b"]
    return parts.repartition(*keys).sortWithinPartitions(*keys, "fp").mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group the rows of ``docs`` (columns ``doc_id``, ``text``) by near-equal text.

    Fingerprints at most ``distance`` bits apart are linked. Returns, for each row, ``doc_id``,
    ``fingerprint`` (hexadecimal), ``component_id`` (the smallest ``doc_id`` that links reach,
    NULL if none has one), ``text_key`` (a hash of the text) and ``first`` (true for the
    component's smallest ``doc_id`` and text key, so for one text of each group). NULL and blank
    texts share fingerprint 0. An empty table gives an empty table.
    """
    key = F.xxhash64("text")
    marked = stored(docs.select("doc_id", key.alias("text_key"), fingerprint(F.col("text"), shingle).alias("fp")), "simhash")
    head = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    prints = stored(marked.groupBy("fp").agg(F.min(head).alias("head")), "distinct-fingerprints")
    member = components(near_links(prints.select("fp"), distance)).withColumnRenamed("node", "fp")
    named = prints.join(member, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    heads = named.groupBy("component").agg(F.min("head").alias("least"))
    ids = named.join(heads, "component").select("fp", "least")
    return (marked.withColumn("own", head).join(ids, "fp")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                    F.col("least.doc_id").alias("component_id"), "text_key",
                    F.col("own").eqNullSafe(F.col("least")).alias("first")))


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Keep one document of each group of near duplicates, with all its columns."""
    kept = (near_duplicates(docs, shingle, distance).where("first")
            .select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")).distinct())
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("text") == F.col("kept_key"))
    return unpacked(packed(docs).join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"]), docs.columns)
