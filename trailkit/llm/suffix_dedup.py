"""Remove long strings that occur more than once in a corpus, byte by byte.

A byte goes if it lies in a string of ``length`` bytes that starts anywhere else too. To find
those strings, suffixes are sorted in buckets, one bucket at a time, so that no task holds
more than a bucket:

1. A cover sample marks some positions of every text. It is chosen by content (the smallest
   hash of ``GRAM`` bytes in each window), so two equal strings of ``length`` bytes always have
   a sampled position at the same place within them. The sampled hash names the bucket.
2. The run of suffixes that share a sampled position is ranked as a whole by its content. Runs
   of equal rank repeat in full, however long the tie, without a look at their bytes.
3. Only runs whose bucket holds different ranks, or that repeat within themselves as periodic
   texts do, are read again, and their suffixes are sorted to ``length`` bytes within the bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkit.llm.common import in_block_pairs, stored
from trailkit.llm.rolling import BLOCK, Substrings, mix

#: Bytes whose hash decides which positions are sampled.
GRAM = 32
#: Longest run of suffixes under one sampled position; periodic texts would make endless ones.
MOST_STARTS = 512
#: Runs of one bucket that a task sorts at once (under 1 KB each).
BUCKET_LIMIT = 20_000
KEY = ["key_a", "key_b"]


def repeat_within(hashes: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Whether each run of ``count`` starts from ``start`` holds two equal ``hashes``."""
    found = np.zeros(len(start), bool)
    ranked = np.sort(hashes)
    if (ranked[1:] == ranked[:-1]).any():  # rare, and much faster to rule out than to locate
        owner = np.repeat(np.arange(len(start)), count)
        order = np.lexsort((owner, hashes))
        same = (hashes[order[1:]] == hashes[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
        found[owner[order[1:][same]]] = True
    return found


def sampled_runs(data: np.ndarray, length: int) -> list[np.ndarray]:
    """Runs of starts of ``length``-byte strings that share a sampled position.

    Returns the runs' first starts, numbers of starts, sampled hashes and content hashes, and
    whether a string occurs twice within the run.
    """
    found = []
    for at in range(0, max(len(data) - length + 1, 0), BLOCK):
        block = Substrings(data[at : at + BLOCK + length - 1])
        least = block.every(GRAM)
        width, step = length - GRAM + 1, 1
        while 2 * step <= width:  # least[i] is the smallest of step hashes from i
            least, step = np.minimum(least[:-step], least[step:]), 2 * step
        if width > step:
            least = np.minimum(least[: step - width], least[width - step :])
        cuts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        size = np.diff(np.r_[cuts, len(least)])
        parts = -(-size // MOST_STARTS)
        step = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * MOST_STARTS
        start = np.repeat(cuts, parts) + step
        count = np.minimum(np.repeat(size, parts) - step, MOST_STARTS)
        content = mix(block.at(start, start + count + length - 1) + count.astype(np.uint64))
        found.append((start + at, count, least[start].view(np.int64), content.view(np.int64),
                      repeat_within(block.every(length), start, count)))
    return [np.concatenate(x) for x in zip(*found)]


def find_runs(docs: DataFrame, length: int) -> DataFrame:
    """The sampled runs of every text, keyed by the row's ``key_a`` and ``key_b``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(2)):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                if len(data) >= length:
                    found.append(sampled_runs(data, length))
                    rows.append(np.full(len(found[-1][0]), row))
            if rows:
                take = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(take), batch.column(1).take(take), *(pa.array(np.concatenate(x)) for x in zip(*found))],
                    names=[*KEY, "start", "starts", "bucket", "content", "periodic"])

    return docs.select(*KEY, F.col("text").cast("binary")).mapInArrow(
        run, "key_a long, key_b int, start long, starts long, bucket long, content long, periodic boolean")


def read_runs(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The bytes of each of ``runs``, read from the text it lies in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inner = batch.column(1)
            runs, rows = inner.flatten(), np.repeat(np.arange(len(batch)), np.diff(inner.offsets.to_numpy()))
            start, starts = runs.field(0).to_numpy().tolist(), runs.field(1).to_numpy().tolist()
            texts = [memoryview(t.as_buffer()) for t in batch.column(0)]
            data = [bytes(texts[r][s : s + n + length - 1]) for r, s, n in zip(rows.tolist(), start, starts)]
            yield pa.RecordBatch.from_arrays([runs.field(2), runs.field(3), runs.field(4), pa.array(data, pa.binary())],
                                             names=["bucket", "content", "copies", "data"])

    wanted = runs.groupBy(*KEY).agg(F.collect_list(F.struct("start", "starts", "bucket", "content", "copies")).alias("runs"))
    return (docs.select(*KEY, F.col("text").cast("binary").alias("text")).join(wanted.hint("shuffle_hash"), KEY)
            .select("text", "runs").mapInArrow(run, "bucket long, content long, copies long, data binary"))


def sort_buckets(runs: DataFrame, length: int) -> DataFrame:
    """Sort the suffixes of each bucket to ``length`` bytes; return those that occur twice.

    One row for each stretch of repeated starts in a run: ``first`` (from the run's first
    start) and ``repeated`` (how many).
    """

    def answer(rows: pa.Table) -> pa.RecordBatch:
        data = rows["data"].combine_chunks()
        data = data.chunk(0) if isinstance(data, pa.ChunkedArray) else data
        edge = np.frombuffer(data.buffers()[1], np.int32)[data.offset : data.offset + len(data) + 1].astype(np.int64)
        flat = np.frombuffer(data.buffers()[2], np.uint8)
        count = np.diff(edge) - length + 1
        hashes = []
        row = 0
        while row < len(count):  # in blocks of rows, so that the running sums stay short
            to = max(row + 1, int(np.searchsorted(edge, edge[row] + BLOCK, "right")) - 1)
            every = Substrings(flat[edge[row] : edge[to]]).every(length)
            own = count[row:to]
            place = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
            hashes.append(every[np.repeat(edge[row:to] - edge[row], own) + place])
            row = to
        owner = np.repeat(np.arange(len(count)), count)
        # a run of a split bucket comes with each of its parts and must not match itself
        part = mix((rows["part_a"].to_numpy() + (rows["part_b"].to_numpy().astype(np.int64) << 32)).astype(np.uint64))
        suffix = np.concatenate(hashes) + part[owner]
        order = np.argsort(suffix)
        ranked = suffix[order]
        same = ranked[1:] == ranked[:-1]
        twice = np.zeros(len(suffix), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        place = np.arange(len(suffix)) - np.repeat(np.cumsum(count) - count, count)
        begins = twice & np.r_[True, ~twice[:-1] | (owner[1:] != owner[:-1])]
        ends = twice & np.r_[~twice[1:] | (owner[1:] != owner[:-1]), True]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends)
        take = pa.array(owner[first])
        return pa.RecordBatch.from_arrays(
            [rows["bucket"].combine_chunks().take(take), rows["content"].combine_chunks().take(take),
             pa.array(place[first]), pa.array(last - first + 1)], names=["bucket", "content", "first", "repeated"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            rows = pa.Table.from_batches(held)
            if len(rows) < BUCKET_LIMIT:
                continue
            keys = np.stack([rows[c].to_numpy() for c in ("bucket", "part_a", "part_b")])
            whole = np.flatnonzero((keys != keys[:, -1:]).any(axis=0))  # the last bucket may go on
            if len(whole):
                cut = int(whole[-1]) + 1
                yield answer(rows.slice(0, cut).combine_chunks())
                held = rows.slice(cut).to_batches()
        if sum(map(len, held)):
            yield answer(pa.Table.from_batches(held).combine_chunks())

    keys = ["bucket", "part_a", "part_b"]
    parts = in_block_pairs(runs, ["bucket"], F.col("content"), BUCKET_LIMIT)
    return (parts.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(run, "bucket long, content long, first long, repeated long"))


def repeated_starts(docs: DataFrame, length: int) -> DataFrame:
    """Stretches of starts (``start``, ``starts``) whose ``length`` bytes occur elsewhere too."""
    runs = stored(find_runs(docs, length), "suffix-runs")
    buckets = (runs.groupBy("bucket").agg(F.count("*").alias("n"), F.min("content").alias("least"), F.max("content").alias("most"),
                                          F.max("periodic").alias("periodic"))
               .where("n > 1 or periodic").select("bucket", F.expr("n = 1 or least <> most").alias("mixed")))
    shared = stored(runs.drop("periodic").join(buckets, "bucket"), "shared-runs")
    mixed = shared.where("mixed")
    one = F.min(F.struct(*KEY, "start", "starts")).alias("one")
    ranks = stored(mixed.groupBy("bucket", "content").agg(F.count("*").alias("copies"), one)
                   .select("bucket", "content", "copies", "one.*"), "run-ranks")
    parts = sort_buckets(read_runs(docs, ranks, length), length).distinct()
    whole = ranks.where("copies > 1").select("bucket", "content", F.lit(0).cast("long").alias("first"), F.col("starts").alias("repeated"))
    found = (mixed.join(whole.unionByName(parts), ["bucket", "content"])
             .select(*KEY, (F.col("start") + F.col("first")).alias("start"), F.col("repeated").alias("starts")))
    return shared.where("not mixed").select(*KEY, "start", "starts").unionByName(found)


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut from each text all bytes that lie in a ``length``-byte string found elsewhere too.

    ``docs`` has ``doc_id`` and ``text``; NULL texts count as empty. Matches never cross
    documents, may overlap, and are judged on the texts as given: every copy goes, the first
    included. Returns ``doc_id``, ``n_bytes``, ``spans`` (removed ranges of bytes, ends
    excluded) and ``kept`` (what is left, as bytes, as a cut may split a character).
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # rows that are equal in both columns share a key, and rightly so: their strings repeat
    keyed = keyed.withColumns({"key_a": F.xxhash64("doc_id", "text"), "key_b": F.hash("text", "doc_id")})
    stretches = repeated_starts(keyed, length).groupBy(*KEY).agg(F.collect_set(F.struct("start", "starts")).alias("found"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept, size = [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                data = memoryview(text.as_buffer() or b"")
                size.append(len(data))
                own, at, parts = [], 0, []
                if found.is_valid:
                    runs = found.values
                    start = runs.field(0).to_numpy()
                    order = np.argsort(start)
                    start, end = start[order], (start + runs.field(1).to_numpy() + length - 1)[order]
                    reach = np.maximum.accumulate(end)
                    new = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]])
                    own = list(zip(start[new].tolist(), reach[np.r_[new[1:] - 1, len(start) - 1]].tolist()))
                for a, b in own:
                    parts.append(data[at:a])
                    at = b
                parts.append(data[at:])
                spans.append([{"start": a, "end": b} for a, b in own])
                kept.append(b"".join(parts))
            kinds = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(spans, kinds), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"])

    return (keyed.join(stretches.hint("shuffle_hash"), KEY, "left").select("doc_id", F.col("text").cast("binary"), "found")
            .mapInArrow(cut, f"doc_id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"))
