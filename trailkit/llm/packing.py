"""Pack tokenised documents into training sequences of a fixed capacity.

Few sequences are needed when their fill patterns fit the lengths at hand. The pattern mix is
a configuration linear program over the histogram of lengths: cover every length's count with
as few patterns as possible. Multiplicative weights solve it, where a knapsack over the
current weights (dynamic programming) proposes each pattern. Its rounded solution places most
pieces, and best fit places the rest. The program sees the histogram alone, which has at most
``capacity`` entries whatever the size of the corpus; Spark tokenises, ranks and places rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailkit.llm.common import stored
from trailkit.llm.tokens import token_ids

PIECES = "doc_id {id}, piece int, start long, length long, ids_crc32 long, task int, task_rank long"
#: How fast a length loses weight as it is placed.
RATE = 0.3


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut those over ``capacity`` ids.

    The first piece of a long document takes the odd rest and all others are full. NULL texts
    count as empty: one piece with the end id alone. ``task`` and ``task_rank`` number the
    pieces of one length within the task that read them.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        ranks = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows, piece, start, length, crc, rank = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(token_ids(tokenizer, text.as_py() or ""), np.uint32(end_id))
                n = len(ids)
                at, k = 0, 0
                while at < n:
                    size = (n - 1) % capacity + 1 if k == 0 else capacity
                    rows.append(row), piece.append(k), start.append(at), length.append(size)
                    crc.append(zlib.crc32(ids[at : at + size]))
                    rank.append(ranks[size])
                    ranks[size] += 1
                    at, k = at + size, k + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length, crc)),
                 pa.array(np.full(len(rows), task, np.int32)), pa.array(rank, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "task_rank"])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES.format(id=kind))


def fill_table(price: np.ndarray) -> np.ndarray:
    """For each room, the first length to take so that the room is worth most (0: leave one).

    The unbounded knapsack over all lengths; ``price[l]`` is the worth of a piece of length l.
    """
    capacity = len(price) - 1
    best, first = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        worth = best[room - 1 :: -1][:room] + price[1 : room + 1]
        k = int(worth.argmax())
        best[room] = max(worth[k], best[room - 1])
        first[room] = k + 1 if worth[k] > best[room - 1] else 0
    return first


def solve(counts: np.ndarray) -> dict[tuple[int, ...], float]:
    """Patterns and how often to use each, so that exactly ``counts`` pieces are placed.

    Each step prices the lengths by their weight, lets the knapsack propose the pattern that
    is worth most, and uses it until one of its lengths is placed in full. A length's weight
    falls exponentially with the share of it that is placed, so all shrink together and
    partners for the long pieces last to the end.
    """
    left, use = counts.astype(float), {}
    while len(lengths := np.flatnonzero(left >= 0.5)):
        price = np.zeros(len(counts))
        # slightly more than its length: rather one long piece than several short ones
        price[lengths] = lengths**1.1 * np.exp(RATE * left[lengths] / counts[lengths])
        first, pattern, room = fill_table(price), [], len(counts) - 1
        while room > 0:
            if take := int(first[room]):
                pattern.append(take)
            room -= take or 1
        need = np.bincount(pattern, minlength=len(counts))
        has = np.flatnonzero(need)
        times = (left[has] / need[has]).min()
        left[has] -= need[has] * times
        use[tuple(pattern)] = use.get(tuple(pattern), 0.0) + times
    return use


def best_fit(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Place the pieces, longest first, where they leave the least room.

    Equal sequences are handled together, so the work follows the number of lengths.
    """
    capacity = len(counts) - 1
    by_room: list[dict[tuple[int, ...], int]] = [{} for _ in range(capacity + 1)]

    def add(pattern: tuple[int, ...], room: int, times: int) -> None:
        if times:
            by_room[room][pattern] = by_room[room].get(pattern, 0) + times

    for length in np.flatnonzero(counts)[::-1].tolist():
        left, room = int(counts[length]), length
        while left and room < capacity:
            if not by_room[room]:
                room += 1
                continue
            pattern, times = by_room[room].popitem()
            each = min(room // length, left)
            used = min(times, left // each)
            add(pattern, room, times - used)
            add(pattern + (length,) * each, room - each * length, used)
            left -= used * each
        each = capacity // length
        add((length,) * each, capacity - each * length, left // each)
        if rest := left % each:
            add((length,) * rest, capacity - rest * length, 1)
    return [x for group in by_room for x in group.items()]


def choose_patterns(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns with whole numbers of uses that hold exactly ``counts[l]`` pieces of length l."""
    left, chosen = counts.astype(np.int64), []
    for pattern, times in solve(counts).items():
        need = np.bincount(pattern, minlength=len(counts))
        has = np.flatnonzero(need)
        times = min(int(times), int((left[has] // need[has]).min()))
        if times > 0:
            chosen.append((pattern, times))
            left = left - need * times
    return chosen + best_fit(left)


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give each piece of ``cut_pieces`` its ``sequence_id`` and ``offset``.

    Sequences are filled without gaps from offset 0. An empty table gives an empty table.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces, "pieces")
    per_task = stored(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in per_task.groupBy("length").agg(F.sum("n")).collect():  # at most ``capacity`` rows
        counts[length] = n

    slots, sequence, taken = [], 0, np.zeros(capacity + 1, np.int64)
    for pattern, times in choose_patterns(counts):
        offset = 0
        for length in pattern:
            slots.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    slots.sort()
    plan = np.array(slots, np.int64).reshape(-1, 4)
    shared = spark.sparkContext.broadcast((plan[:, 0] << 48 | plan[:, 1], plan))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd

        keys, plan = shared.value
        at = np.searchsorted(keys, length.to_numpy() << 48 | rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": plan[at, 2] + rank.to_numpy() - plan[at, 1], "offset": plan[at, 3]})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = per_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    return (pieces.join(first, ["task", "length"])
            .withColumn("place", place("length", F.col("first") + F.col("task_rank")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))
