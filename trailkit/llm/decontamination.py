"""Find benchmark items inside documents, however long the documents are.

An item counts as found if a document holds at least ``threshold`` of its distinct word
shingles. Similarity of whole sets is no help when one side is far larger, so the search goes
by containment: items are partitioned by size, and each keeps its smallest shingle hashes (a
MinHash sketch), just so many that a document which holds enough of the item must hold one of
them. Documents are streamed past the sketches, and each item they touch is verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkit.llm.common import packed, stored, unpacked
from trailkit.llm.rolling import BLOCK, Substrings, mix

#: Text of items (bytes) sent to the executors at once; larger sets take more passes.
ITEM_BYTES = 32 << 20
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
BLANK = np.array([c == 32 or 9 <= c <= 13 for c in range(256)])


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word of a text, in order; letters A-Z count as lower case."""
    data = LOWER[np.frombuffer(text, np.uint8)]
    blank = BLANK[data]
    start = np.flatnonzero(~blank & np.r_[True, blank[:-1]])
    end = np.flatnonzero(~blank & np.r_[blank[1:], True]) + 1
    found, row = [], 0
    while row < len(start):  # in blocks, so that the running sums of long texts stay short
        to = max(row + 1, int(np.searchsorted(end, start[row] + BLOCK, "right")))
        at = start[row]
        found.append(Substrings(data[at : end[to - 1]]).at(start[row:to] - at, end[row:to] - at))
        row = to
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashes of all runs of ``size`` words, sorted."""
    n = len(words) - size + 1
    if size < 1 or n < 1:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = mix(total + words[k : k + n])
    return np.unique(total)


def sketches(items: list[tuple[int, str]], shingle: int, threshold: float) -> dict[int, tuple]:
    """By shingle size: the sketches' hashes, the item of each, and every item's shingles."""
    by_size: dict[int, tuple[list, list, dict]] = {}
    for place, text in items:
        words = word_hashes(text.encode("utf-8", "surrogatepass"))
        size = min(shingle, len(words))
        if not size:
            continue
        own = shingles(words, size)
        spare = len(own) - max(1, int(np.ceil(threshold * len(own) - 1e-9)))
        hashes, places, full = by_size.setdefault(size, ([], [], {}))
        hashes.append(own[: spare + 1])
        places.append(np.full(spare + 1, place))
        full[place] = own
    found = {}
    for size, (hashes, places, full) in by_size.items():
        order = np.argsort(flat := np.concatenate(hashes), kind="stable")
        found[size] = flat[order], np.concatenate(places)[order], full
    return found


def find_items(docs: DataFrame, items: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Returns ``doc_id``,
    ``item_id``, ``shared`` (the item's shingles found in the document) and ``containment``.
    Items of fewer words than a shingle must occur whole. NULL and blank texts match nothing.
    """
    ids = [f"{name} {table.schema[name].dataType.simpleString()}" for table, name in ((docs, "doc_id"), (items, "item_id"))]
    items = stored(items.where("text is not null").select("item_id", "text"), "benchmark-items")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // ITEM_BYTES)
    found = docs.sparkSession.createDataFrame([], ", ".join([*ids, "shared long, containment double"]))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()  # about ITEM_BYTES
        sent = docs.sparkSession.sparkContext.broadcast(
            (sketches(list(enumerate(r.text for r in rows)), shingle, threshold), [r.item_id for r in rows]))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            by_size, names = sent.value
            for batch in batches:
                out = []
                for row, text in enumerate(batch.column(1)):
                    words = word_hashes(text.as_buffer() or b"") if text.is_valid else ()
                    for size, (hashes, places, full) in by_size.items():
                        own = shingles(words, size)
                        if not len(own):
                            continue
                        at = np.minimum(np.searchsorted(own, hashes), len(own) - 1)
                        for place in np.unique(places[own[at] == hashes]).tolist():
                            item = full[place]
                            at_item = np.minimum(np.searchsorted(own, item), len(own) - 1)
                            shared = int((own[at_item] == item).sum())
                            if shared >= threshold * len(item) - 1e-9:
                                out.append((row, names[place], shared, shared / len(item)))
                row, item, shared, share = zip(*out) if out else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), pa.array(item, kind), pa.array(shared, pa.int64()), pa.array(share, pa.float64())],
                    names=["doc_id", "item_id", "shared", "containment"])

        from pyspark.sql.pandas.types import to_arrow_type

        kind = to_arrow_type(items.schema["item_id"].dataType)
        found = found.unionAll(docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, found.schema))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """Keep the documents that contain no benchmark item, with all their columns.

    Rows are told apart by ``doc_id`` and text, so equal ids with other texts stay.
    """
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("key")).alias("doc_id"), "text")
    found = find_items(keyed, items, shingle, threshold).select("doc_id.*").distinct().toDF("found_id", "found_key")
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.xxhash64("text") == F.col("found_key"))
    return unpacked(packed(docs).join(found, same, "left_anti"), docs.columns)
