"""Ranked lexical search of a corpus for a set of query texts.

Documents are scored by how often they hold the query's words, rare words counting most. The
corpus is scanned once: each document is reduced to the query words it holds. Blocks of documents
are then searched term by term, the rarest first. While the words still to come could lift a new
document into the best ``k``, every document with the current word gets an accumulator; after that,
only documents that have one are updated, so their scores stay exact.

Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A to Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailkit.llm.common import stored

#: Bytes with their lower case, and a space for each sign that separates terms.
TERM_BYTES = bytes(
    c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
#: Bytes of query texts that are sent to every task at a time.
QUERY_BYTES = 16 << 20
SCALE = 1_000_000_000


def terms(text: bytes | None) -> list[bytes]:
    return text.translate(TERM_BYTES).split() if text else []


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For each document ``doc_id``, its ``n`` terms and, of those in ``vocabulary``, ``term`` numbers and ``tf``."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            total, held, places = [], [], []
            for text in batch.column(1):
                found = terms(text.as_py())
                total.append(len(found))
                own = [p for p in map(known.get, found) if p is not None]
                places += own
                held.append(len(own))
            # equal (row, place) pairs become one posting with its count
            row = np.repeat(np.arange(len(held)), held)
            pair, tf = np.unique(row * len(known) + np.array(places, np.int64), return_counts=True)
            edges = np.searchsorted(pair, np.arange(len(held) + 1) * len(known)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(edges, pa.array(v.astype(np.int32))) for v in (pair % max(1, len(known)), tf)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total, pa.int64()), *lists], names=["doc_id", "n", "term", "tf"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("binary"))
    return texts.mapInArrow(run, f"doc_id {kind}, n long, term array<int>, tf array<int>")


class Block:
    """Postings of some documents, ready for search: per term the documents and what it adds for weight 1."""

    def __init__(self, n: np.ndarray, size: np.ndarray, term: np.ndarray, tf: np.ndarray, n_docs: int, n_terms: int, vocabulary: int):
        self.size = len(n)
        doc = np.repeat(np.arange(self.size), size)
        length = 75 + (25 * n.astype(np.int64) * n_docs) // max(1, n_terms)
        gain = SCALE * tf.astype(np.int64) // (1000 * tf.astype(np.int64) + 12 * length[doc])
        order = np.argsort(term, kind="stable")
        self.doc, self.gain = doc[order], gain[order]
        self.edge = np.searchsorted(term[order], np.arange(vocabulary + 1))
        held = self.edge[1:] > self.edge[:-1]
        self.most = np.zeros(vocabulary, np.int64)
        if len(term):
            self.most[held] = np.maximum.reduceat(self.gain, self.edge[:-1][held])

    def search(self, query: np.ndarray, weight: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that can be among the best ``k``, with their scores.

        ``query`` names the terms, rarest first, and ``weight`` what each counts. ``least`` is a score that
        ``k`` documents elsewhere reach. Documents with lower bounds equal to the ``k``-th score stay in.
        """
        bound = weight * self.most[query]
        rest = np.r_[np.cumsum(bound[::-1])[::-1], 0]
        score = np.zeros(self.size, np.int64)
        open_, held = True, np.empty(0, np.int64)
        for at, (term, w) in enumerate(zip(query, weight)):
            if not bound[at]:
                continue
            if open_ and rest[at] < least:
                open_, held = False, np.flatnonzero(score)
            part = slice(self.edge[term], self.edge[term + 1])
            doc, gain = self.doc[part], self.gain[part]
            if not open_:
                if not len(held):
                    break
                known = score[doc] > 0
                doc, gain = doc[known], gain[known]
            score[doc] += w * gain
            if open_ and rest[at + 1]:
                partial = score[score > 0]
                if len(partial) >= k:
                    least = max(least, int(np.partition(partial, len(partial) - k)[len(partial) - k]))
        found = np.flatnonzero(score) if open_ else held
        return found, score[found]


def search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring documents for each query.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; other columns are ignored.
    With N documents that hold a term, L terms in all of them, n terms in a document and df documents with a
    term, a term of weight ``floor(1000 ln((2N + 2) / (2 df + 1)))`` that occurs tf times adds the weight times
    ``10^9 tf div (1000 tf + 12 (75 + 25 n N div L))``, for each time the query holds it.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; scores above 0 only, equal ones by
    ascending ``doc_id`` (NULL first). NULL and blank texts hold no term. Rows of ``queries`` equal in both
    columns are one query, rows of ``docs`` are documents each. Queries are sent to the tasks in blocks of
    about ``QUERY_BYTES``, and each block scans the corpus once.
    """
    spark = docs.sparkSession
    queries = stored(queries.where("text is not null").select("item_id", "text").distinct(), "queries")
    blocks = -(-(queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES)
    kinds = [table.schema[name].dataType.simpleString() for table, name in ((queries, "item_id"), (docs, "doc_id"))]
    found = spark.createDataFrame([], "item_id {}, rank int, doc_id {}, score long".format(*kinds))
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()  # about QUERY_BYTES
        found = found.unionAll(_search_block(docs, [(r.item_id, terms(r.text.encode())) for r in rows], k, found.schema))
    return found


def _search_block(docs: DataFrame, queries: list[tuple[object, list[bytes]]], k: int, schema) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_type

    vocabulary: dict[bytes, int] = {}
    for _, words in queries:
        for word in words:
            vocabulary.setdefault(word, len(vocabulary))
    counted = stored(count_terms(docs, vocabulary), "query-terms")
    n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, df in counted.select(F.explode("term").alias("term")).groupBy("term").count().collect():  # the vocabulary
        holding[term] = df
    value = np.floor(1000 * np.log((2.0 * n_docs + 2) / (2.0 * holding + 1))).astype(np.int64)
    plans = []
    for _, words in queries:
        own, times = np.unique(np.array([vocabulary[w] for w in words], np.int64), return_counts=True)
        order = np.argsort(holding[own], kind="stable")
        plans.append((own[order], (value[own] * times)[order]))
    sent = docs.sparkSession.sparkContext.broadcast((plans, [name for name, _ in queries]))
    size = len(vocabulary)
    id_type = to_arrow_type(schema["item_id"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans, names = sent.value
        best = [np.empty(0, np.int64)] * len(plans)  # the k best scores so far
        for batch in batches:
            term, tf = batch.column(2), batch.column(3)
            block = Block(batch.column(1).to_numpy(), np.diff(term.offsets.to_numpy()), term.flatten().to_numpy(),
                          tf.flatten().to_numpy(), n_docs, n_terms, size)
            query, row, score = [], [], []
            for at, (own, weight) in enumerate(plans):
                known = best[at]
                doc, reached = block.search(own, weight, k, int(known[-1]) if len(known) == k else 0)
                best[at] = np.sort(np.r_[known, reached])[::-1][:k]
                keep = reached >= (best[at][-1] if len(best[at]) == k else 1)
                query.append(np.full(int(keep.sum()), at))
                row.append(doc[keep])
                score.append(reached[keep])
            at, row = np.concatenate([*query, np.empty(0, np.int64)]).astype(np.int64), np.concatenate([*row, np.empty(0, np.int64)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(at), pa.array([names[q] for q in at.tolist()], id_type),
                 batch.column(0).take(pa.array(row, pa.int64())), pa.array(np.concatenate([*score, np.empty(0, np.int64)]), pa.int64())],
                names=["query", "item_id", "doc_id", "score"])

    kinds = [schema[c].dataType.simpleString() for c in ("item_id", "doc_id")]
    scored = counted.where("n > 0").mapInArrow(run, "query long, item_id {}, doc_id {}, score long".format(*kinds))
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return scored.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
