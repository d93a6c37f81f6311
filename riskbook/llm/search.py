"""Ranked lexical search over all documents, with score bounds for terms and for pairs of terms."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbook.llm.storage import SharedTables

#: Documents that one index covers, and query texts (by characters) that are searched for together.
INDEX_DOCS, BLOCK_CHARS = 20_000, 2_000_000
#: ASCII characters that separate terms, and A-Z to lower case.
_SEPARATORS = [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
_FOLD = {c: " " for c in _SEPARATORS} | {c: chr(c + 32) for c in range(0x41, 0x5B)}


def terms_of(text: str | None) -> list[str]:
    """Terms of a text in order: runs of ASCII letters and digits and of any other characters beyond ASCII."""
    return [t for t in (text or "").translate(_FOLD).split(" ") if t]


def length_norms(lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """A document's length against the average one: 10 for none, 100 for an average one."""
    return 100 - 90 + (90 * lengths * documents) // max(total, 1)


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class PairBoundIndex:
    """An inverted index of some documents that finds the best ones for a query without scoring all.

    ``postings`` has, for each term, the places of its documents and what it adds to
    their scores.  A term's bound is its highest such impact.  For pairs of terms, the
    documents that hold both are intersected once, and the highest impact of the two
    together is stored: less than both bounds where no document is the best for both.
    """

    def __init__(self, documents: int, postings: dict[int, tuple[np.ndarray, np.ndarray]]):
        self.documents, self.postings = documents, postings
        self.bounds = {t: int(impacts.max()) for t, (_, impacts) in postings.items()}
        self.pairs: dict[tuple[int, int], int] = {}

    def pair_bound(self, a: int, b: int) -> int:
        """The most that two terms add to any document."""
        key = (min(a, b), max(a, b))
        if key not in self.pairs:
            (one, first), (other, second) = self.postings[a], self.postings[b]
            if len(one) > len(other):
                one, first, other, second = other, second, one, first
            at = np.minimum(np.searchsorted(other, one), len(other) - 1)
            together = np.where(other[at] == one, first + second[at], 0)
            self.pairs[key] = max(int(together.max()), self.bounds[a], self.bounds[b])
        return self.pairs[key]

    def prefix_bounds(self, terms: list[int]) -> list[int]:
        """For each number of leading terms, the least bound on what they add together.

        Each term counts by itself or together with its neighbour, whichever is tighter.
        """
        bounds = [0]
        for k, term in enumerate(terms):
            least = bounds[-1] + self.bounds[term]
            if k:
                least = min(least, bounds[k - 1] + self.pair_bound(terms[k - 1], term))
            bounds.append(least)
        return bounds

    def best(self, query: list[int], count: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all documents that may be among the best ``count``, ties included.

        Terms are taken by falling bound.  Once those that are left cannot lift a new
        document to the ``count``-th best score so far, only documents already met are
        looked up, and those that can no longer reach it are dropped.
        """
        terms = sorted((t for t in query if t in self.postings), key=lambda t: (self.bounds[t], t))
        rest = self.prefix_bounds(terms)
        scores, met = np.zeros(self.documents, np.int64), None
        for k in range(len(terms) - 1, -1, -1):
            places, impacts = self.postings[terms[k]]
            if met is None:
                scores[places] += impacts
            else:
                at = np.searchsorted(places, met)
                held = (at < len(places)) & (places[np.minimum(at, len(places) - 1)] == met)
                scores[met[held]] += impacts[at[held]]
            known = scores if met is None else scores[met]
            if len(known) > count:
                floor = np.partition(known, len(known) - count)[len(known) - count]
                if met is not None:
                    met = met[known + rest[k] >= floor]
                elif rest[k] < floor:
                    met = np.flatnonzero(known + rest[k] >= floor)
        met = np.arange(self.documents) if met is None else met
        return met[scores[met] > 0], scores[met][scores[met] > 0]


def index_documents(batch: dict, weights: np.ndarray, documents: int, total: int) -> PairBoundIndex:
    """An index of documents given as ``length``, ``terms`` and ``counts`` lists."""
    sizes = np.array([len(t) for t in batch["terms"]])
    place = np.repeat(np.arange(len(sizes)), sizes)
    term = np.concatenate([np.asarray(t, np.int64) for t in batch["terms"]])
    count = np.concatenate([np.asarray(c, np.int64) for c in batch["counts"]])
    norm = length_norms(np.asarray(batch["length"], np.int64), documents, total)[place]
    impact = weights[term] * ((1_000_000_000 * count) // (1000 * count + 8 * norm))
    order = np.lexsort((place, term))
    starts = np.flatnonzero(np.diff(term[order], prepend=-1))
    postings = {
        int(term[order[a]]): (place[order[a:b]], impact[order[a:b]]) for a, b in zip(starts, [*starts[1:], len(order)])
    }
    return PairBoundIndex(len(sizes), postings)


def query_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """The query rows with their distinct terms, in blocks of limited size."""
    block, chars = [], 0
    for row in items.select(id_col, text_col).toLocalIterator():
        block.append((row[0], sorted(set(terms_of(row[1])))))
        chars += len(row[1] or "")
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def search(docs: DataFrame, items: DataFrame, count: int = 10, doc_id: str = "doc_id", item_id: str = "item_id") -> DataFrame:
    """The ``count`` documents with the highest scores above 0 for every item, ranked from 1.

    Both tables have a ``text``.  Returns ``item_id``, ``rank``, ``doc_id`` and ``score``;
    equal scores go by ascending ``doc_id``, null first.  Scores are sums over an item's
    different terms: the rarer the term, the more often it stands in the document and the
    shorter the document, the higher.  Null and empty texts have no terms, and items
    without one, or an empty table, find nothing.  Each repeated row is a document, or an
    item, of its own.

    Items are searched for in blocks.  For each, the documents' counts of its terms are
    stored once; then :data:`INDEX_DOCS` documents at a time get an index in the task
    that reads them, and only their best ones are shuffled.
    """
    tables = SharedTables(docs.sparkSession)
    kind = dict(docs.dtypes)[doc_id]
    found = None
    for block in query_blocks(items, item_id, "text"):
        part = tables.write(_search_block(docs.select(F.col(doc_id).alias("doc"), "text"), kind, block, count, tables))
        names = docs.sparkSession.createDataFrame([(i, b[0]) for i, b in enumerate(block)], f"item int, item_id {dict(items.dtypes)[item_id]}")
        part = part.join(names, "item").select(F.col("item_id").alias(item_id), "rank", F.col("doc").alias(doc_id), "score")
        found = part if found is None else found.union(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], f"{item_id} {dict(items.dtypes)[item_id]}, rank int, {doc_id} {kind}, score long")
    return found


def _search_block(docs: DataFrame, kind: str, block: list[tuple], count: int, tables: SharedTables) -> DataFrame:
    numbers = {t: k for k, t in enumerate(sorted({t for _, terms in block for t in terms}))}
    queries = [[numbers[t] for t in terms] for _, terms in block]

    def occurrences(batches):
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column("text").to_pylist():
                words = terms_of(text)
                held = {numbers[t]: n for t, n in Counter(words).items() if t in numbers}
                lengths.append(len(words))
                terms.append(list(held))
                counts.append(list(held.values()))
            columns = [batch.column("doc"), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "length", "terms", "counts"])

    held = tables.write(docs.mapInArrow(occurrences, f"doc {kind}, length long, terms array<int>, counts array<int>"))
    totals = held.agg(F.count_if(F.col("length") > 0).alias("documents"), F.sum("length").alias("total")).first()
    documents, total = totals.documents, totals.total or 0
    weights = np.zeros(max(len(numbers), 1), np.int64)
    # One row per term of this block.
    for row in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[row.term] = term_weight(documents, row["count"])

    def find(batches):
        waiting = {"doc": [], "length": [], "terms": [], "counts": []}

        def results():
            index = index_documents(waiting, weights, documents, total)
            ids = pa.concat_arrays(waiting["doc"])
            for item, query in enumerate(queries):
                places, scores = index.best(query, count)
                columns = [pa.array(np.full(len(places), item, np.int32)), ids.take(pa.array(places)), pa.array(scores)]
                hits = pa.RecordBatch.from_arrays(columns, ["item", "doc", "score"])
                order = pc.sort_indices(hits, [("score", "descending"), ("doc", "ascending")], null_placement="at_start")
                yield hits.take(order[:count])

        for batch in batches:
            waiting["doc"].append(batch.column("doc"))
            for name in ("length", "terms", "counts"):
                waiting[name].extend(batch.column(name).to_numpy(zero_copy_only=False))
            if len(waiting["length"]) >= INDEX_DOCS:
                yield from results()
                waiting = {name: [] for name in waiting}
        if waiting["length"]:
            yield from results()

    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc("doc"))
    candidates = held.where(F.size("terms") > 0).mapInArrow(find, f"item int, doc {kind}, score long")
    return candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
