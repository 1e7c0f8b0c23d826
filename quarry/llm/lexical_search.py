"""Ranked lexical search with K2-treaps over grids of terms and documents.

Documents are indexed range by range.  A range's grid has a row for each term and a
column for each document, and a point's impact says how much the term counts in
that document.  The treap is a quadtree over the grid without its empty cells; each
cell knows the largest impact inside.  A query follows the rows of all its terms
down together, always in the document ranges whose summed maxima promise most, and
stops when no range can still beat the best documents found.

A term's weight, a document's length factor and the scores are whole numbers, so
ranks do not depend on how the documents are spread over tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.words import word_chunks
from quarry.session import checkpointed, read_table

BEST = 10
#: A document range ends after so many documents, or so many points.
RANGE_DOCUMENTS, RANGE_POINTS = 1 << 14, 2_000_000
#: Text of queries that one pass over the documents serves.
BLOCK_CHARS = 2_000_000
#: Document ranges opened at once in a search.
OPENED = 512
IMPACT_SCALE = 1_000_000_000

#: Letters, digits and every byte of a non-ASCII character belong to terms.
_TERM_BYTES = np.zeros(256, bool)
_TERM_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_NO_ID = np.iinfo(np.int64).max


def term_hashes(texts: pa.Array):
    """``(first row, bounds, hashes)`` of the terms for each part of a text column, A-Z read as a-z."""
    for chunk in word_chunks(texts, word_bytes=_TERM_BYTES):
        yield chunk.first_row, chunk.bounds, chunk.hashes(fold_case=True)


@dataclass
class Queries:
    """The terms of some queries, sorted by hash, and the place of each term among the rows of a grid.

    ``rows`` holds each query's rows, and ``weights`` belongs to rows.
    """

    terms: np.ndarray
    place: np.ndarray
    rows: list[np.ndarray]
    weights: np.ndarray
    documents: int = 0
    occurrences: int = 0

    @classmethod
    def of(cls, texts: list[str | None]) -> Queries:
        """Queries without weights, their terms in order of hash."""
        own = [np.zeros(0, np.uint64)] * len(texts)
        for first, bounds, hashes in term_hashes(pa.array(texts, pa.string())):
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                own[first + i] = np.unique(hashes[a:b])
        terms = np.unique(np.concatenate(own)) if own else np.zeros(0, np.uint64)
        return cls(terms, np.arange(len(terms)), [np.searchsorted(terms, o) for o in own], np.zeros(len(terms), np.int64))

    def by_frequency(self, held: dict[int, int], documents: int, occurrences: int) -> Queries:
        """Number the terms from rare to common, so that cells of rare terms stay empty, and weigh them."""
        counts = np.array([held.get(i, 0) for i in range(len(self.terms))], np.int64)
        order = np.argsort(counts, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in counts[order].tolist()]
        return Queries(self.terms, place, [place[r] for r in self.rows], np.array(weights, np.int64), documents,
                       occurrences)


def corpus_counts(docs: DataFrame, queries: Queries) -> tuple[dict[int, int], int, int]:
    """How many documents hold each query term; how many hold any term; and occurrences of all terms."""
    known = docs.sparkSession.sparkContext.broadcast(queries.terms)

    def count(batches):
        held, documents, occurrences = np.zeros(len(known.value) + 1, np.int64), 0, 0
        for batch in batches:
            for _, bounds, hashes in term_hashes(batch.column(0)):
                rows, terms, _ = _points(bounds, hashes, known.value)
                held += np.bincount(terms, minlength=len(held))
                documents += int((np.diff(bounds) > 0).sum())
                occurrences += len(hashes)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([some, [-1, -2]])),
                                          pa.array(np.concatenate([held[some], [documents, occurrences]]))],
                                         ["term", "n"])

    counts = {r.term: r.n for r in docs.select("text").mapInArrow(count, "term long, n long")
              .groupBy("term").agg(F.sum("n").alias("n")).collect()}
    known.destroy()
    return counts, counts.pop(-1, 0), counts.pop(-2, 0)


def _points(bounds: np.ndarray, hashes: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, term number, occurrences)`` of the known terms in each row of a part."""
    if not len(terms) or not len(hashes):
        return (np.zeros(0, np.int64),) * 3
    at = np.searchsorted(terms, hashes)
    at[at == len(terms)] = 0
    hit = np.flatnonzero(terms[at] == hashes)
    row = np.searchsorted(bounds, hit, "right") - 1
    pair, times = np.unique(row * len(terms) + at[hit], return_counts=True)
    return pair // len(terms), pair % len(terms), times


def _spread_bits(x: np.ndarray) -> np.ndarray:
    """The low 32 bits with a zero before each, for codes that take bits from row and column in turn."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(mask)
    return x


class Treap:
    """Non-empty quadtree cells of a grid, with the largest impact in each.

    ``below[4 * cell + quadrant]`` is the cell in that quadrant.  Cell 0 stands for
    every empty one, and cell 1 is the root.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> None:
        self.height = max(int(max(rows.max(), columns.max())).bit_length(), 1)
        code = _spread_bits(rows) << np.uint64(1) | _spread_bits(columns)
        order = np.argsort(code)
        code, best = code[order], impacts[order]
        maxima, links = [best], []
        for _ in range(self.height):
            above = code >> np.uint64(2)
            first = np.flatnonzero(np.concatenate([[True], above[1:] != above[:-1]]))
            parent = np.repeat(np.arange(len(first)), np.diff(first, append=len(code)))
            links.append(4 * parent + (code & np.uint64(3)).astype(np.int64))
            best = np.maximum.reduceat(best, first)
            code = above[first]
            maxima.append(best)
        self.impact = np.concatenate([[0], *maxima[::-1]])
        starts = 1 + np.cumsum([0, *map(len, maxima[::-1])])
        self.below = np.zeros(4 * starts[-2], np.int32)
        for at, link in zip(range(self.height), links[::-1]):
            self.below[4 * starts[at] + link] = np.arange(starts[at + 1], starts[at + 2])

    def search(self, rows: np.ndarray, weights: np.ndarray, ids: np.ndarray, found: list[tuple[int, int]],
               best: int = BEST) -> list[tuple[int, int]]:
        """The ``best`` pairs (-score, id) among ``found`` and this grid; ``ids`` ascend with the columns."""
        level = np.full(1, self.height)
        column = np.zeros(1, np.int64)
        cells = np.ones((1, len(rows)), np.int32)
        bound = self.impact[cells] @ weights
        while len(bound):
            if len(found) == best:  # a range that only ties needs a smaller id
                score, last = -found[-1][0], found[-1][1]
                open_ = (bound > score) | (bound == score) & (ids[column << level] < last)
                level, column, cells, bound = level[open_], column[open_], cells[open_], bound[open_]
                if not len(bound):
                    break
            if len(bound) > OPENED:
                top = np.argpartition(bound, len(bound) - OPENED)
                rest, top = top[:-OPENED], top[-OPENED:]
            else:
                rest, top = np.zeros(0, np.int64), np.arange(len(bound))
            down = level[top] - 1
            quadrant = 4 * cells[top] + 2 * (rows >> down[:, None] & 1)
            new_cells = self.below[np.concatenate([quadrant, quadrant + 1])]
            new_column = np.concatenate([2 * column[top], 2 * column[top] + 1])
            new_level = np.concatenate([down, down])
            new_bound = self.impact[new_cells] @ weights
            some = new_bound > 0
            done = some & (new_level == 0)
            if done.any():
                found = sorted(found + list(zip((-new_bound[done]).tolist(), ids[new_column[done]].tolist())))[:best]
            some &= new_level > 0
            level, column = np.concatenate([level[rest], new_level[some]]), np.concatenate([column[rest], new_column[some]])
            cells, bound = np.concatenate([cells[rest], new_cells[some]]), np.concatenate([bound[rest], new_bound[some]])
        return found


def impacts(times: np.ndarray, lengths: np.ndarray, documents: int, occurrences: int) -> np.ndarray:
    """Saturating term frequency, less in documents longer than the average."""
    length, place = np.unique(lengths, return_inverse=True)
    factor = np.array([10 + 90 * n * documents // occurrences for n in length.tolist()], np.int64)[place]
    return IMPACT_SCALE * times // (1000 * times + 8 * factor)


def _ranges(batches, queries: Queries):
    """``(ids, rows, columns, impacts)`` of each range of documents, columns by ascending id."""
    ids, parts, size, points = [], [], 0, 0

    def closed():
        all_ids = np.concatenate(ids)
        order = np.argsort(all_ids, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        rows, columns, values = (np.concatenate(p) for p in zip(*parts))
        return all_ids[order], rows, place[columns], values

    for batch in batches:
        own = batch.column(0).fill_null(_NO_ID).to_numpy()
        for first, bounds, hashes in term_hashes(batch.column(1)):
            row, term, times = _points(bounds, hashes, queries.terms)
            ids.append(own[first: first + len(bounds) - 1])
            parts.append((queries.place[term], row + size,
                          impacts(times, np.diff(bounds)[row], queries.documents, queries.occurrences)))
            size, points = size + len(bounds) - 1, points + len(row)
            if size >= RANGE_DOCUMENTS or points >= RANGE_POINTS:
                if points:
                    yield closed()
                ids, parts, size, points = [], [], 0, 0
    if points:
        yield closed()


def _search_block(docs: DataFrame, items: list[tuple], best: int) -> DataFrame:
    """``(item, doc_id, score)``: for each place in ``items(item_id, text)``, the best documents of each task."""
    queries = Queries.of([text for _, text in items])
    queries = docs.sparkSession.sparkContext.broadcast(queries.by_frequency(*corpus_counts(docs, queries)))

    def search(batches):
        known = queries.value
        found: list[list[tuple[int, int]]] = [[] for _ in known.rows]
        for ids, rows, columns, values in _ranges(batches, known):
            treap = Treap(rows, columns, values)
            for item, own in enumerate(known.rows):
                if len(own):
                    found[item] = treap.search(own, known.weights[own], ids, found[item], best)
        rows = [(item, None if doc == _NO_ID else doc, -score) for item, top in enumerate(found) for score, doc in top]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(
            (pa.int32(), pa.int64(), pa.int64()))], ["item", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "item int, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``best`` documents for every row of ``items(item_id, text, ...)``.

    Only scores above 0 count; equal ones rank by ``doc_id``, a null one last.  Null
    and empty texts match nothing, and repeated rows are ranked one by one.  Items are
    read in blocks of about ``BLOCK_CHARS`` of text, each with its own pass over ``docs``.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text")
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 1) // BLOCK_CHARS)
    out = None
    for block in range(blocks):
        own = [tuple(r) for r in items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]
        first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = _search_block(docs, own, best).withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= best)
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(own)],
                                      items.select(F.lit(0).alias("item"), "item_id").schema)
        ranked = checkpointed(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
        out = ranked if out is None else out.union(ranked)
    return out


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that fit each benchmark item best by its terms."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
