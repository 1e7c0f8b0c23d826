"""Benchmark passages in training documents, found by greedy string tiling.

Tiling covers a benchmark item with the longest matches to a document, each word
used once, in any order.  So an item is found even when its sentences were moved
around.  Word runs that item and document share (seeds) pick the pairs to tile.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import window_hashes, word_chunks
from quarry.session import read_table

#: Shortest run of words that counts as a match.
SHORTEST_TILE = 5
#: Part of an item's words that tiles must cover.
COVERAGE = 0.6
#: Length at which the search for matches starts.
FIRST_LENGTH = 20
#: Benchmark text that is sent to the workers at once; a larger benchmark takes several passes.
BLOCK_BYTES = 16_000_000


def _scan(doc: np.ndarray, item: np.ndarray, free_doc: np.ndarray, free_item: np.ndarray, size: int):
    """Maximal matches of at least ``size`` unmarked words, by the Karp-Rabin hashes of all runs of that size."""
    places = defaultdict(list)
    open_doc = np.convolve(free_doc, np.ones(size, int), "valid") == size
    open_item = np.convolve(free_item, np.ones(size, int), "valid") == size
    hashes, wanted = window_hashes(doc, size), window_hashes(item, size)
    for at in np.flatnonzero(open_doc & np.isin(hashes, wanted)).tolist():
        places[int(hashes[at])].append(at)
    found = []
    for j in np.flatnonzero(open_item).tolist():
        for i in places.get(int(wanted[j]), ()):
            if i and j and free_doc[i - 1] and free_item[j - 1] and doc[i - 1] == item[j - 1]:
                continue  # part of the match that starts one word earlier
            length = size
            while (i + length < len(doc) and j + length < len(item) and free_doc[i + length]
                   and free_item[j + length] and doc[i + length] == item[j + length]):
                length += 1
            found.append((length, i, j))
    return found


def string_tiles(doc: np.ndarray, item: np.ndarray, shortest: int = SHORTEST_TILE) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(length, place in doc, place in item)`` of two sequences of word hashes.

    The longest match is marked first, so that its words are not used again.  The
    search length halves from ``FIRST_LENGTH`` and rises when a far longer match shows up.
    """
    free_doc, free_item = np.ones(len(doc), bool), np.ones(len(item), bool)
    tiles, size = [], max(shortest, min(FIRST_LENGTH, len(doc), len(item)))
    while size <= min(len(doc), len(item)):
        found = _scan(doc, item, free_doc, free_item, size)
        longest = max(found, default=(0,))[0]
        if longest > 2 * size:
            size = longest
            continue
        waiting = [(-length, i, j) for length, i, j in found]
        heapify(waiting)
        while waiting:
            length, i, j = heappop(waiting)
            free = free_doc[i: i - length] & free_item[j: j - length]
            if free.all():
                free_doc[i: i - length] = free_item[j: j - length] = False
                tiles.append((-length, i, j))
                continue
            edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]])))
            for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):  # what is left of it waits for its turn
                if b - a >= size:
                    heappush(waiting, (a - b, i + a, j + a))
        if size == shortest:
            break
        size = max(shortest, size // 2)
    return tiles


class _Benchmark:
    """Word hashes of some benchmark items and an index of their runs of ``shortest`` words."""

    def __init__(self, rows, shortest: int) -> None:
        self.ids, self.items, seeds, owners = [], [], [], []
        for chunk in word_chunks(pa.array([row.text for row in rows], pa.string()), part_unspaced=True):
            words = chunk.hashes(plain=True)
            for row, (start, stop) in enumerate(zip(chunk.bounds[:-1], chunk.bounds[1:])):
                grams = window_hashes(words[start:stop], shortest)
                seeds.append(grams)
                owners.append(np.full(len(grams), len(self.items)))
                self.ids.append(rows[chunk.first_row + row].item_id)
                self.items.append(words[start:stop])
        seeds, owners = np.concatenate(seeds), np.concatenate(owners)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owners = seeds[order], owners[order]

    def candidates(self, grams: np.ndarray, shortest: int, coverage: float) -> list[int]:
        """Items whose runs in ``grams`` could cover enough of them."""
        grams = np.unique(grams)
        low, high = np.searchsorted(self.seeds, grams), np.searchsorted(self.seeds, grams, "right")
        shared = np.zeros(len(self.items), np.int64)
        for a, b in zip(low[high > low], high[high > low]):
            np.add.at(shared, self.owners[a:b], 1)
        return [i for i in np.flatnonzero(shared).tolist()
                if shared[i] * shortest >= coverage * len(self.items[i])]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE,
                    shortest: int = SHORTEST_TILE) -> DataFrame:
    """``(doc_id, item_id, coverage, n_tiles, longest_tile)`` for each document that holds a benchmark item.

    ``coverage`` is the part of the item's words that lie in tiles.  Words match
    regardless of A-Z case and of ASCII punctuation at their end; in scripts written
    without spaces, each character counts as a word.  Items with fewer
    than ``shortest`` words, null ones included, are too short to tell and match
    nothing; a null text holds nothing.  Repeated rows each give rows of their own.
    """
    schema = "doc_id long, item_id long, coverage double, n_tiles int, longest_tile int"
    items = benchmark.select(F.col("item_id").cast("long"), "text").filter("text is not null")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_leaks_of(docs, items.filter(block == b).collect(), coverage, shortest, schema) for b in range(blocks)]
    return reduce(DataFrame.union, found)


def _leaks_of(docs: DataFrame, rows: list, coverage: float, shortest: int, schema: str) -> DataFrame:
    if not rows:
        return docs.sparkSession.createDataFrame([], schema)
    known = docs.sparkSession.sparkContext.broadcast(_Benchmark(rows, shortest))

    def tile(batches):
        bench = known.value
        for batch in batches:
            out = []
            for chunk in word_chunks(batch.column(1), part_unspaced=True):
                words = chunk.hashes(plain=True)
                grams = window_hashes(words, shortest)
                near = np.searchsorted(bench.seeds, grams).clip(max=max(len(bench.seeds) - 1, 0))
                hits = np.flatnonzero(bench.seeds[near] == grams) if len(bench.seeds) else np.zeros(0, int)
                for row in np.unique(np.searchsorted(chunk.bounds, hits, "right") - 1).tolist():
                    start, stop = chunk.bounds[row], chunk.bounds[row + 1]
                    own = grams[start: max(start, stop - shortest + 1)]
                    for i in bench.candidates(own, shortest, coverage):
                        tiles = string_tiles(words[start:stop], bench.items[i], shortest)
                        part = sum(t[0] for t in tiles) / len(bench.items[i])
                        if part >= coverage:
                            out.append((batch.column(0)[chunk.first_row + row].as_py(), bench.ids[i], part,
                                        len(tiles), max(t[0] for t in tiles)))
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32()]
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "item_id", "coverage", "n_tiles", "longest_tile"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tile, schema)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; the text decides, so ids may be null or repeated."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = benchmark_leaks(texts, benchmark).select(F.col("doc_id").alias("leak")).distinct()
    return docs.alias("d").join(leaks.alias("l"), F.xxhash64("d.text") == F.col("l.leak"), "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the items they hold."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
