"""Ranked search: the documents that match each item best, over a K2-treap of terms and documents.

Documents form the columns and terms the rows of a grid, in which each cell holds what the term adds to
the document's score. The grid is cut into quarters again and again, and only quarters that hold
something are kept, each with its largest value. An item follows the paths of all its terms at once:
the sum of their values bounds the scores in a range of documents, the ranges with the highest bounds
are opened first, and ranges that can't reach the best scores found so far are never opened.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racestar.llm.text import documents_view
from racestar.operators.keys import number_rows
from racestar.operators.ranking import top_n_per_group
from racestar.operators.staging import Staging

CELLS = 1 << 22  # filled cells of one grid
TERMS = 200_000  # terms of the items that are searched for together
OPENED = 64  # ranges opened at a time
#: ASCII letters in lower case, digits, and blanks for all other ASCII characters.
PLAIN = bytes(ord(chr(b).lower()) if chr(b) in string.ascii_letters + string.digits or b > 127 else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and anything beyond ASCII, with A-Z lower-cased."""
    return (text or "").encode().translate(PLAIN).split()


class Treap:
    """The filled cells of a grid as a tree of quarters with their largest values.

    Nodes lie level by level, the children of a node side by side. Node 0 is the root; the last one
    stands for everything empty."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.height = max(int(rows.max()), int(columns.max()), 1).bit_length()
        place = np.zeros(len(rows), np.int64)
        for bit in range(self.height):
            place |= ((columns >> bit) & 1) << (2 * bit) | ((rows >> bit) & 1) << (2 * bit + 1)
        order = np.argsort(place)
        place, values = place[order], values[order]
        levels = [(np.zeros(len(place), np.uint8), values)]
        for _ in range(self.height):
            starts = np.flatnonzero(np.diff(place >> 2, prepend=-1))
            filled = np.bitwise_or.reduceat(np.uint8(1) << (place & 3).astype(np.uint8), starts)
            values, place = np.maximum.reduceat(values, starts), place[starts] >> 2
            levels.append((filled, values))
        levels.reverse()
        self.filled = np.concatenate([*[filled for filled, _ in levels], np.zeros(1, np.uint8)])
        self.largest = np.concatenate([*[values for _, values in levels], np.zeros(1, np.int64)])
        many = np.bitwise_count(self.filled).astype(np.int64)
        self.child = np.cumsum(many) - many + 1

    def best(self, rows: np.ndarray, most: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` columns with the highest sums over ``rows``, of ``least`` or more and above 0,
        equal ones from the left, and their sums."""
        nothing = len(self.filled) - 1
        nodes = np.zeros((1, len(rows)), np.int64)
        start, level = np.zeros(1, np.int64), np.full(1, self.height)
        bound = self.largest[nodes].sum(axis=1)
        column, score, least = np.empty(0, np.int64), np.empty(0, np.int64), max(least, 1)
        while len(bound):
            first = np.argpartition(-bound, OPENED)[:OPENED] if len(bound) > OPENED else np.arange(len(bound))
            parent, down = nodes[first], level[first] - 1
            rest = np.delete(np.arange(len(bound)), first)
            filled, child = self.filled[parent], self.child[parent]
            opened = [(nodes[rest], start[rest], level[rest], bound[rest])]
            for right in (0, 1):
                quarter = (2 * ((rows[None, :] >> down[:, None]) & 1) + right).astype(np.uint8)
                before = np.bitwise_count(filled & ((np.uint8(1) << quarter) - np.uint8(1)))
                inside = np.where((filled >> quarter) & 1, child + before, nothing)
                opened.append((inside, start[first] + (right << down), down, self.largest[inside].sum(axis=1)))
            nodes, start, level, bound = (np.concatenate(parts) for parts in zip(*opened))
            done = (level == 0) & (bound >= least)
            if done.any():
                column, score = np.concatenate([column, start[done]]), np.concatenate([score, bound[done]])
                order = np.lexsort([column, -score])[:most]
                column, score = column[order], score[order]
                least = max(least, int(score[-1])) if len(score) == most else least
            open_ = (level > 0) & (bound >= least)
            nodes, start, level, bound = nodes[open_], start[open_], level[open_], bound[open_]
        return column, score


def _counted(batches: Iterator[pa.RecordBatch], number: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Each document's length in terms, and how often it holds each of the numbered terms."""
    kind = pa.list_(pa.int32())
    for batch in batches:
        lengths, found, times = [], [], []
        for text in batch.column("text"):
            terms = terms_of(text.as_py())
            counts = Counter(filter(None, map(number.get, terms)))
            lengths.append(len(terms))
            found.append(np.fromiter(counts.keys(), np.int32, len(counts)))
            times.append(np.fromiter(counts.values(), np.int32, len(counts)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(found, kind), pa.array(times, kind)],
            ["doc_id", "length", "terms", "times"])


def _searched(batches: Iterator[pa.RecordBatch], items: list[np.ndarray], rows: np.ndarray, weights: np.ndarray,
              documents: int, total: int, most: int) -> Iterator[pa.RecordBatch]:
    """The best documents of a partition for each item, from one grid after another. ``rows`` and
    ``weights`` say where each term lies in the grid and how much it counts."""
    least = [1] * len(items)

    def search(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        # Columns follow the ids, so that equal scores go by smaller id.
        table = pa.Table.from_batches(held).sort_by("doc_id").combine_chunks()
        ids, length, terms, times = (table.column(c).combine_chunks() for c in ("doc_id", "length", "terms", "times"))
        column = np.repeat(np.arange(len(ids)), np.diff(terms.offsets.to_numpy()))
        terms, times = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        share = 50 + 50 * length.to_numpy() * documents // total
        value = weights[terms] * (10**9 * times // (1000 * times + 20 * share[column]))
        counts, found = value > 0, [np.empty((3, 0), np.int64)]
        if counts.any():
            treap = Treap(rows[terms[counts]], column[counts], value[counts])
            for n, item in enumerate(items):
                columns, scores = treap.best(item, most, least[n])
                if len(scores) == most:
                    least[n] = int(scores[-1])
                found.append(np.stack([np.full(len(columns), n + 1), columns, scores]))
        number, columns, scores = np.concatenate(found, axis=1)
        return pa.RecordBatch.from_arrays([pa.array(number), ids.take(pa.array(columns)), pa.array(scores)], ["number", "doc_id", "score"])

    held, cells = [], 0
    for batch in batches:
        held.append(batch)
        cells += len(batch.column("terms").flatten())
        if cells >= CELLS:
            yield search(held)
            held, cells = [], 0
    if cells:
        yield search(held)


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``most`` best documents for each item, those without any match left out: item_id, rank,
    doc_id, score.

    Terms are runs of ASCII letters, digits and anything beyond ASCII, with A-Z lower-cased. A document's
    score sums over the item's distinct terms how rare the term is, floor(1000 ln((2N+2)/(2df+1))), times
    how much of the document it makes up, 10^9 tf div (1000 tf + 20 m), where m is 50 plus 50 times the
    document's length over the mean length. N documents with a term count. Equal scores go by smaller id.

    Null and empty texts match nothing. Documents without an id count in the statistics but are not
    returned, and a repeated row is returned each time. Rows with one item id are one item, null among
    them."""
    staging = Staging(docs.sparkSession)
    asked = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text"))
    kind = asked.schema["item_id"].dataType.simpleString()
    wanted = staging.keep(asked.mapInArrow(_split, f"item_id {kind}, terms array<binary>").select(
        "item_id", F.explode("terms").alias("term")).distinct())
    # Items are searched for in blocks, so that what goes to every task is bounded.
    blocks, view = 1 + wanted.count() // TERMS, documents_view(docs, id_col, text_col)
    return reduce(DataFrame.union, [
        _rank(view, wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), staging, most) for block in range(blocks)])


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [list(set(terms_of(text.as_py()))) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(terms, pa.list_(pa.binary()))], ["item_id", "terms"])


def _rank(view: DataFrame, wanted: DataFrame, staging: Staging, most: int) -> DataFrame:
    """The best documents for one block of items, given as (item_id, term)."""
    items = staging.keep(number_rows(wanted.groupBy("item_id").agg(F.collect_list("term").alias("terms")),
                                     ["item_id"], "number", materialize=staging.keep))
    asked = [terms.as_py() for terms in items.orderBy("number").toArrow().column("terms")]
    number = {term: n for n, term in enumerate(sorted({term for terms in asked for term in terms}), 1)}
    kind = view.schema["doc_id"].dataType.simpleString()
    counted = staging.keep(view.mapInArrow(
        lambda batches: _counted(batches, number), f"doc_id {kind}, length bigint, terms array<int>, times array<int>"))
    documents, total = counted.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(1))).first()
    rarity = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.count("*") + 1)))
    known = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(rarity.alias("weight")).toArrow()
    weights = np.zeros(len(number) + 1, np.int64)
    weights[known.column("term").to_numpy()] = known.column("weight").to_numpy()
    # Terms of like weights are neighbours, which keeps the largest value of a quarter close to the others.
    rows = np.argsort(np.argsort(weights, kind="stable"), kind="stable")
    paths = [rows[[number[term] for term in terms]] for terms in asked]
    found = counted.where("doc_id IS NOT NULL").mapInArrow(
        lambda batches: _searched(batches, paths, rows, weights, documents, total, most), f"number bigint, doc_id {kind}, score bigint")
    ranked = top_n_per_group(found, ["number"], [F.desc("score"), F.asc("doc_id")], most, "rank")
    return ranked.join(items.select("number", "item_id"), "number").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
