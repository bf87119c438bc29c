"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Every anchor is scored against every row. Scores are inner products of whole numbers, and several rows
are scored by one product: their components are raised to be positive and packed into separate fields
of one wide integer, which is multiplied once per component of the anchor. The fields of the sum are
the rows' scores, apart from what the raising added. The integers are held as 64-bit floats, exact up
to 53 bits, so that the products are matrix products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racestar.llm.text import array_rows
from racestar.operators.keys import number_rows
from racestar.operators.ranking import top_n_per_group
from racestar.operators.staging import Staging

EXACT_BITS = 53
ANCHORS = 8192  # anchors that one pass over the rows scores
SCORES = 1 << 22  # scores held at a time
LARGEST = 2**24  # larger components could take scores beyond 64 bits


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """All inner products of whole-number vectors, exactly: a line per anchor, a column per row."""
    size = anchors.shape[1]
    raise_a, raise_r = (int(np.abs(side).max(initial=0)) for side in (anchors, rows))
    width = (4 * size * raise_a * raise_r).bit_length() + 1
    fields = EXACT_BITS // width
    if fields < 1:
        return anchors @ rows.T
    filled = np.zeros((-(-len(rows) // fields), fields, size))
    filled.reshape(-1, size)[:len(rows)] = rows + raise_r
    wide = np.tensordot(filled, 2.0 ** (width * np.arange(fields)), (1, 0))
    sums = ((anchors + raise_a).astype(float) @ wide.T).astype(np.int64)
    parted = (sums[:, :, None] >> (width * np.arange(fields))) & ((1 << width) - 1)
    raised = raise_r * anchors.sum(axis=1)[:, None] + raise_a * rows.sum(axis=1)[None, :] + size * raise_a * raise_r
    return parted.reshape(len(anchors), -1)[:, :len(rows)] - raised


class Best:
    """For each of several lists the ``most`` rows with the highest scores, equal ones by smaller id."""

    def __init__(self, lists: int, most: int):
        self.most = most
        self.found = np.empty((3, 0), np.int64)
        self.bar = np.full(lists, np.iinfo(np.int64).min)  # what a row has to score to enter a full list

    def add(self, at: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        at, scores, ids = np.concatenate([self.found, [at, scores, ids]], axis=1)
        order = np.lexsort([ids, -scores, at])
        at = at[order]
        place = np.arange(len(at)) - np.searchsorted(at, at)
        self.found = np.stack([at, scores[order], ids[order]])[:, place < self.most]
        last = place == self.most - 1
        self.bar[at[last]] = scores[order][last]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    out = np.zeros((len(column), size), np.int64)
    for line, values in zip(out, array_rows(column)):
        line[:len(values)] = values
    return out


def _search(batches: Iterator[pa.RecordBatch], anchors: np.ndarray, first: int, most: int, lists: int,
            fitting: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], Iterator[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """The best rows of each anchor's ``lists`` lists; ``fitting`` says which rows may enter each list.
    Anchors are numbered from ``first``."""
    best = Best(len(anchors) * lists, most)
    for batch in batches:
        ids, labels = (batch.column(c).to_numpy() for c in ("id", "label"))
        rows, at, step = _matrix(batch.column("vector"), anchors.shape[1]), 0, 64
        while at < len(rows):
            # A few rows first: they set the bar that keeps most others out.
            part = slice(at, at + step)
            scores = packed_products(anchors, rows[part])
            for n, fits in enumerate(fitting(scores, ids[part], labels[part], best.bar.reshape(-1, lists))):
                anchor, row = np.nonzero(fits)
                if len(row):
                    best.add(anchor * lists + n, scores[anchor, row], ids[part][row])
            at, step = at + step, min(2 * step, max(64, SCORES // len(anchors)))
    at, scores, ids = best.found
    yield pa.RecordBatch.from_arrays([pa.array(at // lists + first), pa.array(at % lists + 1), pa.array(scores), pa.array(ids)],
                                     ["number", "list", "score", "id"])


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        least_percent: int = 30, most_percent: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the ``negatives`` best
    rows of another label that score between the two percentages of the positive's score: anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score.

    ``rows`` has id (a whole number), label and vector; ``is_anchor`` picks anchors from them. Components
    become floor(scale * x), and scores are exact inner products; equal scores go by smaller id. A
    shorter vector counts as filled up with zeros. Rows without an id, a label or a vector, with a
    component that is null, not finite or from 2**24 up once scaled take no part. A repeated row counts
    each time, but rows with the anchor's own id never answer it."""
    staging = Staging(rows.sparkSession)
    whole = F.transform("vector", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    fine = F.forall("vector", lambda x: F.coalesce(F.abs(scale * x.cast("double")) < LARGEST, F.lit(False)))
    ready = staging.keep(rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & fine)
                         .select(F.col("id").cast("bigint"), F.col("label").cast("bigint"), whole.alias("vector"), is_anchor.alias("anchor")))
    numbered = staging.keep(number_rows(ready.where("anchor").drop("anchor"), ["id", "label", "vector"], "number", materialize=staging.keep))
    found = [_mine(staging, ready.drop("anchor"), numbered, first, positives, negatives, least_percent, most_percent)
             for first in range(1, max(numbered.count(), 1) + 1, ANCHORS)]
    return reduce(DataFrame.union, found)


def _mine(staging: Staging, rows: DataFrame, numbered: DataFrame, first: int, positives: int, negatives: int,
          least_percent: int, most_percent: int) -> DataFrame:
    """The hard negatives of the ``ANCHORS`` anchors numbered from ``first``, which go to every task."""
    anchors = numbered.where(F.col("number").between(first, first + ANCHORS - 1))
    block = anchors.orderBy("number").toArrow().combine_chunks()
    ids, labels = (block.column(c).to_numpy()[:, None] for c in ("id", "label"))
    vectors = block.column("vector").combine_chunks()
    vectors = _matrix(vectors, max(map(len, array_rows(vectors)), default=0))

    def best(lists: int, most: int, fitting: Callable) -> DataFrame:
        found = rows.mapInArrow(
            lambda batches: _search(batches, vectors, first, most, lists, fitting) if len(vectors) else iter(()),
            "number bigint, list bigint, score bigint, id bigint")
        return top_n_per_group(found, ["number", "list"], [F.desc("score"), F.asc("id")], most, "rank")

    def alike(scores, row_ids, row_labels, bar):
        yield (row_labels == labels) & (row_ids != ids) & (scores >= bar)

    near = staging.keep(best(1, positives, alike))
    known = near.toArrow()  # a few for each anchor of the block
    positive, has = np.zeros((len(vectors), positives), np.int64), np.zeros((len(vectors), positives), bool)
    line = known.column("number").to_numpy() - first, known.column("rank").to_numpy() - 1
    positive[line], has[line] = known.column("score").to_numpy(), True

    def hard(scores, row_ids, row_labels, bar):
        other, hundred = row_labels != labels, 100 * scores
        for n in range(positives):
            score = positive[:, n:n + 1]
            yield (other & has[:, n:n + 1] & (hundred >= least_percent * score) & (hundred <= most_percent * score)
                   & (scores >= bar[:, n:n + 1]))

    positive_rows = near.join(anchors.select("number", F.col("id").alias("anchor_id")), "number").select(
        "number", F.col("rank").cast("bigint").alias("list"), "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return best(positives, negatives, hard).join(positive_rows, ["number", "list"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
