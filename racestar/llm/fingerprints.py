"""Near-duplicate documents by 64-bit similarity fingerprints, searched in BK-trees.

A fingerprint has a bit for each in which more than half of a text's shingle hashes have it set, so
similar texts differ in few bits. Fingerprints that differ in at most ``radius`` bits are linked.

The 64 bits are cut into blocks, some more than bits may differ. Linked fingerprints then agree in all
bits of some blocks, and those who agree form a shard: no link crosses all shards. Each shard is a
BK-tree. Its nodes keep their children by Hamming distance, and a search follows only the children
whose distance is within the radius of its own. Trees live in the tasks that search them, never on the
driver. A search also leaves out every subtree that is connected with it already, which is what keeps
large groups of similar texts cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racestar.operators.components import smallest_reachable
from racestar.llm.text import documents_view
from racestar.operators.staging import Staging

BITS = 64
TREE = 1 << 16  # most fingerprints of a tree; larger shards are searched as pairs of pieces
FOREST = 1 << 18  # rows whose trees are built together
VISITS = 1 << 22  # visits of nodes that one step may have to make
BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """Of all shingles, repeats included, the bits that more than half of the hashes have set. Texts
    without words give 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1].tolist()
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, ends[size - 1:].tolist())), np.uint64, len(starts))
    seen = np.zeros(8 * 256, np.int64)
    for at in range(0, len(hashes), TREE):
        places = hashes[at:at + TREE].view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)
        seen += np.bincount(places.ravel(), minlength=len(seen))
    counts = (seen.reshape(8, 256) @ BYTE_BITS).ravel()
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "print"])


def connected(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes the smallest that the links (a, b) connect it with."""
    label = np.arange(count)
    while True:
        low, new = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


class Trees:
    """A BK-tree for each shard; ``prints`` are distinct within a shard, and ``shards`` ascend."""

    def __init__(self, shards: np.ndarray, prints: np.ndarray, radius: int):
        self.prints, self.radius = prints, radius
        count = len(prints)
        _, roots, shard, self.sizes = np.unique(shards, return_index=True, return_inverse=True, return_counts=True)
        self.root = roots[shard]
        self.parent, self.edge = np.full(count, -1), np.zeros(count, np.int64)
        self.levels, near = [], []
        below = self.root.copy()
        waiting = np.setdiff1d(np.arange(count), roots, assume_unique=True)
        while len(waiting):
            # All that are equally far from a node go to one child: the first of them becomes it.
            far = np.bitwise_count(prints[waiting] ^ prints[below[waiting]]).astype(np.int64)
            near.append(np.stack([waiting, below[waiting]])[:, far <= radius])
            _, first, child = np.unique(below[waiting] * (BITS + 1) + far, return_index=True, return_inverse=True)
            nodes = waiting[first]
            self.parent[nodes], self.edge[nodes] = below[nodes], far[first]
            self.levels.append(nodes)
            below[waiting] = nodes[child]
            waiting = np.delete(waiting, first)
        keys = self.parent * (BITS + 1) + self.edge
        self.children = np.argsort(keys, kind="stable")
        self.keys = keys[self.children]
        self.near = np.concatenate([np.empty((2, 0), np.int64), *near], axis=1)

    def groups(self) -> np.ndarray:
        """For each fingerprint one that it is connected with by links, the same for all that are."""
        label = connected(len(self.prints), *self.near)
        step = np.cumsum(np.repeat(self.sizes, self.sizes)) // VISITS
        for queries in np.split(np.arange(len(step)), np.flatnonzero(np.diff(step)) + 1):
            found = self._search(queries, label)
            if found.size:
                label = connected(len(label), np.concatenate([np.arange(len(label)), found[0]]), np.concatenate([label, found[1]]))
        return label

    def _search(self, queries: np.ndarray, label: np.ndarray) -> np.ndarray:
        """Links of the queries to fingerprints of other groups."""
        low, high = label.copy(), label.copy()
        for nodes in reversed(self.levels):
            np.minimum.at(low, self.parent[nodes], low[nodes])
            np.maximum.at(high, self.parent[nodes], high[nodes])
        node, found = self.root[queries], [np.empty((2, 0), np.int64)]
        while len(queries):
            open_ = (low[node] != label[queries]) | (high[node] != label[queries])
            queries, node = queries[open_], node[open_]
            far = np.bitwise_count(self.prints[queries] ^ self.prints[node]).astype(np.int64)
            found.append(np.stack([queries, node])[:, (far <= self.radius) & (label[queries] != label[node])])
            base = node * (BITS + 1)
            start = np.searchsorted(self.keys, base + np.maximum(far - self.radius, 0))
            many = np.searchsorted(self.keys, base + np.minimum(far + self.radius, BITS), side="right") - start
            place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(start, many)
            queries, node = np.repeat(queries, many), self.children[place]
        return np.concatenate(found, axis=1)


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links that connect the fingerprints of each shard as all of its links do; rows ascend by shard."""
    def of(shards: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        group = Trees(shards, prints, radius).groups()
        linked = group != np.arange(len(group))
        return pa.RecordBatch.from_arrays(
            [pa.array(prints[linked].view(np.int64)), pa.array(prints[group[linked]].view(np.int64))], ["a", "b"])

    shards, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        shards = np.concatenate([shards, batch.column("shard").to_numpy()])
        prints = np.concatenate([prints, batch.column("print").to_numpy().view(np.uint64)])
        whole = np.searchsorted(shards, shards[-1]) if len(shards) else 0  # the last shard may go on
        if whole >= FOREST:
            yield of(shards[:whole], prints[:whole])
            shards, prints = shards[whole:], prints[whole:]
    if len(shards):
        yield of(shards, prints)


def shard_keys(value: Column, radius: int, agreeing: int) -> Column:
    """A key for every choice of ``agreeing`` blocks: linked fingerprints share at least one."""
    blocks = radius + agreeing
    edges = [BITS * n // blocks for n in range(blocks + 1)]
    masks = [sum(((1 << (edges[n + 1] - edges[n])) - 1) << edges[n] for n in chosen) for chosen in combinations(range(blocks), agreeing)]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    return F.array(*[F.xxhash64(F.lit(n), value.bitwiseAND(F.lit(mask).cast("bigint"))) for n, mask in enumerate(signed)])


def fingerprint_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest
    id among the documents that chains of links reach, itself included.

    Two documents are linked when their fingerprints differ in at most ``radius`` bits. Words are
    parted by ASCII white space, with A-Z lower-cased; a text shorter than a shingle is one. Null,
    empty and wordless texts have fingerprint 0 and are linked like any other. A repeated row gives a
    repeated row. A document without an id belongs to its group but never names it."""
    staging = Staging(docs.sparkSession)
    view = documents_view(docs, id_col, text_col)
    kind = view.schema["doc_id"].dataType.simpleString()
    printed = staging.keep(view.mapInArrow(
        lambda batches: _fingerprints(batches, shingle_words), f"doc_id {kind}, print bigint"))
    # Copies share a fingerprint, so each is searched once however many there are.
    prints = staging.keep(printed.groupBy("print").agg(F.min("doc_id").alias("first")))
    # With more documents, more blocks have to agree, so that chance meetings in a shard stay few.
    count = prints.count()
    agreeing = min(range(1, 5), key=lambda n: comb(radius + n, n) * (20 + count / 2 ** (BITS * n / (radius + n))))
    keyed = staging.keep(prints.select("print", F.explode(shard_keys(F.col("print"), radius, agreeing)).alias("shard")))
    sizes = keyed.groupBy("shard").agg(F.count("*").alias("size")).where("size > 1")
    # A shard too large for a tree is cut into pieces, and every two of them meet in a tree.
    pieces = F.ceil(F.col("size") * 2 / TREE).cast("int")
    piece = F.pmod(F.xxhash64("print"), pieces)
    met = keyed.join(sizes, "shard").select("print", "shard", piece.alias("piece"), F.explode(
        F.when(pieces > 2, F.sequence(F.lit(0), pieces - 1)).otherwise(F.array(F.lit(-1)))).alias("other"))
    tree = F.when(F.col("other") < 0, F.col("shard")).otherwise(
        F.xxhash64("shard", F.least("piece", "other"), F.greatest("piece", "other")))
    links = (met.select(tree.alias("shard"), "print").repartition("shard").sortWithinPartitions("shard")
             .mapInArrow(lambda batches: _links(batches, radius), "a bigint, b bigint"))
    reached = smallest_reachable(links, staging)
    groups = staging.keep(prints.join(reached, F.col("print") == F.col("id"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")))
    named = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    return printed.join(groups.select("print", "component").join(named, "component"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
