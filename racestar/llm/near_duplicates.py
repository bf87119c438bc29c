"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

Candidates come from partition-and-enumerate signatures. Two sets of about the same size that are
similar enough differ in few elements. The shingles are dealt by hash into more parts than half of
that difference, so the two sets agree in some part up to one element. Each part is cut into
two pieces, and each piece is a signature: one can hold the odd element, and the other is equal. Similar sets therefore always share a signature, and sets that share
one are compared exactly.

Large groups of similar documents don't need all their pairs. Every signature names a hub, the
document that shares most with others, and its documents are compared with the hub first. Those
connected through hubs are in one component already; only the others are compared further, and
only where a 1024-bit parity sketch doesn't rule the pair out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racestar.operators.components import smallest_reachable
from racestar.llm.text import SPACED_WORDS, array_rows, ascii_lower, documents_view, run_hashes, word_hashes
from racestar.operators.staging import Staging

PIECES = 2  # more make signatures rarer, but also more of them
SKETCH = [f"s{i}" for i in range(16)]  # 64 parities each
BAND = 1.4  # largest size over smallest in a band


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    return np.unique(run_hashes(hashes, min(size, len(hashes)))) if len(hashes) else np.empty(0, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits of the result depend on all bits of the input."""
    values = np.atleast_1d(values)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Signatures:
    """Signatures under which all sets of at least ``similarity`` meet."""

    similarity: float

    def bands(self, size: int) -> range:
        """The size bands of all sets that are as small as this one or smaller, and similar to it."""
        smallest = math.ceil(self.similarity * size - 1e-9)
        return range(int(math.log(smallest) / math.log(BAND) + 1e-9), int(math.log(size) / math.log(BAND) + 1e-9) + 1)

    @lru_cache
    def parts(self, band: int) -> tuple[int, int]:
        """How many parts the band's sets are cut into, and how many of them are spare.

        The smaller set of a pair lies in the band. With ``spare`` parts more than needed, similar
        sets agree in ``spare + 1`` parts. Enough are spare for the parts that are likely to have
        nothing but empty pieces. No parts at all if similar sets in the band must be equal."""
        differ = int(BAND ** (band + 1) * (1 - self.similarity) / self.similarity + 1e-9)
        needed, spare = differ // 2 + 1, 1
        while spare < needed // 3:
            elements = (PIECES - 1) / PIECES * BAND ** (band + 0.5) / (needed + spare)
            if spare >= 1 + 1.3 * PIECES * (needed + spare) * math.exp(-elements):
                break
            spare += 1
        return (needed + spare, spare) if differ else (0, 0)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """All signatures of a set of hashed shingles."""
        found = []
        scrambled = mix(shingles)
        for band in self.bands(len(shingles)) if len(shingles) else ():
            parts, spare = self.parts(band)
            if not parts:
                continue
            piece = (scrambled >> np.uint64(16)) % np.uint64(parts * PIECES)
            piece = piece.astype(np.int64)
            order = np.argsort(piece, kind="stable")
            running = np.concatenate([[np.uint64(0)], np.cumsum(scrambled[order], dtype=np.uint64)])
            ends = np.searchsorted(piece[order], np.arange(parts * PIECES + 1))
            sums = (running[ends[1:]] - running[ends[:-1]]).reshape(parts, PIECES)
            sizes = np.diff(ends).reshape(parts, PIECES)
            place = np.arange(parts * PIECES, dtype=np.uint64).reshape(parts, PIECES) + np.uint64(band << 40)
            # For each piece of a part, the sum of all others.
            signature = mix(sums.sum(axis=1, keepdims=True, dtype=np.uint64) - sums + mix(place).reshape(parts, PIECES))
            some = sizes.sum(axis=1, keepdims=True) > sizes
            # Signatures of nothing would bring all sets together. As long as no more parts have one
            # than are spare, similar sets agree in another part, so they can go.
            if np.count_nonzero(~some.all(axis=1)) > spare:
                some[:] = True
            found.append(signature[some])
        return np.concatenate(found) if found else np.empty(0, np.uint64)


def parity_sketch(shingles: np.ndarray, bits: int = 64 * len(SKETCH)) -> np.ndarray:
    """Parities of how many shingles fall on each bit: the bits in which two sketches differ are at most
    as many as the elements in which the sets do."""
    odd = np.bincount((mix(shingles) >> np.uint64(32)).astype(np.int64) % bits, minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(hashes, size) for hashes in array_rows(batch.column("hashes"))]
        sketches = np.array([parity_sketch(s) for s in sets], np.int64).reshape(-1, len(SKETCH))
        # Sets of one size with one sum of scrambled elements are the same set.
        same = np.array([int(mix(s).sum(dtype=np.uint64)) for s in sets], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(same), *map(pa.array, sketches.T)],
            ["doc_id", "n_shingles", "same", *SKETCH])


def _arrays(batches: Iterator[pa.RecordBatch], size: int, similarity: float | None) -> Iterator[pa.RecordBatch]:
    """With a similarity every document's signatures, else its shingles and a sketch of a bit or two for each."""
    kind = pa.list_(pa.int64())
    for batch in batches:
        sets = [shingle_set(hashes, size) for hashes in array_rows(batch.column("hashes"))]
        if similarity:
            signatures = Signatures(similarity)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([signatures.of(s).view(np.int64) for s in sets], kind)], ["doc_id", "values"])
        else:
            sketches = [parity_sketch(s, max(64, 1 << len(s).bit_length())) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([s.view(np.int64) for s in sets], kind), pa.array(sketches, kind)],
                ["doc_id", "values", "sketch"])


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest id among the documents
    that chains of links reach, itself included.

    Two documents link when the Jaccard similarity of their distinct shingles (``shingle_words``
    words, A-Z lower-cased; a shorter text is one shingle) is at least ``similarity``, exactly.
    Null, empty and wordless texts have no shingles and link with nothing. A repeated id gives a
    repeated row."""
    staging = Staging(docs.sparkSession)
    view = documents_view(docs, id_col, text_col)
    hashes = word_hashes(ascii_lower(F.col("text")), SPACED_WORDS).alias("hashes")
    kind = view.schema["doc_id"].dataType.simpleString()
    sets = staging.keep(view.select("doc_id", hashes).mapInArrow(
        lambda batches: _sketches(batches, shingle_words),
        f"doc_id {kind}, n_shingles bigint, same bigint, {', '.join(f'{s} bigint' for s in SKETCH)}"))

    def arrays_of(ids: DataFrame, signatures: bool) -> DataFrame:
        """(doc_id, values) for the documents in ``ids``, whose number grows with the corpus."""
        chosen = view.join(ids.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
        return staging.keep(chosen.select("doc_id", hashes).mapInArrow(
            lambda batches: _arrays(batches, shingle_words, similarity if signatures else None),
            f"doc_id {kind}, values array<bigint>" + ("" if signatures else ", sketch array<bigint>")))

    # Equal sets first: the document with the smallest id stands for all of them.
    filled = sets.where("n_shingles > 0")
    equal = filled.groupBy("n_shingles", "same").agg(F.min("doc_id").alias("one"))
    signatures = arrays_of(equal.select(F.col("one").alias("doc_id")), signatures=True)
    signed = signatures.select("doc_id", F.explode("values").alias("signature"))
    met = staging.keep(signed.groupBy("signature").agg(F.count("*").alias("n")).where("n > 1"))
    shared = staging.keep(signed.join(met.hint("merge"), "signature"))
    staging.drop(met, signatures)

    sketched = filled.select("doc_id", "n_shingles", *SKETCH).dropDuplicates(["doc_id"])
    central = shared.groupBy("doc_id").agg(F.sum("n").alias("central")).join(sketched, "doc_id")
    central = staging.keep(central)
    members = staging.keep(shared.select("doc_id", "signature").join(central, "doc_id"))
    staging.drop(shared)
    hubs = staging.keep(members.groupBy("signature").agg(F.max_by(
        F.struct(F.col("doc_id").alias("hub"), F.col("n_shingles").alias("hub_n"), *[F.col(s).alias(f"hub_{s}") for s in SKETCH]),
        F.struct("central", "doc_id")).alias("h")).select("signature", "h.*"))

    shingles = arrays_of(central.select("doc_id"), signatures=False)

    sizes = central.select("doc_id", "n_shingles")

    def most_differing(a: Column, b: Column) -> Column:
        """In how many elements similar sets of these sizes can differ."""
        return (1 - similarity) / (1 + similarity) * (a + b) + 1e-6

    def may_link(left: list[Column], right: list[Column]) -> Column:
        differ = sum((F.bit_count(a.bitwiseXOR(b)) for a, b in zip(left[1:], right[1:])), F.lit(0))
        return ((F.least(left[0], right[0]) >= similarity * F.greatest(left[0], right[0]) - 1e-6)
                & (differ <= most_differing(left[0], right[0])))

    def halved(sketch: Column) -> Column:
        half = F.floor(F.size(sketch) / 2).cast("int")
        return F.zip_with(F.slice(sketch, F.lit(1), half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that are similar enough."""
        def with_both(pairs: DataFrame, *columns: str) -> DataFrame:
            for x in "ab":
                pairs = pairs.join(shingles.select(F.col("doc_id").alias(x), *[F.col(c).alias(f"{x}_{c}") for c in columns]), x)
            return pairs

        # Long texts have long sets, so their sketches are compared before the sets are brought together.
        sized = with_both(pairs, "sketch").join(sizes.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("a_n")), "a") \
            .join(sizes.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("b_n")), "b")
        a, b = F.size("a_sketch"), F.size("b_sketch")
        left = F.when(a > b, halved(F.col("a_sketch"))).otherwise(F.col("a_sketch"))
        right = F.when(b > a, halved(F.col("b_sketch"))).otherwise(F.col("b_sketch"))
        differ = F.aggregate(F.zip_with(left, right, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
        likely = staging.keep(sized.where(differ <= most_differing(F.col("a_n"), F.col("b_n"))).select("a", "b"))
        both = with_both(likely, "values")
        common = F.size(F.array_intersect("a_values", "b_values"))
        limit = F.lit(f"{similarity:.6f}").cast("decimal(10,6)")
        return both.where(common >= limit * (F.size("a_values") + F.size("b_values") - common)).select("a", "b")

    own = [F.col(c) for c in ("n_shingles", *SKETCH)]
    to_hub = members.join(hubs, "signature").where(F.col("doc_id") != F.col("hub")).where(
        may_link(own, [F.col("hub_n"), *[F.col(f"hub_{s}") for s in SKETCH]]))
    hub_links = staging.keep(linked(to_hub.select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()))

    # Documents go by the name of the component that hubs put them in; only different names can still meet.
    joined = smallest_reachable(hub_links, staging).withColumnRenamed("id", "doc_id")
    named = staging.keep(central.select("doc_id").join(joined, "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("name")))
    hub_names = hubs.select("signature", "hub").join(named.select(F.col("doc_id").alias("hub"), F.col("name").alias("hub_name")), "hub")
    placed = staging.keep(members.drop("central").join(named, "doc_id").join(hub_names, "signature"))
    staging.drop(members, hubs)
    outside = placed.where(F.col("name") != F.col("hub_name"))
    left, right = outside.alias("l"), placed.alias("r")
    further = left.join(right, "signature").where(
        (F.col("l.name") != F.col("r.name"))
        & (F.col("r.doc_id") != F.col("r.hub"))
        & ((F.col("r.name") == F.col("r.hub_name")) | (F.col("l.doc_id") < F.col("r.doc_id")))
        & may_link([F.col(f"l.{c}") for c in ("n_shingles", *SKETCH)], [F.col(f"r.{c}") for c in ("n_shingles", *SKETCH)]))
    more_links = linked(further.select(F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b")).distinct())

    reached = smallest_reachable(hub_links.union(more_links), staging)
    groups = equal.join(reached, F.col("one") == F.col("id"), "left").select(
        "n_shingles", "same", F.coalesce("component", "one").alias("component_id"))
    return sets.select("doc_id", "n_shingles", "same").join(groups, ["n_shingles", "same"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
