"""Passages that documents share, found as repeated runs of sentences and kept only once.

A window slides over the sentences of every text. From each sentence on, and back from each, it takes
as many as make up a passage and hashes their words. The first document that holds a run keeps it; a sentence that
lies in a later copy of any run is removed. Short lines that many texts have in common, such as
greetings or licences of a few words, never fill a window and stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racestar.llm.text import documents_view
from racestar.operators.staging import Staging

WORD = re.compile(r"\S+")
#: Of this many words in a row without punctuation, at least one ends a part.
CUT_WITHIN = 8
#: A number for every byte; a word's bytes add up to its rank. White space counts nothing.
RANKS = np.array([0 if byte in b" \n" else crc32(bytes([byte])) for byte in range(256)], np.uint32)
#: The runs of all texts are looked up in so many parts, one after the other, to need less room at a time.
LOOKUPS = 4
CLOSING = np.isin(np.arange(256), list(b".!?,;:"))


def plain(text: str) -> bytes:
    """The words of a text with one blank between them, or one line break where the text has any."""
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line).encode()


def sentences(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many words end with each sentence or part of one of a :func:`plain` text, and where every
    word starts and ends.

    Parts end at punctuation and at a line break. Between those they end after the words of lowest
    rank among any ``CUT_WITHIN`` in a row. Where a passage is cut thus depends on its own words, except
    for a few at its edges, and two copies are cut alike whatever stands around them."""
    letters = np.frombuffer(data, np.uint8)
    gaps = np.flatnonzero((letters == 32) | (letters == 10))
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(letters))
    if not len(letters):
        return starts[:0], starts[:0], ends[:0]
    cuts = CLOSING[letters[ends - 1]]
    cuts[:-1] |= letters[gaps] == 10
    cuts[-1] = True
    if len(starts) >= CUT_WITHIN:
        ranks = np.add.reduceat(RANKS[letters], starts, dtype=np.uint32)
        windows = len(starts) - CUT_WITHIN + 1
        lowest, before = ranks[:windows].copy(), np.append(0, np.cumsum(cuts))
        for at in range(1, CUT_WITHIN):
            np.minimum(lowest, ranks[at:at + windows], out=lowest)
        # Only windows inside one stretch count, so that what follows a sentence can't cut it.
        whole = before[CUT_WITHIN - 1:-1] == before[:windows]
        for at in range(CUT_WITHIN):
            cuts[at:at + windows] |= whole & (ranks[at:at + windows] == lowest)
    return np.flatnonzero(cuts) + 1, starts, ends


def passages(text: str, least_words: int, least_sentences: int = 2) -> Iterator[tuple[int, int, int]]:
    """(hash, first, last) of the shortest runs of sentences that have enough words: one from each
    sentence on and one up to each. Together they reach both ends of whatever two texts share."""
    data = plain(text)
    ends, word_starts, word_ends = sentences(data)
    starts, at = np.append(0, ends)[:-1], np.arange(len(ends))
    last = np.maximum(np.searchsorted(ends, starts + least_words), at + least_sentences - 1)
    first = np.minimum(np.searchsorted(starts, ends - least_words, "right") - 1, at - least_sentences + 1)
    onward, back = last < len(at), first >= 0
    runs = np.unique(np.append(at[onward] << 32 | last[onward], first[back] << 32 | at[back]))
    first, last = runs >> 32, runs & 0xFFFFFFFF
    words = data.replace(b"\n", b" ")
    for begin, end, left, right in zip(first.tolist(), last.tolist(), word_starts[starts[first]].tolist(),
                                       word_ends[ends[last] - 1].tolist()):
        yield xxhash.xxh3_64_intdigest(words[left:right]) - 2**63, begin, end


def without(text: str, runs: list[dict]) -> str:
    """``text`` without the sentences of ``runs``, each with the white space before it."""
    word_ends = [word.end() for word in WORD.finditer(text)]
    ends = [0, *(word_ends[count - 1] for count in sentences(plain(text))[0].tolist())]
    gone = sorted({at for run in runs for at in range(run["first"], run["last"] + 1)})
    kept, upto = [], 0
    for at in gone:
        kept.append(text[upto:ends[at]])
        upto = ends[at + 1]
    return "".join([*kept, text[upto:]])


def drop_repeated_passages(docs: DataFrame, least_words: int = 25,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every repeated passage of ``least_words`` words or more left only where it comes
    first (smallest id, then position), and ``removed_sentences``, how many a text lost, in place of any
    column of that name.

    Letters count exactly, white space doesn't. A text that consists of repeated passages becomes
    empty; all others keep what is left, untouched. Null texts stay null. Rows that repeat an id
    with the same text count as one document and are treated alike; with another text they are another. Documents without an id come before all others and lose nothing."""
    staging = Staging(docs.sparkSession)
    view = documents_view(docs, id_col, text_col).withColumn("digest", F.xxhash64("text"))
    kind = view.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = [(at, *run) for at, text in enumerate(part.column("text").to_pylist()) if text
                        for run in passages(text, least_words)]
                at, run, first, last = zip(*rows) if rows else ((), (), (), ())
                at = pa.array(at, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(run, pa.int64()), part.column("doc_id").take(at), part.column("digest").take(at),
                     pa.array(first, pa.int32()), pa.array(last, pa.int32())], ["run", "doc_id", "digest", "first", "last"])

    runs = staging.keep(view.mapInArrow(find, f"run bigint, doc_id {kind}, digest bigint, first int, last int"))
    place, repeats = F.struct("doc_id", "digest", "first"), []
    for lookup in range(LOOKUPS):
        part = runs.where(F.pmod("run", F.lit(LOOKUPS)) == lookup)
        # Written out, so that a very common passage can be split over tasks in the join that follows.
        origins = staging.keep(part.groupBy("run").agg(F.min(place).alias("origin"), F.max(place).alias("latest"))
                               .where("origin <> latest").select("run", "origin"))
        repeats.append(staging.keep(part.join(origins, "run").where(place != F.col("origin")).drop("run", "origin")))
        staging.drop(origins)
    staging.drop(runs)
    later = staging.keep(reduce(DataFrame.union, repeats).groupBy(F.col("doc_id").alias("__id"), F.col("digest").alias("__digest"))
                         .agg(F.collect_set(F.struct("first", "last")).alias("__runs")))

    @F.pandas_udf("text string, removed int")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        done = [(None, 0) if text is None else
                (without(text, gone), len({at for run in gone for at in range(run["first"], run["last"] + 1)}))
                for text, gone in zip(texts, found)]
        return pd.DataFrame(done, columns=["text", "removed"])

    def mended(column: str) -> Column:
        return F.when(F.col("__runs").isNull(), F.col(column) if column == text_col else F.lit(0))

    joined = docs.join(later, (F.col(id_col) == F.col("__id")) & (F.xxhash64(text_col) == F.col("__digest")), "left")
    joined = joined.withColumn("__cut", cut(F.when(F.col("__runs").isNotNull(), F.col(text_col)), F.col("__runs")))
    return joined.select(
        *[mended(c).otherwise(F.col("__cut.text")).alias(c) if c == text_col else F.col(c) for c in docs.columns if c != "removed_sentences"],
        mended("").otherwise(F.col("__cut.removed")).alias("removed_sentences"))
