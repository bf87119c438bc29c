"""Word splitting shared by the text operators, as Spark columns and as flat NumPy views."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of anything but ASCII white space.
SPACED_WORDS = r"[^\x20\x09-\x0D]+"
#: Runs of ASCII letters and digits and of anything beyond ASCII, in text without capitals A-Z.
PLAIN_WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; accented capitals stay as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column, pattern: str) -> Column:
    """The words of a text in order; a null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def word_hashes(text: Column, pattern: str) -> Column:
    """A 64-bit hash of every word, in order: what comparing runs of words needs, in fixed width."""
    return F.transform(words(text, pattern), lambda w: F.xxhash64(w))


def array_rows(column: pa.Array) -> Iterator[np.ndarray]:
    """Each row of a list column as a view of the column's flat values."""
    values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    for start, end in zip(ends[:-1], ends[1:]):
        yield values[start:end]


def text_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """Each row of a string column as a view of its UTF-8 bytes; null is empty."""
    column = column.cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    for start, end in zip(ends[:-1], ends[1:]):
        yield data[start:end]


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive words, from the words' hashes."""
    count = len(hashes) - size + 1
    if count < 1:
        return np.empty(0, np.uint64)
    hashes = hashes.view(np.uint64)
    mixed = np.zeros(count, np.uint64)
    for at in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[at:at + count]
        mixed ^= mixed >> np.uint64(29)
    return mixed


def documents_view(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text, so that no other column can clash with those an operator adds."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
