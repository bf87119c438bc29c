"""Token ids in flat binary files that a training job can map into memory.

Documents go out in order of their ids. Every task writes its stretch of them as one pair of files:
``.ids``, all token ids end to end as unsigned integers, and ``.idx``, three arrays of 64-bit
integers: where each document starts in the ``.ids`` file, and where the last one ends; and the
documents' ids. The manifest lists the files in order with the number of tokens before each, so a
token's place in the whole corpus is its place in the file plus that base.

Files are named after the attempt that wrote them. A task that runs again writes new ones, and only
files of attempts that succeeded get into the manifest.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from racestar.llm.text import documents_view
from racestar.operators.staging import Staging

#: How the byte-level tokenizer cuts a text before merging; no merge reaches beyond a cut.
BLANK = r"\p{IsWhite_Space}"
CUTS = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{BLANK}\p{{L}}\p{{N}}]+|{BLANK}+(?![^{BLANK}])|{BLANK}+"
#: Scripts in which all Unicode versions agree about letters and digits. Other texts are cut by the tokenizer.
SETTLED = r"^[\x{0}-\x{5FF}\x{2000}-\x{206F}\x{20AC}]*$"
REMEMBERED = 400_000  # pieces of text per task
TOGETHER = 1000  # documents


def storage(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a path or URI and the path in it."""
    path = path.replace("s3a://", "s3://")
    return pa.fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else "file://" + os.path.abspath(path))


class Encoder:
    """Token ids of texts that were cut where the tokenizer cuts them. Every distinct piece is encoded by
    the tokenizer once and remembered."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, np.ndarray] = {}

    def encode_pieces(self, pieces: pa.ListArray) -> Iterator[np.ndarray]:
        """The ids of each row's pieces, end to end."""
        flat = pieces.flatten().dictionary_encode()
        distinct = flat.dictionary.to_pylist()
        new = [piece for piece in distinct if piece not in self.known]
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
                new = distinct
            for piece, encoded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                self.known[piece] = np.array(encoded.ids, np.uint32)
        ids = [self.known[piece] for piece in distinct]
        lengths = np.array([len(x) for x in ids], np.int64)
        begins = np.cumsum(lengths) - lengths
        which = flat.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths[which])])
        # The n-th id of a piece lies n places after the piece's first one.
        places = np.repeat(begins[which] - ends[:-1], lengths[which]) + np.arange(ends[-1])
        tokens = np.concatenate([np.empty(0, np.uint32), *ids])[places]
        rows = ends[pieces.offsets.to_numpy() - pieces.offsets[0].as_py()]
        for start, end in zip(rows[:-1], rows[1:]):
            yield tokens[start:end]


def cut_texts(docs: DataFrame, definition: str) -> DataFrame:
    """(doc_id, pieces, whole): a text's pieces, or the text itself where only the tokenizer can tell."""
    tokenizer = Tokenizer.from_str(definition)
    cutter = str(tokenizer.pre_tokenizer)
    plain = F.lit(tokenizer.normalizer is None and cutter.startswith("ByteLevel(add_prefix_space=False")
                  and "use_regex=True" in cutter) & F.col("text").rlike(SETTLED)
    for token in tokenizer.get_added_tokens_decoder().values():
        plain &= ~F.contains("text", F.lit(token.content))
    # A column of its own, so that the scripts are looked at once.
    judged = docs.withColumn("plain", plain)
    plain = F.col("plain")
    return judged.select("doc_id", F.when(plain, F.regexp_extract_all("text", F.lit(CUTS), F.lit(0))).alias("pieces"),
                       F.when(~plain, F.col("text")).alias("whole"))


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all documents to ``folder`` and return the manifest: part, file, n_docs, n_tokens and base.

    Every document ends with ``end_id``; null texts count as empty. Ids take two bytes each if the
    vocabulary allows, else four; the manifest's ``width`` says which. Document ids are integers;
    rows that repeat an id are all written, side by side."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    width = 2 if max(end_id + 1, Tokenizer.from_str(definition).get_vocab_size()) <= 2**16 else 4
    view = documents_view(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("bigint"))
    ordered = cut_texts(view.repartitionByRange("doc_id").sortWithinPartitions("doc_id"), definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        task = TaskContext.get()
        name = f"{folder}/tokens-{task.partitionId():06d}-{task.taskAttemptId()}"
        files, path = storage(name)
        encoder, starts, ids = Encoder(definition), [0], []
        with files.open_output_stream(path + ".ids") as out:
            for batch in batches:
                for start in range(0, batch.num_rows, TOGETHER):
                    part = batch.slice(start, TOGETHER)
                    ids.append(part.column("doc_id").to_numpy())
                    encoded = encoder.encode_pieces(part.column("pieces"))
                    for tokens, whole in zip(encoded, part.column("whole").to_pylist()):
                        if whole:
                            tokens = encoder.tokenizer.encode(whole, add_special_tokens=False).ids
                        out.write(np.append(tokens, end_id).astype(f"<u{width}").tobytes())
                        starts.append(starts[-1] + len(tokens) + 1)
        with files.open_output_stream(path + ".idx") as out:
            out.write(np.array(starts, "<i8").tobytes() + np.concatenate([np.empty(0, np.int64), *ids]).astype("<i8").tobytes())
        yield pa.RecordBatch.from_pydict({"part": pa.array([task.partitionId()], pa.int32()), "file": [name],
                                          "n_docs": [len(starts) - 1], "n_tokens": [starts[-1]]})

    # One row per file: as many as there are tasks.
    written = ordered.mapInArrow(write, "part int, file string, n_docs bigint, n_tokens bigint").collect()
    written.sort(key=lambda row: row.part)
    bases = accumulate((row.n_tokens for row in written), initial=0)
    return docs.sparkSession.createDataFrame(
        [(*row, base, width) for row, base in zip(written, bases)],
        "part int, file string, n_docs bigint, n_tokens bigint, base bigint, width int")


def map_file(name: str, suffix: str, kind: str) -> np.ndarray:
    """A file's numbers, mapped into memory where the storage is mounted, else read."""
    files, path = storage(name + suffix)
    if not files.get_file_info(path).size:
        return np.empty(0, kind)
    if isinstance(files, pa.fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with files.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document as the files have it: doc_id, start (tokens of all documents before it), n_tokens
    and ids_crc32, the CRC-32 of its ids as little-endian 32-bit integers."""
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in frame.itertuples():
                tokens = map_file(part.file, ".ids", f"<u{part.width}")
                index = map_file(part.file, ".idx", "<i8")
                starts, ids = index[:part.n_docs + 1], index[part.n_docs + 1:]
                for at in range(0, part.n_docs, 10_000):
                    ends = starts[at:at + 10_001]
                    yield pd.DataFrame({
                        "doc_id": ids[at:at + 10_000], "start": part.base + ends[:-1], "n_tokens": np.diff(ends),
                        "ids_crc32": [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(ends, ends[1:])]})

    spread = manifest.repartition(max(1, manifest.count()), "part")
    return spread.mapInPandas(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_folder(spark: SparkSession) -> str:
    """A fresh folder on the cluster's shared storage that goes when the application ends."""
    staging = Staging(spark)
    path = staging.path("tokens")
    files, local = storage(path)
    files.create_dir(local)
    return path
