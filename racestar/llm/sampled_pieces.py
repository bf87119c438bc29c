"""Sampled SentencePiece segmentations, all different, and back to text.

A text can be cut into vocabulary pieces in many ways. They form a lattice, and each way has a
probability: the product of its pieces' probabilities, over the sum for all ways. Adding Gumbel noise
to the log-probabilities and taking the best few is sampling without replacement. The noise needn't be
drawn for every way: the best of a whole set of ways has a known distribution. So the search keeps
a queue of sets, each with the noisy score of its best member. It takes the set with the highest
score, finds that member, and puts back what is left of the set: for each word, the ways that
agree up to it and differ there. Every step yields the next best segmentation.

No piece spans two words, so a word's part of the lattice is worked out once for all its occurrences
in a batch. All random numbers are hashes of the row's key, so a document's samples don't depend
on how the rows are spread over tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racestar.llm.near_duplicates import mix
from racestar.llm.text import documents_view

SPACE = "▁"
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")  # a word with the blanks before it
BATCH = 200_000  # characters worked on at once
BASE = np.uint64(0x9E3779B97F4A7C15)


def uniform(key: np.ndarray | np.uint64, *counters) -> np.ndarray:
    """Numbers between 0 and 1, exclusive, that depend only on the key and the counters."""
    for counter in counters:
        key = mix(np.asarray(key, np.uint64) * np.uint64(3) + np.asarray(counter).astype(np.uint64) + np.uint64(1))
    return ((key >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


class PieceTable:
    """Vocabulary pieces with log-probabilities, found by a hash of their characters.

    A byte-pair vocabulary ranks its pieces by how early they merged, that is by frequency; a
    piece's probability is taken as inverse to its rank."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.vocab_size()
        plain = [i for i in range(size) if not (self.model.is_control(i) or self.model.is_unknown(i)
                                                or self.model.is_byte(i) or self.model.is_unused(i))]
        self.bytes = np.array([self.model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)])
        self.longest = max(len(self.model.id_to_piece(i)) for i in plain)  # characters
        hashes = np.array([self.hash(self.model.id_to_piece(i)) for i in plain], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(plain)[order]
        self.maybe = np.zeros(2**20, bool)  # by the first 20 bits: most runs of characters are no piece
        self.maybe[hashes >> np.uint64(44)] = True
        scores = np.array([self.model.get_score(i) for i in plain])[order]
        ranks = scores.max() - scores + 10
        self.logs = -np.log(ranks) - np.log((1 / ranks).sum())
        self.spelt = float(self.logs.min()) - 3  # a character that has to be spelt out in bytes

    @staticmethod
    def hash(piece: str) -> int:
        value = 0
        for letter in piece:
            value = (value * int(BASE) + ord(letter) + 1) % 2**64
        return value

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and where those are in the table."""
        likely = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[likely]), len(self.hashes) - 1)
        right = self.hashes[at] == hashes[likely]
        return likely[right], at[right]


class Lattice:
    """All pieces that fit somewhere in some words, as links from character to character.

    A character's links lie side by side. ``logs`` are their log-probabilities given that a way
    passes there, over all ways from there to the word's end."""

    def __init__(self, words: list[str], table: PieceTable):
        lengths = np.array([len(word) for word in words], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(lengths)])
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        size = len(letters)
        left = np.repeat(self.starts[1:], lengths) - np.arange(size)  # characters to the word's end
        begins, sizes, pieces, logs = [], [], [], []
        at, running = np.arange(size), np.zeros(size, np.uint64)
        for length in range(1, table.longest + 1):
            fits = left[at] >= length
            at, running = at[fits], running[fits]
            running = running * BASE + letters[at + (length - 1)] + np.uint64(1)
            hit, found = table.find(running)
            begins.append(at[hit])
            sizes.append(np.full(len(hit), length))
            pieces.append(table.ids[found])
            logs.append(table.logs[found])
            if length == 1:
                spelt = np.setdiff1d(np.arange(size), at[hit], assume_unique=True)
                begins.append(spelt)
                sizes.append(np.ones(len(spelt), np.int64))
                pieces.append(-2 - letters[spelt].astype(np.int64))
                logs.append(np.full(len(spelt), table.spelt))
        begin, length, piece, log = map(np.concatenate, (begins, sizes, pieces, logs))
        # From the words' ends backwards, so that what follows a link is known when its turn comes.
        order = np.argsort(left[begin] * size + begin, kind="stable")
        begin, self.lengths, self.pieces, log = begin[order], length[order], piece[order], log[order]
        first = np.flatnonzero(np.diff(begin, prepend=-1))
        self.first = np.zeros(size, np.int64)
        self.first[begin[first]] = first
        self.rank = np.zeros(size, np.int64)
        self.rank[begin[first]] = np.arange(len(first))
        self.count = np.zeros(size, np.int64)
        self.count[begin[first]] = np.diff(first, append=len(begin))
        after = np.zeros(size + 1)
        rests = left[begin]
        bounds = np.searchsorted(rests, np.arange(1, (rests[-1] if size else 0) + 2))
        for rest, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]), 1):
            ends = begin[a:b] + self.lengths[a:b]
            log[a:b] += np.where(self.lengths[a:b] < rest, after[np.minimum(ends, size)], 0.0)
            heads = np.flatnonzero(np.diff(begin[a:b], prepend=-1))
            top = np.maximum.reduceat(log[a:b], heads)
            spans = np.diff(heads, append=b - a)
            total = top + np.log(np.add.reduceat(np.exp(log[a:b] - np.repeat(top, spans)), heads))
            after[begin[a:b][heads]] = total
            log[a:b] -= np.repeat(total, spans)
        self.logs = np.minimum(log, 0.0)
        self.upto = np.cumsum(np.exp(log))  # grows by 1 from character to character

    def draw(self, words: np.ndarray, keys: np.ndarray, draw: int) -> "Ways":
        """One way for each word at random, all in one row."""
        at, end = self.starts[words], self.starts[words + 1]
        active, steps = np.arange(len(words)), []
        while len(active):
            here = at[active]
            link, last = self.first[here], self.first[here] + self.count[here] - 1
            luck, short = self.rank[here] + uniform(keys[active], draw, len(steps)), np.arange(len(here))
            while len(short):  # a character has few links
                short = short[(self.upto[link[short]] < luck[short]) & (link[short] < last[short])]
                link[short] += 1
            steps.append((active, link))
            at[active] = here + self.lengths[link]
            active = active[at[active] < end[active]]
        counts = np.zeros(len(words) + 1, np.int64)
        for which, _ in steps:
            counts[which + 1] += 1
        begins = np.cumsum(counts)
        links = np.empty(begins[-1], np.int64)
        for step, (which, link) in enumerate(steps):
            links[begins[which] + step] = link
        return Ways(links, begins)


@dataclass
class Ways:
    """A way through the lattice for each of several words: its links, and where each word's begin."""

    links: np.ndarray
    begins: np.ndarray

    def words(self, first: int, last: int) -> "Ways":
        """Those of the words from ``first`` up to ``last``."""
        a, b = self.begins[first], self.begins[last]
        return Ways(self.links[a:b], self.begins[first:last + 1] - a)


@dataclass
class Found:
    """A sampled way, and the sets of ways that its discovery leaves: one per piece, of those that
    agree up to there and then differ."""

    way: Ways
    log_prob: float
    scores: np.ndarray  # noisy score of each set's best member
    taken: dict[int, list[int]]  # links at a piece that earlier samples took


def leave_sets(logs: np.ndarray, upto: np.ndarray, taken: np.ndarray, noise: np.ndarray, score: np.ndarray | float) -> np.ndarray:
    """The noisy score of the best way in each set that a sample with these pieces leaves.

    ``upto`` is the log-probability of the pieces before each one, ``taken`` the share of its
    alternatives that is used up besides the piece itself. Scores are Gumbel variables below
    ``score``, that of the sample."""
    rest = 1 - np.exp(logs) - taken
    with np.errstate(divide="ignore"):
        mass = upto + np.log(np.where(rest > 1e-9, rest, 0.0))
    return -np.logaddexp(-score, np.log(-np.log(noise)) - mass)


def search(lattice: Lattice, first: Found, draws: list[Ways], words: np.ndarray, key: np.uint64) -> tuple[list[Found], float]:
    """The best ways through a text's lattice under Gumbel noise, ``first`` and one for each further draw,
    fewer if there are no more; and the noisy score of the next one."""
    samples = [first]
    while True:
        best = [float(s.scores.max()) for s in samples]
        score, number = max(best), len(samples)
        if number > len(draws) or score == -np.inf:
            return samples, score
        old = samples[best.index(score)]
        piece = int(np.argmax(old.scores))
        old.scores[piece] = -np.inf
        # Another piece there, then the rest of its word and of the text at random.
        taken = [*old.taken.get(piece, []), int(old.way.links[piece])]
        word = int(np.searchsorted(old.way.begins, piece, "right")) - 1
        begin = int(old.way.begins[word])
        links = old.way.links[begin:piece].tolist()
        place = int(lattice.starts[words[word]] + lattice.lengths[links].sum())
        end = int(lattice.starts[words[word] + 1])
        most = len(links) + end - place  # pieces of the word
        luck = uniform(np.full(most, key), 2000 + number, np.arange(most))
        while place < end:
            a = int(lattice.first[place])
            chances = np.exp(lattice.logs[a:a + lattice.count[place]])
            if len(links) == piece - begin:
                chances[np.array(taken) - a] = 0
            upto = np.cumsum(chances)
            links.append(a + int(np.searchsorted(upto, luck[len(links)] * upto[-1], "right")))
            place += int(lattice.lengths[links[-1]])
        rest = draws[number - 1].words(word + 1, len(words))
        way = Ways(np.concatenate([old.way.links[:begin], links, rest.links]).astype(np.int64),
                   np.concatenate([old.way.begins[:word + 1], rest.begins + begin + len(links)]))
        logs = lattice.logs[way.links]
        upto, used = np.cumsum(logs), np.zeros(len(logs))
        used[piece] = np.exp(lattice.logs[taken]).sum()
        scores = leave_sets(logs, upto - logs, used, uniform(np.full(len(logs), key), 1000 + number, np.arange(len(logs))), score)
        scores[:piece] = -np.inf  # those sets are still the older sample's
        samples.append(Found(way, float(upto[-1]), scores, {piece: taken}))


def spelt_out(pieces: np.ndarray, table: PieceTable) -> np.ndarray:
    """Piece ids, with each character that has none replaced by the ids of its bytes."""
    at = np.flatnonzero(pieces < 0)
    if not len(at):
        return pieces
    spelt = [table.bytes[list(chr(-2 - piece).encode("utf-8", "replace"))] for piece in pieces[at].tolist()]
    if all(len(x) == 1 for x in spelt):
        pieces[at] = np.concatenate(spelt)
        return pieces
    parts = np.split(pieces, at)
    return np.concatenate([parts[0], *(x for ids, part in zip(spelt, parts[1:]) for x in (ids, part[1:]))])


def sample_texts(texts: list[str], keys: np.ndarray, samples: int, table: PieceTable) -> Iterator[list[tuple]]:
    """For each text its samples: piece ids, log-probability and log-probability of being among the samples."""
    split = [WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
    ends = np.concatenate([[0], np.cumsum([len(words) for words in split])]).astype(np.int64)
    if not ends[-1]:
        yield from ([(np.empty(0, np.int64), 0.0, 0.0)] for _ in texts)
        return
    which, distinct = pd.factorize(np.array([word for words in split for word in words], object))
    lattice = Lattice(list(distinct), table)
    places = np.arange(len(which)) - np.repeat(ends[:-1], np.diff(ends))
    word_keys = mix(np.repeat(keys, np.diff(ends)) + places.astype(np.uint64) * BASE)
    draws = [lattice.draw(which, word_keys, number) for number in range(samples)]
    # The first samples of all texts at once.
    logs = lattice.logs[draws[0].links]
    bounds = draws[0].begins[ends]
    sizes = np.diff(bounds)
    running = np.concatenate([[0.0], np.cumsum(logs)])
    upto = running[:-1] - np.repeat(running[bounds[:-1]], sizes)
    noise = uniform(np.repeat(keys, sizes), 1000, np.arange(len(logs)) - np.repeat(bounds[:-1], sizes))
    scores = leave_sets(logs, upto, 0.0, noise, np.repeat(-np.log(-np.log(uniform(keys, 999))), sizes))
    for key, a, b, first, last in zip(keys, ends[:-1], ends[1:], bounds[:-1], bounds[1:]):
        if a == b:
            yield [(np.empty(0, np.int64), 0.0, 0.0)]
            continue
        start = Found(draws[0].words(a, b), float(running[last] - running[first]), scores[first:last], {})
        ways, next_score = search(lattice, start, [draw.words(a, b) for draw in draws[1:]], which[a:b], key)
        out = []
        for found in ways:
            # log(1 - exp(-exp(x))), which is x itself where x is small
            x = found.log_prob - next_score
            included = 0.0 if x > 3 else x if x < -30 else float(np.log(-np.expm1(-np.exp(x))))
            out.append((spelt_out(lattice.pieces[found.way.links], table), found.log_prob, included))
        yield out


def sample_segmentations(docs: DataFrame, model_path: str, samples: int = 2,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and sample: doc_id, sample (from 0), pieces (ids of the SentencePiece model in
    ``model_path``), log_prob, and log_inclusion, the log of the chance that a sample of this size
    holds this segmentation, which weights an unbiased estimate.

    A document's segmentations all differ; a text with fewer ways than ``samples`` has a row for each.
    Null and empty texts have one without pieces. Rows that repeat an id and text repeat the samples."""
    with open(model_path, "rb") as file:
        model = file.read()
    view = documents_view(docs, id_col, text_col)
    kind = view.schema["doc_id"].dataType.simpleString()

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable(model)
        for batch in batches:
            sizes = np.cumsum([len(text.as_py() or "") for text in batch.column("text")]) // BATCH
            for part in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(sizes)) + 1):
                rows = batch.slice(part[0], len(part)) if len(part) else batch.slice(0, 0)
                keys = rows.column("key").to_numpy().view(np.uint64)
                found = list(sample_texts([text or "" for text in rows.column("text").to_pylist()], keys, samples, table))
                flat = [(at, number, *way) for at, ways in enumerate(found) for number, way in enumerate(ways)]
                at, number, pieces, log_prob, included = zip(*flat) if flat else ((),) * 5
                ends = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int32)
                values = np.concatenate([np.empty(0, np.int64), *pieces]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(at, pa.int64())), pa.array(number, pa.int32()),
                     pa.ListArray.from_arrays(ends, values), pa.array(log_prob, pa.float64()), pa.array(included, pa.float64())],
                    ["doc_id", "sample", "pieces", "log_prob", "log_inclusion"])
            pa.default_memory_pool().release_unused()  # workers live on and share the executor's memory

    return view.withColumn("key", F.xxhash64("doc_id")).mapInArrow(
        sample, f"doc_id {kind}, sample int, pieces array<int>, log_prob double, log_inclusion double")


def decode_pieces(pieces: Column, model_path: str) -> Column:
    """The text that a row's piece ids spell."""
    with open(model_path, "rb") as file:
        model = file.read()

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for rows in batches:
            yield pd.Series([None if ids is None else processor.decode(ids.tolist()) for ids in rows], dtype=object)

    return decode(pieces)
