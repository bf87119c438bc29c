"""Toxic text by compression distance.

Two zstandard dictionaries are built from labelled texts: one of the words of ordinary texts, one
that adds the words that mark toxic texts. A window of text that gets shorter with the second
dictionary than with the first speaks the toxic texts' language. How much shorter, and how often,
is turned into a probability by thresholds that are calibrated on other labelled texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racestar.llm.text import documents_view

WINDOW = 10  # words
ORDINARY_WORDS = 4000  # the most common ones fill the first dictionary


def windows(text: str) -> Iterator[bytes]:
    """The lower-cased words of a text, ten at a time."""
    words = text.lower().split()
    for start in range(0, len(words), WINDOW):
        yield f" {' '.join(words[start:start + WINDOW])} ".encode("utf-8", "replace")


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, and the weights of a window's gains in the final score."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...] = ()

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        # Short matches count, and the search is thorough: a window is only a few words long.
        settings = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_BTLAZY2, window_log=17, hash_log=15, chain_log=16, search_log=5,
            min_match=5, write_checksum=False, write_content_size=False, write_dict_id=False)
        made = []
        for content in (self.ordinary, self.toxic):
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=settings)
            made.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=words))
        return made

    def gains(self, text: str | None) -> list[float]:
        """What sums up a text: its largest gain in bytes, and its clear gains altogether and per window."""
        ordinary, toxic = self.compressors
        gain = np.array([len(ordinary.compress(w)) - len(toxic.compress(w)) for w in windows(text or "")] or [0])
        clear = gain[gain >= 3].sum()
        return [min(float(gain.max()), 8.0), math.log1p(clear), 10 * min(clear / len(gain), 1.0)]

    def score(self, text: str | None) -> float:
        """The probability that a text is toxic."""
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.weights, [1.0, *self.gains(text)]), -30, 30))))


def build_dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """Dictionary contents; what matters most stands last, where matches are cheapest.

    A word marks toxic texts if at least one in fifty of them has it, and its share there is twenty
    times that among ordinary texts."""
    seen, common = (Counter(word for text in texts for word in dict.fromkeys(text.lower().split())) for texts in (toxic, ordinary))
    marks = [word for word, n in seen.most_common()
             if n >= max(2, 0.02 * len(toxic)) and (n + 0.5) / (len(toxic) + 1) > 20 * (common[word] + 0.5) / (len(ordinary) + 1)]
    base = " ".join(word for word, _ in reversed(common.most_common(ORDINARY_WORDS)))
    return f" {base} ".encode(), f" {' '.join(reversed(marks))} {base} ".encode()


def fit_weights(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method, held back a little so that clear cases can't run away."""
    x = np.column_stack([np.ones(len(features)), features])
    weights, ridge = np.zeros(x.shape[1]), 0.1 * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ weights)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, weights))


def learn_toxicity(texts: Iterable[str | None], labels: Iterable[int], log_odds_shift: float = 0.0) -> ToxicityModel:
    """A model from labelled texts: half of them fill the dictionaries, the others calibrate.

    Where toxic texts are rarer or more common among these than in truth, ``log_odds_shift``, the log of
    the true odds less that of the odds here, puts the scores right.

    Copies count once, as toxic if at least half of their labels say so. Without toxic or without ordinary texts, the score is the share of toxic ones
    as far as it is known, or 0.01."""
    votes = Counter()
    for text, label in zip(texts, labels):
        if text:
            votes[text] += 1 if label else -1
    rows = sorted(((text, int(vote >= 0)) for text, vote in votes.items()), key=lambda r: hash_of(r[0]))
    split = [[text for text, label in rows if label == kind] for kind in (1, 0)]
    build = [texts[::2] for texts in split]
    model = ToxicityModel(*build_dictionaries(*build))
    held = [(text, label) for texts, label in zip(split, (1, 0)) for text in texts[1::2]]
    if len({label for _, label in held}) < 2:
        known = float(bool(split[0]) and not split[1])
        return ToxicityModel(model.ordinary, model.toxic, (4.6 if known else -4.6, 0.0, 0.0, 0.0))
    weights = fit_weights(np.array([model.gains(text) for text, _ in held]), np.array([label for _, label in held]))
    return ToxicityModel(model.ordinary, model.toxic, (weights[0] + log_odds_shift, *weights[1:]))


def hash_of(text: str) -> int:
    """A fixed shuffle of texts."""
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace"))


def sample_labelled(docs: DataFrame, labels: DataFrame, per_class: int = 3000, id_col: str = "doc_id",
                    text_col: str = "text", label_col: str = "toxic") -> tuple[list[str], list[int], float]:
    """Texts and labels of at most ``per_class`` documents of either label, picked by a hash of the id,
    and the log of the odds of a toxic label among all labels less that among the picked ones.

    Only this bounded set of ids is broadcast, and only its texts reach the driver."""
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    picked = [known.where(F.col("label") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for kind in (1, 0)]
    rows = documents_view(docs, id_col, text_col).join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    found = rows.where(F.col("text").isNotNull()).select("text", "label").collect()
    counts = dict(known.where(F.col("label").isin(0, 1)).groupBy("label").count().collect())
    toxic, ordinary = (math.log(max(counts.get(kind, 0) / per_class, 1)) for kind in (1, 0))
    return [row.text for row in found], [row.label for row in found], toxic - ordinary


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and score, the probability that the text is toxic.

    A null text is scored like an empty one."""
    view = documents_view(docs, id_col, text_col)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": [model.score(text) for text in frame["text"]]})

    return view.mapInPandas(score, f"doc_id {view.schema['doc_id'].dataType.simpleString()}, score double")
