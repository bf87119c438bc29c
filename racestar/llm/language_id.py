"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row become one vector: the first
is rotated twice, the second once, and the three are multiplied, so order counts. The sum over a
text is its profile, and the sum over the texts of a language is the language's prototype. A text
gets the language whose prototype points most nearly the same way.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racestar.llm.text import documents_view

DIMENSIONS = 1024
LETTER_BITS = 21  # of a code point
BLOCK = 4096  # three-letter vectors built at once, which bounds memory on very long texts
NOT_LETTERS = regex.compile(r"\P{L}+")


@lru_cache(maxsize=1 << 14)
def letter_vectors(letter: int) -> np.ndarray:
    """The letter's own random vector, rotated twice, once and not at all."""
    plain = np.random.default_rng(letter).choice(np.array([-1, 1], np.int8), DIMENSIONS)
    return np.stack([np.roll(plain, 2), np.roll(plain, 1), plain])


def trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of three letters, packed into integers, and their counts. Words are lower-cased
    and set apart by one space; a text without letters has none."""
    words = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.frombuffer(f" {words} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    return np.unique(codes[:-2] << 2 * LETTER_BITS | codes[1:-1] << LETTER_BITS | codes[2:], return_counts=True)


def bundle(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of the three-letter vectors, each as often as it occurs."""
    total = np.zeros(DIMENSIONS)
    places = grams[:, None] >> LETTER_BITS * np.array([2, 1, 0]) & (1 << LETTER_BITS) - 1
    letters, places = np.unique(places, return_inverse=True)
    places = places.reshape(-1, 3)
    vectors_of = np.array([letter_vectors(letter) for letter in letters.tolist()], np.int8).reshape(-1, 3, DIMENSIONS)
    for start in range(0, len(grams), BLOCK):
        first, second, third = places[start:start + BLOCK].T
        vectors = vectors_of[first, 0] * vectors_of[second, 1] * vectors_of[third, 2]
        total += counts[start:start + BLOCK].astype(np.float32) @ vectors.astype(np.float32)
    return total


def learn_prototypes(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, np.ndarray]:
    """A unit vector per language from all labelled texts; rows without a language teach nothing.

    Each task adds up its own texts, so only one vector per task and language is shuffled."""
    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(DIMENSIONS))
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                grams, counts = map(np.concatenate, zip(*map(trigrams, texts)))
                distinct, places = np.unique(grams, return_inverse=True)
                sums[lang] += bundle(distinct, np.bincount(places, counts))
        if sums:
            yield pd.DataFrame({"lang": list(sums), "vector": list(sums.values())})

    view = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    parts = view.mapInPandas(add_up, "lang string, vector array<double>")
    summed = (parts.select("lang", F.posexplode("vector").alias("at", "value"))
              .groupBy("lang", "at").agg(F.sum("value").alias("value"))
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("v"))
              .select("lang", F.transform("v", lambda x: x["value"]).alias("vector")).orderBy("lang").collect())
    found = {row.lang: np.array(row.vector) for row in summed}
    return {lang: vector / np.linalg.norm(vector) for lang, vector in found.items() if vector.any()}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray],
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, lang_pred and score, the cosine with the winning prototype, at
    least 0. Texts that are null or have no letter are ``und`` with score 0, and so is every text
    if nothing was learnt. Of equally near languages the first by name wins."""
    view = documents_view(docs, id_col, text_col)
    langs = sorted(prototypes)
    matrix = np.array([prototypes[lang] for lang in langs]).reshape(-1, DIMENSIONS)

    def predict(text: str | None) -> tuple[str, float]:
        profile = bundle(*trigrams(text))
        size = np.linalg.norm(profile)
        if not size or not langs:
            return "und", 0.0
        cosines = matrix @ profile / size
        best = int(np.argmax(cosines))
        return langs[best], float(np.clip(cosines[best], 0, 1))

    def label(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [predict(text) for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": [x[0] for x in found],
                                "score": [x[1] for x in found]})

    kind = view.schema["doc_id"].dataType.simpleString()
    return view.mapInPandas(label, f"doc_id {kind}, lang_pred string, score double")
