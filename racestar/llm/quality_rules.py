"""Quality by weak supervision: several rough rules vote on each document, and how far each rule
can be trusted is estimated from how the rules agree, without labels.

A rule says good (1), bad (-1) or abstains (0). Two hidden classes are fitted to the counts of vote
patterns by expectation-maximisation, which gives each rule its vote rates in good and in bad
documents. A document's probability of being good follows from its votes: a rule that objects where
all others approve is outvoted. So every fault should be seen by two rules or more, each in its own way.

The counts of patterns are all that reaches the driver: at most 3 to the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racestar.llm.text import SPACED_WORDS, array_rows, documents_view, run_hashes, text_bytes, word_hashes
from racestar.operators.staging import Staging

WINDOW = 8  # words
SPACES = np.frombuffer(b" \t\n\v\f\r", np.uint8)
SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
            "n_letters", "n_distinct_words", "n_plain", "n_lone_symbols", "n_glued_symbols"]


def repeated_words(hashes: np.ndarray) -> int:
    """How many words lie in a window of eight that the text has at least twice."""
    windows = run_hashes(hashes, WINDOW)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    steps = np.zeros(len(hashes) + 1, np.int64)
    starts = np.flatnonzero(np.isin(windows, twice))
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(steps)))


def placed_symbols(data: np.ndarray) -> tuple[int, int]:
    """How many symbols of a text stand alone between spaces, and how many follow another character."""
    at = np.flatnonzero(np.isin(data, SYMBOLS))
    spaced = np.concatenate([[True], np.isin(data, SPACES), [True]])  # with the text's edges
    return int(np.count_nonzero(spaced[at] & spaced[at + 2])), int(np.count_nonzero(~spaced[at]))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for hashes, data in zip(array_rows(batch.column("hashes")), text_bytes(batch.column("text"))):
            seen = np.bincount(data, minlength=256)
            lines = [line for line in data.tobytes().split(b"\n") if line.strip(b" \t\v\f\r")]
            rows.append((
                len(hashes), len(data) - seen[128:192].sum() - seen[SPACES].sum(), seen[SYMBOLS].sum(),
                len(lines) - len(set(lines)), repeated_words(hashes), len(lines), seen[65:91].sum(),
                seen[65:91].sum() + seen[97:123].sum(), len(np.unique(hashes)),
                seen[48:58].sum() + seen[65:91].sum() + seen[97:123].sum() + seen[192:].sum(),
                *(placed_symbols(data) if seen[SYMBOLS].any() else (0, 0)),
            ))
        table = np.array(rows, np.int64).reshape(-1, len(MEASURES))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, table.T)], ["doc_id", *MEASURES])
        pa.default_memory_pool().release_unused()  # workers live on and share the executor's memory


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the counts that the rules look at; a null text counts as empty."""
    view = documents_view(docs, id_col, text_col)
    hashed = view.withColumn("hashes", word_hashes(F.col("text"), SPACED_WORDS))
    kind = view.schema["doc_id"].dataType.simpleString()
    return hashed.mapInArrow(_measure, f"doc_id {kind}, " + ", ".join(f"{m} bigint" for m in MEASURES))


def vote(bad: Column, good: Column) -> Column:
    """-1 where ``bad`` holds, else 1 where ``good`` does, else 0; null conditions abstain."""
    return F.when(bad, -1).when(good, 1).otherwise(0)


def default_rules() -> dict[str, Column]:
    """Rules over the columns of :func:`measure_texts`; between the two limits a rule abstains."""
    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.nullif(F.col(whole), F.lit(0))

    length = share("word_chars", "n_words")
    return {
        "repeats": vote(share("n_repeat_words", "n_words") > 0.3, share("n_repeat_words", "n_words") < 0.1),
        "symbols": vote(share("n_symbols", "n_words") > 0.2, share("n_symbols", "n_words") < 0.05),
        # The next two see the same fault in other ways. They never approve, as that would count one merit thrice.
        "placed_symbols": vote((share("n_lone_symbols", "n_words") > 0.1) | (share("n_glued_symbols", "n_words") > 0.2), F.lit(False)),
        "plain": vote(share("n_plain", "word_chars") < 0.92, F.lit(False)),  # letters, digits, all beyond ASCII
        # Of a few lines, one repeated says little.
        "dup_lines": vote((share("n_dup_lines", "n_lines") > 0.3) & (F.col("n_lines") > 5),
                          share("n_dup_lines", "n_lines") < 0.1),
        "capitals": vote(share("n_capitals", "n_letters") > 0.5, share("n_capitals", "n_letters") < 0.2),
        "word_length": vote((length < 2) | (length > 12), length.between(3, 9)),
        "variety": vote(F.col("n_distinct_words") * F.col("n_distinct_words") < 4 * F.col("n_words"),
                        F.col("n_distinct_words") * F.col("n_distinct_words") > 12 * F.col("n_words")),
        "length": vote(F.col("n_words") < 10, F.col("n_words") >= 40),
    }


@dataclass(frozen=True)
class VoteModel:
    """What expectation-maximisation found: ``rates[class, rule, vote + 1]`` with class 1 good."""

    rules: tuple[str, ...]
    good_share: float
    rates: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Per rule, how often a vote that it does cast is right."""
        share = np.array([1 - self.good_share, self.good_share])
        right = share[0] * self.rates[0, :, 0] + share[1] * self.rates[1, :, 2]
        cast = (share[:, None] * (self.rates[:, :, 0] + self.rates[:, :, 2])).sum(axis=0)
        return dict(zip(self.rules, map(float, right / cast)))

    def probability(self) -> Column:
        """The probability that a document with these vote columns is good."""
        log_odds = F.lit(float(np.log(self.good_share / (1 - self.good_share))))
        for at, rule in enumerate(self.rules):
            bad, none, good = (float(x) for x in np.log(self.rates[1, at] / self.rates[0, at]))
            log_odds = log_odds + F.when(F.col(rule) < 0, bad).when(F.col(rule) > 0, good).otherwise(none)
        return 1 / (1 + F.exp(-log_odds))


def fit_votes(rules: tuple[str, ...], patterns: np.ndarray, counts: np.ndarray, prior: float = 0.01,
              rounds: int = 500) -> VoteModel:
    """Fit both classes to ``patterns`` (rows of -1, 0, 1) that occur ``counts`` times.

    It starts from the belief that a document nobody objects to is good. Each rule's rates are drawn
    towards those of a careful rule, as if a share ``prior`` of the corpus, one document at least, had shown them.
    Without any documents the classes stay at the first belief."""
    one_hot = (patterns[:, :, None] == np.array([-1, 0, 1])).astype(float)
    good = np.where((patterns < 0).any(axis=1), 0.1, 0.95)
    smooth = max(prior * counts.sum(), 1)
    careful = np.array([[0.4, 0.3, 0.3], [0.002, 0.3, 0.698]])[:, None]
    for _ in range(rounds):
        weight = np.stack([(1 - good) * counts, good * counts])
        rates = np.einsum("cp,prv->crv", weight, one_hot) + smooth * careful
        rates /= rates.sum(axis=2, keepdims=True)
        share = (weight[1].sum() + 1) / (counts.sum() + 2)
        log_odds = np.log(share / (1 - share)) + np.einsum("prv,rv->p", one_hot, np.log(rates[1] / rates[0]))
        before, good = good, 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
        if not len(good) or np.abs(good - before).max() < 1e-9:
            break
    return VoteModel(rules, float(share), rates)


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  rules: Mapping[str, Column] | None = None) -> tuple[DataFrame, VoteModel]:
    """Per document the counts, each rule's vote and ``quality``, the probability of being good;
    and the fitted model. Null and empty texts are measured as empty, which the rules judge."""
    staging = Staging(docs.sparkSession)
    votes = {f"vote_{name}": rule for name, rule in (rules or default_rules()).items()}
    voted = staging.keep(measure_texts(docs, id_col, text_col).withColumns(votes))
    counted = voted.groupBy(*votes).count().collect()
    table = np.array([list(row) for row in counted], np.int64).reshape(-1, len(votes) + 1)
    model = fit_votes(tuple(votes), table[:, :-1], table[:, -1])
    return voted.withColumn("quality", model.probability()), model
