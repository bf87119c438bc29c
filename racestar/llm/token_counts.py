"""Token counts by byte-pair merging, without making tokens.

A text starts as one symbol per character. The adjacent pair that the vocabulary ranks first merges,
again and again, until no neighbours can; every merge leaves one symbol less. No vocabulary piece
goes on past the end of a word, so words are counted apart and common ones are remembered.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a blank in the vocabulary
REMEMBERED = 500_000  # words per task, so that memory stays bounded


class MergeCounter:
    """Counts the tokens that a SentencePiece byte-pair model makes of a text."""

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(pieces.vocab_size())
                 if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))]
        self.ranks = {pieces.id_to_piece(i): -pieces.get_score(i) for i in plain}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ranks):
            raise ValueError("the vocabulary has pieces that span words")
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Tokens of one word: characters less merges, and more for characters spelt out in bytes."""
        ranks = self.ranks
        symbols: list[str] = list(word)
        count = sum(1 if symbol in ranks else len(symbol.encode()) for symbol in symbols)
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        # The length tells a pair that has changed since it was put on the heap.
        heap = [(ranks[pair], at, len(pair)) for at in range(len(symbols) - 1)
                if (pair := symbols[at] + symbols[at + 1]) in ranks]
        heapq.heapify(heap)
        while heap:
            _, left, length = heapq.heappop(heap)
            right = after[left]
            if not symbols[left] or right == len(symbols) or len(symbols[left]) + len(symbols[right]) != length:
                continue
            symbols[left] += symbols[right]
            symbols[right] = ""
            count -= 1
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
                if (pair := symbols[left] + symbols[after[left]]) in ranks:
                    heapq.heappush(heap, (ranks[pair], left, len(pair)))
            if (previous := before[left]) >= 0 and (pair := symbols[previous] + symbols[left]) in ranks:
                heapq.heappush(heap, (ranks[pair], previous, len(pair)))
        return count

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; null and empty texts have none."""
        if not text:
            return 0
        total, known = 0, self.known
        for word in self.words.findall(SPACE + text.replace(" ", SPACE)):
            count = known.get(word)
            if count is None:
                count = self.count_word(word)
                if len(word) <= 40:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[word] = count
            total += count
        return total


def count_tokens(text: Column, model_path: str) -> Column:
    """How many tokens the SentencePiece byte-pair model in ``model_path`` makes of each text, without
    begin and end marks; names of special tokens inside a text are ordinary text."""
    with open(model_path, "rb") as file:
        model = file.read()

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = MergeCounter(model)
        for texts in batches:
            yield pd.Series([counter.count(text) for text in texts], dtype="int64")

    return count(text)
