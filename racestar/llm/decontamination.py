"""Benchmark passages inside documents, found through a positional inverted index.

The index stores where each benchmark word stands in the corpus. A passage is looked up by its two
rarest words: their position lists, each moved back by the word's offset in the benchmark item,
meet where the item may begin. Common words are never looked up, and only documents with such a
meeting point are compared word by word.

The index goes to storage once. Counts of words come from it, all joins are on equal keys, and
the text of a document never leaves its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racestar.llm.text import PLAIN_WORDS, ascii_lower, documents_view, words
from racestar.operators.staging import Staging


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def benchmark_items(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Distinct items that have words: item_id, words, and the length of their windows."""
    kept = items.select(F.col(id_col).cast("string").alias("item_id"),
                        words(ascii_lower(F.col(text_col)), PLAIN_WORDS).alias("item_words"))
    kept = kept.where(F.size("item_words") > 0).distinct()
    return kept.select(F.xxhash64("item_id", "item_words").alias("item"), "item_id", "item_words",
                       F.least(F.lit(window), F.size("item_words")).alias("window"))


def word_postings(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The index: (word, doc_id, position) for every occurrence of a word of ``vocabulary``."""
    tokens = docs.select("doc_id", F.posexplode(words(ascii_lower(F.col("text")), PLAIN_WORDS)).alias("at", "word"))
    return tokens.join(vocabulary, "word", "left_semi")


def rare_anchors(items: DataFrame, frequencies: DataFrame, anchors: int) -> DataFrame:
    """The positions of each item that hold one of the rarest ``anchors`` words of some window.

    A window with a word that the corpus lacks can't occur and needs none."""
    placed = items.select("item", "window", F.posexplode("item_words").alias("item_at", "word"))
    counted = placed.join(frequencies, "word", "left")
    ranked = counted.groupBy("item", "window").agg(F.sort_array(F.collect_list(F.struct(
        "item_at", F.coalesce("frequency", F.lit(0)).alias("frequency"), "word"))).alias("terms"))
    spans = F.transform(F.sequence(F.lit(1), F.size("terms") - F.col("window") + 1), lambda start: F.slice(
        F.array_sort(F.transform(F.slice("terms", start, F.col("window")), lambda t: F.struct(
            t["frequency"], t["item_at"], t["word"]))), 1, anchors))
    chosen = F.explode(F.array_distinct(F.flatten(F.filter(spans, lambda span: span[0]["frequency"] > 0))))
    return ranked.select("item", F.least(F.col("window"), F.lit(anchors)).alias("needed"), chosen.alias("term")) \
        .select("item", "needed", "term.item_at", "term.word")


def find_passages(docs: DataFrame, items: DataFrame, window: int = 13, slop: int = 0,
                  id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, and ``passages``, the windows of benchmark items that
    it holds: item_id, start (first word in the document), length and ``exact``.

    A window is ``window`` consecutive words of an item, or a shorter item as a whole. With a
    ``slop`` above 0, a stretch of ``window + slop`` words that holds all words of a window in any
    order counts as a proximity match, ``exact`` false. Words are runs of letters and digits,
    A-Z lower-cased. Null and empty texts have no words and match nothing; an item repeated word
    for word counts once."""
    staging = Staging(docs.sparkSession)
    view = documents_view(docs, id_col, text_col)
    bench = staging.keep(benchmark_items(items, item_id_col, item_text_col, window))
    postings = staging.keep(word_postings(view, bench.select(F.explode("item_words").alias("word")).distinct()))
    frequencies = postings.groupBy("word").agg(F.count("*").alias("frequency"))
    # Words of a loose match are shifted against each other, so there one rare word has to do.
    anchors = staging.keep(rare_anchors(bench, frequencies, 1 if slop else 2))
    # A loose match lies around that word, so its own position counts too.
    place = ["at"] if slop else []
    meetings = (postings.join(anchors, "word")
                .groupBy("doc_id", "item", (F.col("at") - F.col("item_at")).alias("shift"), *place)
                .agg(F.count("*").alias("met"), F.first("needed").alias("needed"))
                .where("met >= needed"))
    suspects = (meetings.join(bench, "item").groupBy("doc_id")
                .agg(F.collect_list(F.struct("item_id", "item_words", "window", "shift", *place)).alias("suspects")))
    suspects = staging.keep(suspects)
    staging.drop(postings)

    def compare(text_words: Column):
        def windows_at(suspect: Column) -> Column:
            length = suspect["window"]

            def look(offset: Column) -> Column:
                start = suspect["shift"] + offset
                wanted = F.slice(suspect["item_words"], offset + 1, length)
                exact = (start >= 0) & (F.slice(text_words, F.greatest(start, F.lit(0)) + 1, length) == wanted)
                found = exact
                if slop:
                    # Every stretch with the rare word in it; the last that matches starts with a word of the item.
                    at, reach = suspect["at"], length + slop
                    stretches = F.filter(F.sequence(F.greatest(at - reach + 1, F.lit(0)), at), lambda first: F.size(
                        F.array_except(wanted, F.slice(text_words, first + 1, reach))) == 0)
                    near = F.when((at - start >= 0) & (at - start < length), F.array_max(stretches))
                    found = exact | near.isNotNull()
                    start = F.when(exact, start).otherwise(near)
                return F.struct(suspect["item_id"].alias("item_id"), F.greatest(start, F.lit(0)).alias("start"),
                                length.alias("length"), exact.alias("exact"), found.alias("found"))

            offsets = F.sequence(F.lit(0), F.size(suspect["item_words"]) - length)
            hits = F.filter(F.transform(offsets, look), lambda hit: hit["found"])
            return F.array_distinct(hits) if slop else hits
        return windows_at

    nothing = F.expr("cast(array() as array<struct<item_id: string, start: int, length: int, exact: boolean>>)")
    checked = _let(words(ascii_lower(F.col("text")), PLAIN_WORDS), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.when(F.col("suspects").isNull(), nothing).otherwise(F.transform(
            F.flatten(F.transform("suspects", compare(w))),
            lambda hit: F.struct(hit["item_id"].alias("item_id"), hit["start"].alias("start"),
                                 hit["length"].alias("length"), hit["exact"].alias("exact")))).alias("passages")))
    # Suspects grow with the corpus, so they are never sent to all executors.
    joined = view.join(suspects.hint("merge"), "doc_id", "left")
    return joined.select("doc_id", checked.alias("c")).select("doc_id", "c.*")


def contamination(passages: DataFrame, least_share: float = 0.05) -> DataFrame:
    """What :func:`find_passages` found, summed up per document: doc_id, n_words, n_hit (words in some
    exact passage), ``items`` (their ids as sorted text) and ``contaminated``, whether at least
    ``least_share`` of the words are hit."""
    exact = F.filter("passages", lambda p: p["exact"])
    covered = F.array_distinct(F.flatten(F.transform(
        exact, lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1))))
    found = passages.select("doc_id", "n_words", F.size(covered).cast("bigint").alias("n_hit"),
                            F.array_sort(F.array_distinct(F.filter(F.transform(
                                exact, lambda p: p["item_id"]), lambda i: i.isNotNull()))).alias("items"))
    return found.withColumn("contaminated", (F.col("n_hit") > 0)
                            & (F.col("n_hit") >= F.lit(str(least_share)).cast("decimal(10,6)") * F.col("n_words")))
