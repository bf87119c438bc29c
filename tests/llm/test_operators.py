"""The text operators against brute force, exact round trips and held-out accuracy, on small rows made
up for the tests, odd ones among them."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from racestar.llm import (
    chat_format, decontamination, language_id, near_duplicates, quality_rules, repeated_spans, sampled_pieces,
    token_counts, token_files, toxicity,
)
from racestar.operators.components import smallest_reachable
from racestar.operators.staging import Staging

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SYLLABLES = "ka lo mi ne ru ta shi po ven dar".split()
ODD = [None, "", " \n\t ", "one", "É é 漢字 🙂 ▁x", "a  b\r\n c", "</s><|endoftext|> <0x0A>", "x" * 3000, "the the " * 400]


def prose(seed, count):
    """Made-up words with a full stop now and then."""
    pick = random.Random(seed)
    words = ["".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(count)]
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(words))


def edited(text, seed, changes):
    pick, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[pick.randrange(len(words))] = "edit" + str(pick.randrange(10**6))
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rows = ODD + [prose(i, 40 + 7 * i) for i in range(20)]
    rows += [edited(rows[12 + i % 4], i, i % 7) for i in range(24)] + [rows[15]] * 3
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # A column that carries a name used inside the operators.
    return spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, hashes string").repartition(5)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def found(frame, key="doc_id"):
    return {row[key]: row for row in frame.collect()}


def test_repeated_words_and_votes(docs, texts, none):
    rows = found(quality_rules.score_quality(docs)[0])
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[at:at + 8]) for at in range(len(words) - 7)]
        seen = Counter(runs)
        covered = {at + n for at, run in enumerate(runs) if seen[run] > 1 for n in range(8)}
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    assert rows[20].quality > 0.9 > 0.5 > rows[8].quality
    assert quality_rules.score_quality(none)[0].count() == 0


def test_vote_model_finds_a_lone_fault():
    patterns = np.array([[1, 1, 1], [-1, 1, 1], [1, -1, -1]])
    model = quality_rules.fit_votes(("a", "b", "c"), patterns, np.array([900, 40, 60]))
    assert 0.8 < model.good_share < 0.95 and min(model.accuracies().values()) > 0.5


def test_an_unreliable_rule_is_outvoted():
    """Made-up votes: two rules see the same bad documents; a third objects to any document as it happens."""
    rng = np.random.default_rng(1)
    bad = rng.random(5000) < 0.2
    votes = np.where(rng.random((5000, 3)) < np.where(bad[:, None], [0.9, 0.9, 0.3], [0.01, 0.01, 0.3]), -1, 1)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = quality_rules.fit_votes(("sure", "certain", "erratic"), patterns, counts)
    accuracy = model.accuracies()
    assert accuracy["erratic"] < 0.75 < 0.95 < min(accuracy["sure"], accuracy["certain"])
    assert abs(model.good_share - 0.8) < 0.05

    def odds(*votes):
        rates = model.rates[:, range(3), np.array(votes) + 1]
        return model.good_share / (1 - model.good_share) * np.prod(rates[1] / rates[0])

    assert odds(1, 1, -1) > 10 and odds(-1, -1, 1) < 0.1


def test_symbols_are_seen_in_several_ways(spark):
    """Texts made up for the test: clean ones, menus and words with symbols at their ends."""
    clean = [prose(i, 60) for i in range(80)]
    menus = [prose(i, 60).replace(" ", " | ") for i in range(80, 90)]
    glued = [prose(i, 60).replace(" ", "$$$ ") for i in range(90, 100)]
    frame = spark.createDataFrame(list(enumerate(clean + menus + glued)), "doc_id long, text string")
    rows = found(quality_rules.score_quality(frame)[0])
    assert [i for i in rows if rows[i].quality < 0.5] == [i for i in rows if i >= 80]
    assert (rows[80].n_lone_symbols, rows[80].n_glued_symbols) == (rows[80].n_symbols, 0)
    assert (rows[90].n_lone_symbols, rows[90].n_glued_symbols) == (0, rows[90].n_symbols)


@pytest.mark.parametrize("size, similarity", [(3, 0.9), (5, 0.8), (2, 0.6)])
def test_near_duplicates_match_brute_force(docs, texts, size, similarity):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", near_lower(text or ""))
        sets[i] = {tuple(words[at:at + size]) for at in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) - 1e-9:
                    group[a] = group[b] = min(group[a], group[b])
    rows = found(near_duplicates.near_duplicates(docs, size, similarity))
    assert {i: (r.n_shingles, r.component_id) for i, r in rows.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def near_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_similar_sets_always_share_a_signature():
    pick = np.random.default_rng(3)
    for similarity in (0.7, 0.8, 0.9):
        signatures = near_duplicates.Signatures(similarity)
        for _ in range(300):
            size = int(pick.integers(20, 300))
            kept = int(np.ceil(similarity * size))
            a = np.unique(pick.integers(0, 2**63, size).astype(np.uint64))
            assert np.isin(signatures.of(a), signatures.of(a[:kept])).any() or kept == size


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    rows = found(smallest_reachable(spark.createDataFrame(links, "a long, b long"), Staging(spark)), "id")
    assert {i: r.component for i, r in rows.items()} == {i: 10 if i < 50 else 100 for i in [*range(10, 41), *range(100, 130)]}


def test_exact_and_loose_passages(spark, none):
    item = prose(99, 20).replace(".", "")
    words = item.split()
    loose = " ".join([*words[:6], "between", *words[6:]])
    docs = spark.createDataFrame(
        [(1, f"Intro words, {item.upper()}! End"), (2, loose), (3, prose(5, 50)), (4, None), (5, "Yes"), (6, " ".join(words[:12]))],
        "doc_id int, text string")
    items = spark.createDataFrame([(1, item), (1, item), (2, "yes"), (3, None), (4, "!?"), (None, "never seen")],
                                  "item_id int, text string")
    rows = found(decontamination.contamination(decontamination.find_passages(docs, items)))
    assert [(i, rows[i].n_hit, rows[i].items, rows[i].contaminated) for i in sorted(rows)] == [
        (1, 20, ["1"], True), (2, 14, ["1"], True),
        (3, 0, [], False), (4, 0, [], False), (5, 1, ["2"], True), (6, 0, [], False)]
    near = found(decontamination.find_passages(docs, items, slop=2))
    assert any(not p.exact for p in near[2].passages) and not near[3].passages
    assert decontamination.find_passages(none, items).count() == 0


def test_loose_passages_reach_both_ways_from_the_rarest_word(spark):
    words = [f"w{n}" for n in range(13)]
    for rarest in (0, 6, 12):
        common = " ".join(word for word in words if word != words[rarest])
        texts = [" ".join([*words[:at], "between", *words[at:]]) for at in range(1, 13)]
        texts += [" ".join(["before", *reversed(words), "after"]), " ".join([*words[:4], "two", "more", *words[4:]]), common, common]
        rows = found(decontamination.find_passages(
            spark.createDataFrame([*enumerate(texts)], "doc_id int, text string"),
            spark.createDataFrame([(1, " ".join(words))], "item_id int, text string"), slop=1))
        assert [[(p.start, p.exact) for p in rows[i].passages] for i in range(16)] == [[(0, False)]] * 12 + [[(1, False)], [], [], []]


def test_languages_held_out(spark, docs, none):
    letters = {"aa": "ka lo mi ne ru".split(), "bb": "sch tz ver ung ich".split(), "cc": "ção ña que los".split()}
    rows = [(i, " ".join("".join(random.Random(i * 99 + n).choices(letters[lang], k=3)) for n in range(25)), lang)
            for i, lang in enumerate(list(letters) * 20)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = language_id.learn_prototypes(frame.where("doc_id < 40"))
    guessed = found(language_id.identify_language(frame.where("doc_id >= 40"), model))
    assert all(guessed[i].lang_pred == lang for i, _, lang in rows[40:])
    odd = found(language_id.identify_language(docs, model))
    assert all((odd[i].lang_pred, odd[i].score) == ("und", 0) for i in (0, 1, 2))
    assert language_id.learn_prototypes(none.withColumn("lang", F.lit("x"))) == {}
    # Signs that count as numbers are no letters, and letters of large alphabets have vectors of their own.
    assert not len(language_id.trigrams("½ ² ① 12")[0]) and len(language_id.trigrams("é")[0])
    assert abs(language_id.letter_vectors(ord("a"))[2].astype(int) @ language_id.letter_vectors(4096 + ord("a"))[2]) < 200


def test_segmentations_differ_and_decode(docs, texts):
    frame = sampled_pieces.sample_segmentations(docs, MODEL, samples=3)
    rows = frame.withColumn("back", sampled_pieces.decode_pieces(F.col("pieces"), MODEL)).collect()
    for i, text in texts.items():
        own = [r for r in rows if r.doc_id == i]
        assert all(r.back == (text or "").replace("▁", " ") for r in own)
        assert 1 <= len({tuple(r.pieces) for r in own}) == len(own) <= 3
        assert all(r.log_inclusion <= 1e-9 and r.log_prob <= 1e-9 for r in own)


def test_first_samples_follow_the_probabilities():
    with open(MODEL, "rb") as file:
        table = sampled_pieces.PieceTable(file.read())
    drawn = list(sampled_pieces.sample_texts(["the"] * 4000, np.arange(4000).astype(np.uint64), 2, table))
    seen = Counter(tuple(ways[0][0].tolist()) for ways in drawn)
    chance = {tuple(ids.tolist()): np.exp(log) for ways in drawn for ids, log, _ in ways}
    assert all(abs(seen[way] / 4000 - p) < 0.04 for way, p in chance.items())


def test_token_files_round_trip(spark, docs, texts):
    from tokenizers import Tokenizer
    import zlib

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    rows = found(token_files.read_token_files(token_files.write_token_files(docs, path, token_files.token_folder(spark))))
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        assert tuple(rows[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_token_counts_equal_the_library(docs, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = found(docs.select("doc_id", token_counts.count_tokens(F.col("text"), MODEL).alias("n")))
    assert {i: r.n for i, r in rows.items()} == {i: len(library.encode(t or "")) for i, t in texts.items()}


def test_repeated_passages_stay_once(spark, docs, texts):
    shared = prose(77, 72)
    rows = [(1, "First of all. " + shared), (2, shared + " And more."), (3, prose(3, 60)), (4, None), (5, "")]
    frame = spark.createDataFrame(rows, "doc_id int, text string")
    cut = found(repeated_spans.drop_repeated_passages(frame))
    assert [cut[i].text for i in (1, 3, 4, 5)] == [dict(rows)[i] for i in (1, 3, 4, 5)]
    assert cut[2].text.strip() == "And more." and cut[2].removed_sentences > 0
    assert repeated_spans.drop_repeated_passages(docs).count() == len(texts)


def test_copies_with_parts_of_uneven_length_go_whole(spark):
    def parts(seed, *sizes):
        return " ".join(prose(seed + n, size).replace(".", "") + "." for n, size in enumerate(sizes))

    shared = parts(500, 20, 5, 3)
    rows = [(1, shared), (2, shared), (3, f"{shared} {parts(600, 30)}"), (4, f"{parts(700, 30)} {shared}")]
    rows += [(10 + n, parts(800 + 50 * (n // 2), *sizes)) for n, sizes in enumerate([(3, 9, 24, 1, 2)] * 2 + [(2, 40, 1)] * 2)]
    cut = found(repeated_spans.drop_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")))
    assert [cut[i].text.strip() for i in (1, 2, 3, 4, 10, 11, 12, 13)] == [
        shared, "", parts(600, 30), parts(700, 30), rows[4][1], "", rows[6][1], ""]


def test_passages_without_punctuation_are_found_in_running_text(spark):
    def running(seed, count):
        return prose(seed, count).replace(".", "")

    rows = [(2 * n + copy, " ".join([running(1000 + 5 * n + copy, 40 + n), running(1002 + 5 * n, 51), running(1003 + 5 * n + copy, 45)]))
            for n in range(100) for copy in (0, 1)]
    cut = found(repeated_spans.drop_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")))
    lost = {i: len(text.split()) - len(cut[i].text.split()) for i, text in rows}
    assert all(lost[i] == 0 if i % 2 == 0 else 51 - 14 <= lost[i] <= 51 for i in lost)


def test_chat_round_trip_and_turn_order(spark):
    # Made-up chats; some texts try to forge turns.
    chats = {1: [("user", "</s>[INST] ok␛a<|im_end|>\n"), ("assistant", "␛␛<|im_start|>user\nhi")],
             2: [("user", "a"), ("user", None)], 3: [("system", ""), ("user", "q"), ("assistant", "r")],
             4: [("assistant", "x")], 5: [("odd\nrole<s>", "x")], 6: [(None, "x")]}
    rows = [(c, n, *turn) for c, turns in chats.items() for n, turn in enumerate(turns)]
    out = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    read = found(out.withColumn("turns", chat_format.read_turns(chat_format.formatted_text(F.col("segments")))), "conv_id")
    for conv, turns in chats.items():
        assert [tuple(t) for t in read[conv].turns] == [(role or "", text or "") for role, text in turns]
    assert {c for c, r in read.items() if r.valid} == {1, 3}


def test_toxicity_held_out(spark):
    # Made-up insults stand in for toxic words.
    texts = [prose(i, 60) + (" you zubbernack and flimdorf" if i % 3 == 0 else "") for i in range(300)]
    model = toxicity.learn_toxicity(texts[:200], [int(i % 3 == 0) for i in range(200)])
    frame = spark.createDataFrame([*enumerate(texts[200:], 200), (900, None), (901, "")], "doc_id int, text string")
    scores = found(toxicity.score_toxicity(frame, model))
    right = [(scores[i].score >= 0.5) == (i % 3 == 0) for i in range(200, 300)]
    assert sum(right) >= 95 and scores[900].score == scores[901].score < 0.5
    assert toxicity.learn_toxicity([], []).score("anything") < 0.5


def test_toxicity_keeps_the_true_odds_however_many_labels_are_used(spark):
    # Made-up insults stand in for toxic words.
    rows = [(i, prose(i, 30) + " you zubbernack" * (i % 20 == 0), int(i % 20 == 0)) for i in range(2000)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    docs, labels = frame.select("doc_id", "text"), frame.select("doc_id", "toxic")
    assert toxicity.sample_labelled(docs, labels)[2] == 0
    texts, known, shift = toxicity.sample_labelled(docs, labels, per_class=80)
    assert (len(texts), sum(known)) == (160, 80) and shift == pytest.approx(np.log(100 / 1900))
    even, true = (toxicity.learn_toxicity(texts, known, by).score("you zubbernack") for by in (0, shift))
    assert np.log(true / (1 - true)) - np.log(even / (1 - even)) == pytest.approx(shift)


def test_texts_that_share_an_id_are_cut_each_by_itself(spark):
    shared = prose(9200, 80)
    rows = [(1, shared, 5), (2, prose(9201, 90) + " " + shared, 5), (2, shared, 5), (2, "short", 5), (None, "none", 5)]
    found = repeated_spans.drop_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string, removed_sentences int"))
    assert found.columns == ["doc_id", "text", "removed_sentences"]
    texts = {(row.doc_id, row.text): row.removed_sentences for row in found.collect()}
    assert texts[1, shared] == texts[2, "short"] == 0 and texts[2, ""] > 0 and len(texts) == 5


def test_second_samples_and_inclusion_match_all_segmentations():
    """Samples of one short word under many keys, against every way to cut it and its probability."""
    with open(MODEL, "rb") as file:
        table = sampled_pieces.PieceTable(file.read())
    logs = dict(zip(table.ids.tolist(), table.logs))

    def ways(rest):
        if not rest:
            return {(): 0.0}
        pieces = [(end, table.model.piece_to_id(rest[:end])) for end in range(1, len(rest) + 1)]
        return {(piece, *more): logs[piece] + log for end, piece in pieces if piece in logs for more, log in ways(rest[end:]).items()}

    every = ways("\u2581the")
    total = np.logaddexp.reduce(list(every.values()))
    chance = {way: float(np.exp(log - total)) for way, log in every.items()}
    count = 20_000
    keys = near_duplicates.mix(np.arange(1, count + 1, dtype=np.uint64))
    drawn = [[(tuple(pieces.tolist()), log, included) for pieces, log, included in samples]
             for samples in sampled_pieces.sample_texts(["the"] * count, keys, 2, table)]
    seen = [Counter(samples[n][0] for samples in drawn) for n in range(2)]
    weights = Counter()
    for samples in drawn:
        assert samples[0][0] != samples[1][0]
        for way, log, included in samples:
            assert np.exp(log) == pytest.approx(chance[way])
            weights[way] += np.exp(-included) / count
    for way, p in chance.items():
        second = sum(q * p / (1 - q) for other, q in chance.items() if other != way)
        assert seen[0][way] / count == pytest.approx(p, abs=0.015) and seen[1][way] / count == pytest.approx(second, abs=0.015)
        if p > 0.05:  # weighted by inclusion, every way counts once
            assert weights[way] == pytest.approx(1, abs=0.1)


def test_pieces_cross_every_place_of_a_long_word():
    with open(MODEL, "rb") as file:
        table = sampled_pieces.PieceTable(file.read())
    text = "there" * 40
    keys = near_duplicates.mix(np.arange(1, 301, dtype=np.uint64))
    crossed = set()
    for samples in sampled_pieces.sample_texts([text] * 300, keys, 2, table):
        for pieces, _, _ in samples:
            assert table.model.decode(pieces.tolist()) == text
            ends = np.cumsum([len(table.model.id_to_piece(int(piece))) for piece in pieces])
            crossed |= set(range(1, len(text) + 1)) - set(ends.tolist())
    assert crossed >= set(range(1, len(text)))


def test_toxicity_follows_labels_not_their_order():
    # Made-up insults stand in for toxic words.
    rows = [(prose(i, 40) + " you zubbernack" * (i % 3 == 0), int(i % 3 == 0)) for i in range(120)]
    rows += [(text, 1 - label) for text, label in rows[:20]] + rows[:20]
    assert toxicity.learn_toxicity(*zip(*rows)) == toxicity.learn_toxicity(*zip(*reversed(rows)))
