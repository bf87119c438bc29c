"""Fingerprint groups, hard negatives and ranked search against brute force, on rows made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from racestar.llm import fingerprints, hard_negatives, ranked_search

ODD = [None, "", " \n\t ", "one", "One", "É é 漢字 🙂", "a  b\r\n c", "...!?", "x" * 3000, "the the " * 400]


def prose(seed, count):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("ka lo mi ne ru".split(), k=pick.randint(1, 3))) for _ in range(count))


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    whole = [prose(n, 30 + 9 * n) for n in range(12)]
    edited = [re.sub(r"\w+", lambda m, c=iter(range(10**6)), n=n: "new" if next(c) == n else m[0], whole[11]) for n in range(60)]
    return dict(enumerate(ODD + whole + edited + [whole[5]] * 3))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns carry names that the operators use themselves, and one row has no id.
    rows = [*texts.items(), (None, texts[11])]
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, print string, number int").repartition(5)


def expected_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    size = min(4, len(words))
    hashes = [xxhash.xxh64(" ".join(words[at:at + size]).encode(), seed=42).intdigest() for at in range(len(words) - size + 1)] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("largest_tree", [fingerprints.TREE, 16])
def test_fingerprint_groups(docs, texts, monkeypatch, largest_tree):
    monkeypatch.setattr(fingerprints, "TREE", largest_tree)
    prints = {i: expected_print(text) for i, text in texts.items()}
    group = {i: i for i in prints}
    for _ in range(6):
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    rows = fingerprints.fingerprint_groups(docs).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in rows if r.doc_id is not None} == {
        i: (prints[i], group[i]) for i in prints}
    assert [r.component_id for r in rows if r.doc_id is None] == [group[11]]
    assert len(set(group.values())) < len(group) - 10


def test_fingerprints_of_no_documents(docs):
    assert fingerprints.fingerprint_groups(docs.where("false")).count() == 0


def test_trees_connect_what_links_connect():
    pick = np.random.default_rng(2)
    centres = pick.integers(0, 2**63, 9)
    prints = np.unique([int(pick.choice(centres)) ^ sum(1 << int(bit) for bit in set(pick.integers(0, 63, pick.integers(0, 7)))) for _ in range(900)]).astype(np.uint64)
    pick.shuffle(prints)
    shards = np.sort(pick.integers(0, 4, len(prints)))
    near = (np.bitwise_count(prints[:, None] ^ prints) <= 4) & (shards[:, None] == shards)
    links = fingerprints.connected(len(prints), *np.nonzero(near))
    found = fingerprints.Trees(shards, prints, 4).groups()
    assert len(set(links)) == len(set(found)) == len(set(zip(links, found)))


@pytest.mark.parametrize("reach", [3, 200, 2**20])
def test_packed_products_are_exact(reach):
    pick = np.random.default_rng(reach)
    a, b = pick.integers(-reach, reach + 1, (7, 33)), pick.integers(-reach, reach + 1, (11, 33))
    assert (hard_negatives.packed_products(a, b) == a @ b.T).all()
    assert hard_negatives.packed_products(a, b[:0]).shape == (7, 0)


@pytest.fixture(scope="module")
def vectors():
    pick = random.Random(4)
    rows = [(i, i % 3, [round(pick.gauss(0.2, 0.4), 2) for _ in range(6)]) for i in range(400)]
    rows += [(i, i % 3, [0.25] * 6) for i in range(400, 430)]  # ties
    return rows + [(431, None, [0.1] * 6), (432, 1, None), (433, 1, [0.1, None]), (434, 1, [math.nan] * 6), (435, 2, [math.inf] * 6),
                   (None, 1, [0.5] * 6), (440, 7, [0.3] * 6), (441, 1, []), (442, 2, [0.9])]


@pytest.mark.parametrize("at_once", [hard_negatives.ANCHORS, 7])
def test_hard_negatives(spark, vectors, monkeypatch, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS", at_once)
    rows = [(i, label, [math.floor(256 * x) for x in v] + [0] * (6 - len(v))) for i, label, v in vectors
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    expected = []
    for anchor, label, vector in rows:
        if anchor % 20:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:10]
            expected += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    frame = spark.createDataFrame([(*row, 1) for row in vectors], "id long, label int, vector array<double>, number int").repartition(4)
    found = hard_negatives.mine_hard_negatives(frame, F.col("id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 500
    assert hard_negatives.mine_hard_negatives(frame.where("false"), F.lit(True)).count() == 0


@pytest.mark.parametrize("cells, terms", [(ranked_search.CELLS, ranked_search.TERMS), (300, 40)])
def test_ranked_search(spark, docs, texts, monkeypatch, cells, terms):
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    monkeypatch.setattr(ranked_search, "TERMS", terms)
    items = [(1, prose(3, 12).upper()), (2, "the ONE, x. 漢字"), (2, "never seen"), (3, None), (4, "!"), (5, texts[15]), (None, "one")]

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))

    # The document without an id counts, but is never found.
    counts = [(i, Counter(split(text))) for i, text in [*texts.items(), (None, texts[11])]]
    filled, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding, asked, expected = Counter(term for _, c in counts for term in c), {}, []
    for item, text in items:
        asked.setdefault(item, set()).update(split(text))
    for item, wanted in asked.items():
        scores = [(-sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[term] + 1)))
                        * (10**9 * c[term] // (1000 * c[term] + 20 * (50 + 50 * sum(c.values()) * filled // total))) for term in wanted & set(c)), i)
                  for i, c in counts if i is not None]
        expected += [(str(item), rank, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0])[:8], 1)]
    frame = spark.createDataFrame(items, "item_id int, text string")
    found = ranked_search.rank_documents(docs, frame, most=8).collect()
    assert sorted((str(r.item_id), *r[1:]) for r in found) == sorted(expected)
    assert ranked_search.rank_documents(docs.where("false"), frame).count() == 0
    assert ranked_search.rank_documents(docs, frame.where("false")).count() == 0
