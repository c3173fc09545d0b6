"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from prognos.llm import jaccard
from prognos.llm.components import connected_components

SCHEMA = "doc_id long, text string, n long"


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def by_brute_force(rows: list[tuple]) -> dict:
    sets = {doc: shingles(text) for doc, text, _ in rows}
    part = {doc: doc for doc in sets}

    def find(x):
        while part[x] != x:
            x = part[x]
        return x

    docs = sorted(sets)
    for i, a in enumerate(docs):
        for b in docs[i + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                part[y] = x
    return {doc: (len(sets[doc]), find(doc)) for doc in docs}


def made_up_copies(seed: int) -> list[tuple]:
    """Texts made up for the test: copies with edits at and around the
    similarity that links them, and a passage that most of them share."""
    rng = random.Random(seed)
    words = [f"W{i}" for i in range(300)]
    common = [rng.choice(words) for _ in range(25)]
    rows = []
    for doc in range(0, 240, 2):
        if not rows or rng.random() < 0.35:
            text = [rng.choice(words) for _ in range(rng.choice([3, 6, 30, 80, 200]))]
        else:
            text = (rng.choice(rows)[1] or "").split()
            for _ in range(rng.randint(0, 1 + len(text) // 40)):
                text[rng.randrange(len(text))] = rng.choice(words)
        if rng.random() < 0.4:
            text = common + text
        rows.append((doc, rng.choice([" ", "\n"]).join(text), None))
    return rows + [(301, None, 1), (303, "", 1), (305, " \t", 1), (307, "one", 1), (309, "ONE", 1)]


def test_components_match_brute_force(spark, monkeypatch):
    for seed, group in ((1, 4000), (2, 7)):
        monkeypatch.setattr(jaccard, "GROUP_ROWS", group)
        rows = made_up_copies(seed)
        docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
        found = {r[0]: (r[1], r[2]) for r in jaccard.jaccard_components(docs).collect()}
        expected = by_brute_force(rows)
        assert len({c for _, c in expected.values()}) < len(rows) - 20
        assert found == expected


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(5, "a b", 1), (5, "a b", 1), (None, "a b", 1)], SCHEMA)
    assert [tuple(r) for r in jaccard.jaccard_components(docs).collect()] == [(5, 1, 5)] * 2
    assert jaccard.jaccard_components(docs.limit(0)).count() == 0


def test_frequent_elements_come_last():
    found = np.arange(10, dtype=np.uint64)
    frequent = (np.array([3, 7], np.uint64), np.array([50, 40]))
    prefix, firsts = jaccard._prefixes(found, np.array([0, 10]), 0, 10, frequent)
    assert list(prefix[-2:]) == [7, 3] and list(firsts) == [0, 10]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100}
