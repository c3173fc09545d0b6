"""Removal of repeated passages against a brute-force search."""

from __future__ import annotations

import random
import re

import pytest

from prognos.llm.byte_repeats import _bytes, _bytes_of, remove_repeated_strings
from prognos.llm.repeats import Repetition, with_repeats
from prognos.llm.word_repeats import remove_repeated_passages

SCHEMA = "doc_id long, text string, repeats string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed: int, units: list[str], joint: str, sizes: tuple[int, int]) -> list[tuple]:
    """Texts made up for the test that share passages of many lengths."""
    rng = random.Random(seed)
    shared = [[rng.choice(units) for _ in range(rng.randint(*sizes))] for _ in range(6)]
    rows = []
    for doc in range(60):
        parts = []
        for _ in range(rng.randint(0, 5)):
            if rng.random() < 0.6:
                passage = list(rng.choice(shared))
                if rng.random() < 0.5:
                    passage[rng.randrange(len(passage))] = rng.choice(units)
                a = rng.randrange(len(passage))
                parts += passage[a // 2:]
            else:
                parts += [rng.choice(units) for _ in range(rng.randint(1, 30))]
        rows.append((doc * 3, joint.join(parts), "x"))
    rows += [(500, None, None), (501, "", "x"), (502, " \n\t", "x"), (503, rows[7][1], "x"),
             (504, rows[7][1], None), (505, (joint.join(units[:2]) + joint) * 400, "x")]
    rng.shuffle(rows)
    return rows


def words_by_brute_force(rows: list[tuple], window: int) -> dict:
    first = {}
    words = {doc: WORD.findall(text or "") for doc, text, _ in rows}
    for doc in sorted(words):
        for i in range(len(words[doc]) - window + 1):
            first.setdefault(tuple(words[doc][i:i + window]), doc)
    out = {}
    for doc, found in words.items():
        gone = set()
        for i in range(len(found) - window + 1):
            if first[tuple(found[i:i + window])] < doc:
                gone.update(range(i, i + window))
        out[doc] = (len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone))
    return out


def bytes_by_brute_force(rows: list[tuple], length: int) -> dict:
    first = {}
    texts = {doc: (text or "").encode() for doc, text, _ in rows}
    for doc in sorted(texts):
        for i in range(len(texts[doc]) - length + 1):
            first.setdefault(texts[doc][i:i + length], (doc, i))
    out = {}
    for doc, text in texts.items():
        gone = [False] * (len(text) + 1)
        for i in range(len(text) - length + 1):
            if first[text[i:i + length]] != (doc, i):
                gone[i:i + length] = [True] * length
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(text)))
        out[doc] = (len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_words_match_brute_force(spark, seed):
    rows = made_up_texts(seed, [f"w{i}é" for i in range(40)], " ", (8, 60))
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == words_by_brute_force(rows, 13)


@pytest.mark.parametrize("crowd", [50_000, 2])
def test_bytes_match_brute_force(spark, crowd):
    rows = made_up_texts(3, ["ab", "c", "é", "d ", "efg"], "", (30, 300))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    expected = bytes_by_brute_force(rows, 100)
    if crowd == 50_000:
        found = remove_repeated_strings(docs).collect()
        assert {r[0]: (*r[1:4], bytes(r[4])) for r in found} == expected
    rule = Repetition(100, 32, _bytes, _bytes_of, True, crowd)
    for doc, text, ranges in with_repeats(docs, rule).collect():
        gone = {i for r in ranges or [] for i in range(r["start"], r["start"] + r["count"] + 99)}
        assert len(gone) == expected[doc][1]


def test_null_ids_and_empty_tables(spark):
    rows = [(None, "a b " * 100, None), (1, "a b " * 100, None), (2, "a b " * 100, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    words = {r.doc_id: r.n_removed for r in remove_repeated_passages(docs).collect()}
    assert words == {None: 0, 1: 0, 2: 200}
    assert remove_repeated_passages(docs.limit(0)).count() == 0
    assert remove_repeated_strings(docs.limit(0)).count() == 0


def test_rows_that_share_an_id(spark):
    """Copies of a row keep their text, and a text loses only its own repeats."""
    rng = random.Random(9)
    own, other, shared = (" ".join(f"{c}{rng.randrange(10**6)}" for _ in range(60)) for c in "abc")
    rows = [(1, shared, None), (2, own, None), (2, own, None), (3, f"{shared} {other}", None), (3, own + " x", None),
            (4, other, None), (5, f"{own} {own}", None), (5, f"{own} {own}", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for table in (docs.coalesce(1), docs.repartition(8)):
        words = sorted((r.doc_id, r.n_words, r.n_removed) for r in remove_repeated_passages(table).collect())
        assert words == [(1, 60, 0), (2, 60, 0), (2, 60, 0), (3, 61, 60), (3, 120, 60), (4, 60, 60),
                         (5, 120, 120), (5, 120, 120)]
        kept = sorted((r.doc_id, bytes(r.kept).decode()) for r in remove_repeated_strings(table).collect())
        assert kept[:3] == [(1, shared), (2, own), (2, own)]
        assert (3, " x") in kept or (3, "x") in kept
        assert [k for k in kept if k[0] == 3 and k[1].endswith(other)] and (4, "") in kept
        assert kept[-1] == kept[-2] and len(kept[-1][1]) <= 1
