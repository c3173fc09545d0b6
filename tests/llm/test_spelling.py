"""Spelling variants against edits tried one by one."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from prognos.llm import spelling


def edits(word: str, letters: str) -> set[str]:
    """Everything one inserted, deleted or replaced letter away."""
    gone = {word[:i] + word[i + 1:] for i in range(len(word))}
    other = {word[:i] + c + word[i + 1:] for i in range(len(word)) for c in letters}
    more = {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
    return (gone | other | more) - {word}


def expected(texts: list[str | None]) -> dict:
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t.translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    letters = "".join(sorted(set("".join(counts))))
    rows, forms = {}, {}
    for word, n in counts.items():
        near = sorted((-counts[x], x) for x in edits(word, letters) if x in counts)
        if near and -near[0][0] >= 2 * n:
            forms[word] = near[0][1]
        rows[word] = [forms.get(word), n, len(near), counts.get(forms.get(word))]
    for word, row in rows.items():
        root = word
        while root in forms:
            root = forms[root]
        row.insert(1, root)
    return {w: tuple(r) for w, r in rows.items()}


@pytest.mark.parametrize("cell_words, block_words", [(20_000, 2_000), (7, 3)])
def test_against_every_possible_edit(spark, monkeypatch, cell_words, block_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    rng = random.Random(5)
    stems = ["".join(rng.choices("abenrstéÿß", k=rng.randint(4, 8))) for _ in range(12)]
    words = []
    for stem in stems:
        for _ in range(150):
            word = stem
            for _ in range(rng.choice([0, 0, 0, 1, 1, 1, 2])):
                word = rng.choice(sorted(edits(word, "abenst")))
            words.append(word.upper() if rng.random() < 0.1 and "ß" not in word else word)
    words += ["Étape"] * 3 + ["étape"] * 3 + ["x" * 300] * 3 + ["x" * 299 + "y"] * 7
    rng.shuffle(words)
    texts = [" ".join(words[i:i + 50]) for i in range(0, len(words), 50)] + [None, "", " 12 ?!", "a b c"] * 2
    table = spark.createDataFrame([(i % 7, t, "x", 1) for i, t in enumerate(texts)],
                                  "doc_id long, text string, word string, n int")
    found = {r[0]: tuple(r)[1:] for r in spelling.spelling_variants(table).collect()}
    assert found == expected(texts)
    assert sum(r[0] is not None for r in found.values()) > 20


def test_no_words(spark):
    table = spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")
    assert spelling.spelling_variants(table).columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert spelling.spelling_variants(table).count() == 0
