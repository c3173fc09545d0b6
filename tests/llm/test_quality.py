"""Word vectors against sums taken word by word, and accuracy on unseen texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from prognos.llm import quality
from prognos.llm.textblocks import blocks

TEXTS = ["the cat sat on the cat", "THE cat ###, ## 12 12 12", "", None, "é è\n\té", "x" * 3000 + " y"]


def words(text: str | None) -> list[str]:
    pattern = r"[A-Za-z\x80-\U0010ffff]+|[0-9]+|([^\sA-Za-z0-9\x80-\U0010ffff])\1*"
    return [m[0] for m in re.finditer(pattern, text or "")]


def numbers(text: str | None) -> list[int]:
    """Word numbers of one text on its own."""
    return quality.word_numbers(next(iter(blocks(pa.array([text], pa.string())))))[0].tolist()


def test_words_and_repetitions():
    split = [list(map(numbers, words(t))) for t in TEXTS]
    for text, parts in zip(TEXTS, split):
        alone = [p[0] for p in parts]
        again = [quality.REPEATED if i and words(text)[i] == words(text)[i - 1] else n for i, n in enumerate(alone)]
        assert numbers(text) == again


def test_word_vectors_against_sums_per_word(spark):
    places, signs = quality.index_vectors()
    index = np.zeros((quality.WORDS + 1, quality.LENGTH))
    np.put_along_axis(index, places, signs, axis=1)
    sums, counts = np.zeros_like(index), np.zeros(len(index))
    for text in TEXTS * 2:
        found = numbers(text)
        for i, word in enumerate(found):
            counts[word] += 1
            for j in range(max(0, i - quality.REACH), min(len(found), i + quality.REACH + 1)):
                sums[word] += index[found[j]] if j != i else 0
    used = counts > 0
    means = sums[used] / counts[used, None] - sums.sum(axis=0) / counts.sum()
    table = spark.createDataFrame([(t, 1) for t in TEXTS * 2], "text string, word int").repartition(3)
    vectors = quality.word_vectors(table)
    assert np.allclose(vectors[used], means / np.linalg.norm(means, axis=1, keepdims=True), atol=1e-5)
    assert not vectors[~used].any()


def test_unseen_texts(spark):
    """The texts are made up: bad ones carry stray signs or repeat one word."""
    rng = random.Random(2)
    rows = []
    for i in range(600):
        text = ["".join(rng.choices("aeinrst", k=rng.randint(2, 4))) for _ in range(rng.randint(20, 80))]
        bad = i % 3 == 0
        if bad:
            text = [w + rng.choice(["###", "&&&"]) for w in text] if i % 2 else [text[0]] * len(text)
        rows.append((i, " ".join(text), int(not bad), "x"))
    rows += [(9000, None, 1, None), (9001, "", None, None), (None, "the end", 1, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, score string")
    model = quality.fit_quality(table, table.where("doc_id < 400 or doc_id > 600"))
    found = {r.doc_id: r.score for r in quality.score_quality(table, model).collect()}
    assert len(found) == len(rows) and all(0 <= s <= 1 for s in found.values())
    right = sum((found[i] >= 0.5) == bool(good) for i, _, good, _ in rows[400:600])
    assert right >= 190


def test_without_labels_or_texts(spark):
    table = spark.createDataFrame([(1, "a b", None)], "doc_id long, text string, quality int")
    model = quality.fit_quality(table, table)
    assert [r.score for r in quality.score_quality(table, model).collect()] == [0.5]
    none = table.limit(0)
    assert quality.score_quality(none, quality.fit_quality(none, none)).count() == 0
