"""Language identification in two steps: first the family, then the language.

Families are told apart first. Within the predicted family, one linear support
vector machine per pair of languages votes. Closely related languages thus
never compete with the large differences between families, and a model only
has to learn what separates its two classes.

Features are the relative frequencies of hashed three-byte sequences around
letters of the lower-cased text. A linear model over relative frequencies is a
mean of weights over the text, so prediction is one table look-up per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prognos.llm.textblocks import LOWER, WHITE, blocks

FEATURES = 2048

# The sample is small, so few tasks keep the many short training steps cheap.
SAMPLE_TASKS = 3
UNKNOWN = "und"

# Languages by family. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca"],
    "slavic": ["ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"],
}

# ASCII letters stay (in lower case), as do all bytes of other characters;
# everything else counts as white space.
LETTERS = LOWER.copy()
LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 0x20

PREDICTED = "doc_id long, lang_pred string, score double"


@dataclass
class Separator:
    """A linear model that is positive for ``first`` and negative for
    ``second``."""

    first: str
    second: str
    weights: np.ndarray
    bias: float


@dataclass
class LanguageModel:
    """Languages of each family, and separators between families and between
    the languages of one family."""

    families: dict[str, list[str]]
    between: list[Separator]
    within: dict[str, list[Separator]]


def _sequences(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some texts at a time, the hashed sequence around each letter and
    the index of each text's first one."""
    for block in blocks(pc.utf8_lower(texts)):
        data = LETTERS[block.data]
        padded = np.full(len(data) + 2, 0x20, dtype=np.uint32)
        padded[1:-1] = data
        hashed = padded[:-2] * np.uint32(0x9E3779B1) ^ padded[1:-1] * np.uint32(0x85EBCA6B) \
            ^ padded[2:] * np.uint32(0xC2B2AE35)
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x2C1B3C6D)
        kept = np.flatnonzero(~WHITE[data])
        yield (hashed[kept] >> np.uint32(32 - FEATURES.bit_length() + 1)).astype(np.int32), \
            np.searchsorted(kept, block.offsets)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for hashed, bounds in _sequences(batch.column("text")):
            for a, b in zip(bounds, bounds[1:]):
                rows.append(np.bincount(hashed[a:b], minlength=FEATURES) / max(b - a, 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), pa.array(rows, pa.list_(pa.float64()))],
            names=["lang", "features"])


def _separator(sample: DataFrame, first: list[str], second: list[str], names: tuple[str, str]
               ) -> Separator:
    rows = sample.where(F.col("lang").isin(first + second)).select(
        F.col("lang").isin(first).cast("double").alias("label"),
        array_to_vector("features").alias("features"))
    model = LinearSVC(maxIter=30, regParam=0.01).fit(rows)
    return Separator(*names, model.coefficients.toArray(), float(model.intercept))


def fit_languages(labelled: DataFrame, rows_per_language: int = 1000,
                  families: dict[str, list[str]] | None = None) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of labelled rows.

    At most about ``rows_per_language`` rows of each language are used, chosen
    by a hash of ``doc_id``. Rows without a language or text are left out. No
    rows at all give a model that knows no language.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    groups: dict[str, list[str]] = {}
    for lang in sorted(counts):
        family = next((f for f, members in (families or FAMILIES).items() if lang in members), lang)
        groups.setdefault(family, []).append(lang)
    model = LanguageModel(groups, [], {f: [] for f in groups})
    if len(counts) < 2:
        return model
    share = F.create_map(*(F.lit(x) for lang, n in counts.items()
                           for x in (lang, min(1.0, rows_per_language / n))))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    sample = labelled.where(drawn).select("lang", "text").mapInArrow(
        _features, "lang string, features array<double>").repartition(SAMPLE_TASKS).persist()
    try:
        for a, b in combinations(groups, 2):
            model.between.append(_separator(sample, groups[a], groups[b], (a, b)))
        for family, members in groups.items():
            model.within[family] = [_separator(sample, [a], [b], (a, b))
                                    for a, b in combinations(members, 2)]
    finally:
        sample.unpersist()
    return model


def _vote(names: list[str], separators: list[Separator], margins: dict[int, np.ndarray],
          rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The winner of all pairwise separators and its mean certainty."""
    if len(names) == 1:
        return np.zeros(rows, dtype=int), np.ones(rows)
    total = np.zeros((len(names), rows))
    for s in separators:
        sure = 1 / (1 + np.exp(-np.clip(2 * margins[id(s)], -30, 30)))
        total[names.index(s.first)] += sure
        total[names.index(s.second)] += 1 - sure
    return total.argmax(axis=0), total.max(axis=0) / (len(names) - 1)


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    separators = model.between + [s for group in model.within.values() for s in group]
    families = list(model.families)
    for batch in batches:
        texts = pc.fill_null(batch.column("text"), "")
        lettered = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        langs, scores = [], []
        for hashed, bounds in _sequences(texts):
            rows, counts = len(bounds) - 1, np.maximum(np.diff(bounds), 1)
            margins = {}
            for s in separators:
                sums = np.concatenate([[0.0], np.cumsum(s.weights[hashed])])
                margins[id(s)] = (sums[bounds[1:]] - sums[bounds[:-1]]) / counts + s.bias
            if not families:
                langs += [UNKNOWN] * rows
                scores += [0.0] * rows
                continue
            family, sure = _vote(families, model.between, margins, rows)
            within = [_vote(model.families[f], model.within[f], margins, rows) for f in families]
            for i, f in enumerate(family):
                winner, certainty = within[f]
                langs.append(model.families[families[f]][winner[i]])
                scores.append(float(sure[i] * certainty[i]))
        langs = [x if ok else UNKNOWN for x, ok in zip(langs, lettered)]
        scores = [x if ok else 0.0 for x, ok in zip(scores, lettered)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
            names=["doc_id", "lang_pred", "score"])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every row from its whole ``text``.

    Returns ``doc_id, lang_pred, score``; the score lies between 0 and 1. A
    text that is null or has no letter is ``und`` with score 0, as is every
    text if the model knows no language. Other columns are never read.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _predict(batches, model), PREDICTED)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows, with all their columns, whose text has a known language. If the
    model knows none, any text with a letter stays."""
    if not model.families:
        return docs.where(F.col("text").rlike(r"\p{L}"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in _predict(iter([batch]), model):
                yield batch.filter(pc.not_equal(found.column("lang_pred"), UNKNOWN))

    return docs.mapInArrow(keep, docs.schema)


def held_out():
    """Whether a document is kept from learning, to measure accuracy on it."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
