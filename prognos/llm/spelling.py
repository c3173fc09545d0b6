"""Group the spellings of a word: find words one edit apart, and which of them
is the usual form.

Two words that differ by one letter have nearly the same letter counts: the
squared distance of their count vectors is at most two. The products of blocks
of such vectors (Gram matrices) give all distances of two blocks at once, and
only pairs within that limit are compared letter by letter.

One edit also changes the length by one at most, and moves at most one letter
between the groups of LETTER_GROUPS. Words therefore stand in cells of equal
length and equal number of letters per group, and a word only meets those of
its own and the neighbouring cells.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prognos.llm.textblocks import LOWER
from prognos.session import pin

# A text's bytes in Latin-1, where each letter from A to ÿ is one byte: A-Z become
# lower case, and all that is not a letter becomes a space.
WORDS_ONLY = bytes(LOWER[b] if chr(LOWER[b]) in ascii_lowercase or b >= 0xC0 else 0x20 for b in range(256))

# Letters that are about equally frequent together; all others are a last group.
LETTER_GROUPS = ["erdg", "nalc", "tisu"]

# Columns of a letter-count vector. Letters that share one only bring vectors
# closer together, so no pair is lost.
COUNTED = 32

# Words of a cell that one task compares, and words in one matrix product.
CELL_WORDS = 20_000
BLOCK_WORDS = 2_000

# Different words that a task counts before it passes the counts on.
TASK_WORDS = 200_000


def letter_runs(text: str) -> list[bytes]:
    """The runs of Latin letters of a text in order, in Latin-1, A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(WORDS_ONLY).split(b" ")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def flush() -> pa.RecordBatch:
        counts.pop(b"", None)
        words = [word.decode("latin-1") for word in counts]
        batch = pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())],
                                           names=["word", "n"])
        counts.clear()
        return batch

    for batch in batches:
        for text in batch.column("text").to_pylist():
            if text:
                counts.update(letter_runs(text))
                if len(counts) > TASK_WORDS:
                    yield flush()
    yield flush()


def count_words(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and its number of occurrences ``n`` in all texts, for words of
    at least so many letters and occurrences. Only A-Z are put in lower case."""
    return docs.select("text").mapInArrow(_count, "word string, n long") \
        .where(F.length("word") >= least_letters) \
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _cells() -> Column:
    """The cells in which a word of ``length`` letters, ``grouped`` of them in
    each group but the last, meets others: ``own`` for the one where it
    stands, ``same`` if the word is to be compared with those beside it there.
    A cell is a length and the letters per group, packed into one number (a
    group has less than 2^20 letters; the last group follows from the length)."""
    length = F.col("length")
    home = [F.col("grouped")[g] for g in range(len(LETTER_GROUPS))]
    home.append(length - sum(home))
    groups = range(len(home))

    def cell(own: bool, same: bool, less: int | None = None, more: int | None = None) -> Column:
        moved = sum((F.lit(int(g == more) - int(g == less)).cast("long") + home[g]) * (1 << 20 * g)
                    for g in groups[:-1])
        there = F.lit(True) if less is None else home[less] > 0
        return F.when(there, F.struct(
            (length + int(more is not None and less is None)).alias("length"), moved.alias("cell"),
            F.lit(own).alias("own"), F.lit(same).alias("same")))

    return F.array_compact(F.array(
        cell(True, True), cell(False, True),
        *[cell(False, False, less=a, more=b) for a in groups for b in groups if a < b],
        *[cell(False, False, more=g) for g in groups]))


def _letters(words: pa.Array) -> np.ndarray:
    """The code points of words of equal length, a row each."""
    text = "".join(words.to_pylist()).encode("utf-32-le")
    return np.frombuffer(text, dtype=np.uint32).reshape(len(words), -1)


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    places = np.where((letters >= 97) & (letters < 123), letters - 97, 26 + letters % (COUNTED - 26)).astype(np.int64)
    places += np.arange(len(letters))[:, None] * COUNTED
    return np.bincount(places.ravel(), minlength=len(letters) * COUNTED).reshape(-1, COUNTED).astype(np.float32)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` becomes that of ``b`` by replacing one letter,
    or by inserting one if ``b`` is longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    before = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    after = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= a.shape[1]


def near_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` that are one edit apart. The words are given by
    their code points; those of ``b`` are as long as those of ``a`` or longer by one."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    counts_a, counts_b = _letter_counts(a), _letter_counts(b)
    square_a, square_b = ((c * c).sum(axis=1, keepdims=True) for c in (counts_a, counts_b))
    # One product gives |x|² + |y|² - 2xy, the squared distance.
    counts_a = np.hstack([counts_a, square_a, np.ones_like(square_a)])
    counts_b = np.hstack([-2 * counts_b, np.ones_like(square_b), square_b])
    checked = max(1, 4_000_000 // max(b.shape[1], 1))
    for i in range(0, len(a), BLOCK_WORDS):
        for j in range(0, len(b), BLOCK_WORDS):
            distance = counts_a[i:i + BLOCK_WORDS] @ counts_b[j:j + BLOCK_WORDS].T
            near = np.flatnonzero(distance <= 2)
            left, right = near // distance.shape[1] + i, near % distance.shape[1] + j
            for k in range(0, len(near), checked):
                some = slice(k, k + checked)
                edits = _one_edit(a[left[some]], b[right[some]])
                found.append((left[some][edits], right[some][edits]))
    left, right = zip(*found)
    return np.concatenate(left), np.concatenate(right)


def _compare(cell: pa.Table) -> pa.Table:
    """The pairs of words one edit apart in (a part of) a cell."""
    own = cell.column("own").to_numpy()
    stored, guests = cell.filter(own).combine_chunks(), cell.filter(~own).combine_chunks()
    pairs = []
    if len(stored):
        letters = _letters(stored.column("word"))
        size = np.array([len(w) for w in guests.column("word").to_pylist()], dtype=np.int64)
        for length in (letters.shape[1] - 1, letters.shape[1]):
            some = guests.take(np.flatnonzero(size == length))
            if not len(some):
                continue
            a, b = near_pairs(_letters(some.column("word")), letters)
            first, second = some.take(a), stored.take(b)
            # Words of the same cell meet twice: once is enough.
            once = np.array([not same or x < y for same, x, y in zip(
                first.column("same").to_pylist(), first.column("word").to_pylist(),
                second.column("word").to_pylist())], dtype=bool)
            first, second = first.filter(once), second.filter(once)
            pairs.append(pa.table([first.column("word"), first.column("n"), second.column("word"),
                                   second.column("n")], names=["a", "n_a", "b", "n_b"]))
    return pa.concat_tables(pairs) if pairs else pa.table(
        {"a": pa.array([], pa.string()), "n_a": pa.array([], pa.int64()),
         "b": pa.array([], pa.string()), "n_b": pa.array([], pa.int64())})


def words_one_edit_apart(words: DataFrame) -> DataFrame:
    """All pairs ``a, n_a, b, n_b`` of ``words`` (``word, n``; each word once)
    that differ by one inserted, deleted or replaced letter. Each pair comes once."""
    grouped = F.array(*[F.col("length") - F.length(F.translate("word", letters, "")) for letters in LETTER_GROUPS])
    placed = words.select("word", "n", F.length("word").alias("length")).withColumn("grouped", grouped) \
        .select("word", "n", F.inline(_cells()))
    sizes = placed.where("own").groupBy("length", "cell").agg(
        F.ceil(F.count("*") / CELL_WORDS).cast("int").alias("parts"))
    spread = F.when(F.col("own"), F.array(F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))) \
        .otherwise(F.sequence(F.lit(0), F.col("parts") - 1))
    return placed.join(sizes, ["length", "cell"]).withColumn("part", F.explode(spread)).drop("parts") \
        .groupBy("length", "cell", "part").applyInArrow(_compare, "a string, n_a long, b string, n_b long")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from every ``word`` to the last one, ``root``. Each pass
    doubles the steps taken; a form is at least twice as frequent as its word,
    so the paths are short and have no circles."""
    paths = pin(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        paths = pin(paths.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if paths.where("moved").isEmpty():
            return paths.select("word", "root")
        paths = paths.drop("moved")


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Every frequent word of the column ``text`` with its usual form.

    Words are runs of Latin letters, A-Z in lower case, with at least
    ``least_letters`` letters and ``least_count`` occurrences ``n``. Two are
    near if they differ by one inserted, deleted or replaced letter; ``n_near``
    counts the near words. ``form`` is the most frequent near word (ties: the
    first in code-point order) if it is at least twice as frequent as the word,
    else null, and ``form_n`` its occurrences. ``root`` follows the forms to
    their end, and is the word itself if it has none. Null and empty texts have
    no words, repeated rows count as often as they occur, and other columns are
    ignored. A table without words gives no rows.
    """
    words = pin(count_words(docs, least_letters, least_count))
    pairs = words_one_edit_apart(words)
    near = pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n"))))) \
        .groupBy("word").agg(F.count("*").alias("n_near"),
                             F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    usual = -F.col("best.order") >= 2 * F.col("n")
    judged = pin(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.order")).alias("form_n")))
    return judged.join(_roots(judged.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
