"""Link documents whose sets of word shingles are nearly equal.

Two sets that reach the similarity share at least one element of their
prefixes, whatever order the elements are put in, and one more for every
element by which the prefixes are longer. Here the orders start with
the rare shingles, so that a passage which many documents share does not make
candidates of all of them, and differ in how they put equally frequent ones.
The first order brings candidates together. They must then share a prefix
element under each other order before their sets are compared.

All documents that share prefix elements with the same smallest document form
one group, so every candidate pair meets in some group. Longer prefixes in the
first order show which documents share too few elements to link with any other,
and which groups a document can leave and still meet every partner elsewhere. A group is compared
pair by pair, but only between documents that its links do not connect yet, and
gives just the links that connect them. A large group of copies thus costs
about one comparison per copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prognos.llm.components import connected_components
from prognos.llm.textblocks import LOWER, Block, Spans, blocks, mix, owner, word_hashes, word_spans
from prognos.session import pin

# A shingle in this share of a batch's documents, and in this many at least,
# counts as frequent. Few shingles can be: their number is at most the mean
# number of shingles per document divided by the share.
FREQUENT_SHARE = 0.002
FREQUENT_LEAST = 20

# Orders that a pair must pass after the first.
MORE_ORDERS = (1, 2)

# Linked documents share at least this part of the smaller one's elements, or
# one, within their prefixes under the first order.
COMMON_PART = 10

# Documents compared at once; larger groups are compared in pairs of blocks.
GROUP_ROWS = 4000

SETS = "doc_id long, n long, set long, prefix array<long>"
LINKS = "a long, b long"


def _shingles(block: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, by text, and each text's first."""
    block = Block(block.first, LOWER[block.data], block.offsets)
    starts, ends, bounds = word_spans(block)
    spans = Spans(word_hashes(block.data, starts, ends))
    text = owner(bounds)
    whole = np.flatnonzero(text[:max(len(text) - words + 1, 0)] == text[words - 1:])
    short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < words))
    found = np.concatenate([spans.hash(whole, whole + words),
                            spans.hash(bounds[short], bounds[short + 1])])
    text = np.concatenate([text[whole], short])
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    found, text = found[new], text[new]
    return found, np.searchsorted(text, np.arange(len(block) + 1))


def _prefixes(found: np.ndarray, bounds: np.ndarray, order: int, percent: int,
              frequent: tuple[np.ndarray, np.ndarray], part: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The prefix of every set under one order, and each set's first element.

    With a similarity of p percent, two sets share p percent of the larger one
    at least, so a prefix holds one element more than the rest may miss. With
    ``part`` it is longer: linked sets then share as many elements as the
    ``part``-th part of the smaller one."""
    text, sizes = owner(bounds), np.diff(bounds)
    counts = np.zeros(len(found), dtype=np.int64)
    if len(frequent[0]):
        at = np.minimum(np.searchsorted(frequent[0], found), len(frequent[0]) - 1)
        counts = np.where(frequent[0][at] == found, frequent[1][at], 0)
    by = np.lexsort((mix(found + np.uint64(order)), counts, text))
    common = np.maximum(sizes // part, 1) if part else 1
    length = np.where(sizes > 0, np.minimum(sizes - (percent * sizes + 99) // 100 + common, sizes), 0)
    place = np.arange(len(found)) - bounds[text]
    kept = place < length[text]
    return found[by][kept], np.concatenate([[0], np.cumsum(length)])


def _frequent(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        least = max(FREQUENT_LEAST, FREQUENT_SHARE * len(batch))
        # Shingles that may be frequent are found by a small table of counts
        # first, so only those are counted one by one.
        table = np.zeros(1 << 22, dtype=np.int32)
        for block in blocks(batch.column("text")):
            table += np.bincount((_shingles(block, words)[0] >> np.uint64(42)).astype(np.int64),
                                 minlength=len(table)).astype(np.int32)
        hot = table >= least
        found = [np.zeros(0, np.uint64)]
        if hot.any():
            for block in blocks(batch.column("text")):
                shingles = _shingles(block, words)[0]
                found.append(shingles[hot[(shingles >> np.uint64(42)).astype(np.int64)]])
        shingles, counts = np.unique(np.concatenate(found), return_counts=True)
        kept = counts >= least
        yield pa.RecordBatch.from_arrays(
            [pa.array(shingles[kept].view(np.int64)), pa.array(counts[kept].astype(np.int64))],
            names=["shingle", "count"])


def frequent_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many documents of some batch have, ascending, with their
    counts. They only decide the order of elements, so any choice is right."""
    rows = docs.select("text").mapInArrow(lambda b: _frequent(b, words), "shingle long, count long") \
        .groupBy("shingle").agg(F.sum("count").alias("count")).toArrow()
    shingles = rows.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], rows.column("count").to_numpy()[order]


def _sets(batches: Iterator[pa.RecordBatch], words: int, percent: int, frequent
          ) -> Iterator[pa.RecordBatch]:
    """Size and fingerprint of every document's set, and the prefix of the
    first document with that set in the batch. Without ``frequent`` no prefix
    is made."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        seen: set[tuple[int, int]] = set()
        for block in blocks(batch.column("text").take(pa.array(order))):
            found, bounds = _shingles(block, words)
            sizes = np.diff(bounds)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(found ^ np.uint64(0xA5A5A5A5)))])
            marks = mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)
            prefixes: list = [None] * len(block) if frequent is None else []
            if frequent is not None:
                prefix, firsts = _prefixes(found, bounds, 0, percent, frequent.value, COMMON_PART)
            for i, key in enumerate(zip(sizes.tolist(), marks.tolist()) if frequent else ()):
                prefixes.append(None if key in seen or not key[0]
                                else prefix[firsts[i]:firsts[i + 1]].view(np.int64))
                seen.add(key)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[order[block.first:block.first + len(block)]]), pa.array(sizes.astype(np.int64)),
                 pa.array(marks), pa.array(prefixes, pa.list_(pa.int64()))],
                names=["doc_id", "n", "set", "prefix"])


def _groups(sets: DataFrame, percent: int) -> DataFrame:
    """Documents by the smallest document that they share a prefix element with:
    ``head, doc_id``. Of equal sets only the smallest document takes part."""
    shared = Window.partitionBy("shingle")
    rows = sets.where("prefix is not null").select("doc_id", "n", "set", F.explode("prefix").alias("shingle")) \
        .withColumn("place", F.row_number().over(Window.partitionBy("shingle", "set").orderBy("doc_id"))) \
        .withColumn("several", F.min("set").over(shared) != F.max("set").over(shared)) \
        .where("place = 1 and several")
    by_size = shared.orderBy("n", "doc_id")
    counts = rows.select(
        "doc_id", "n", F.min("doc_id").over(shared).alias("head"),
        (100 * F.lag("n").over(by_size) >= percent * F.col("n")).alias("smaller"),
        (100 * F.col("n") >= percent * F.lead("n").over(by_size)).alias("larger")) \
        .where("smaller or larger").groupBy("doc_id", "n", "head").count()

    # Elements that a document shares with any partner at least. It can leave
    # groups that hold less than half of them together: if both partners do,
    # they still meet in another one.
    needed = F.greatest(F.floor(F.ceil(F.col("n") * percent / 100) / COMMON_PART), F.lit(1))
    document = Window.partitionBy("doc_id")
    smallest = document.orderBy("count", "head").rowsBetween(Window.unboundedPreceding, 0)
    kept = counts.select("head", "doc_id", (F.sum("count").over(document) >= needed).alias("enough"),
                         (F.sum("count").over(smallest) > F.floor((needed - 1) / 2)).alias("stays")) \
        .where("enough and stays")
    return kept.select("head", "doc_id", F.count("*").over(Window.partitionBy("head")).alias("members")) \
        .where("members > 1").select("head", "doc_id")


def _gather(bounds: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The positions of all elements of some rows, row by row."""
    sizes = bounds[rows + 1] - bounds[rows]
    return np.repeat(bounds[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _shared(mark: np.ndarray, elements: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How many elements of each row are marked. No row is empty."""
    if not len(rows):
        return np.zeros(0, dtype=np.int64)
    firsts = np.cumsum(bounds[rows + 1] - bounds[rows]) - (bounds[rows + 1] - bounds[rows])
    return np.add.reduceat(mark[elements[_gather(bounds, rows)]].astype(np.int64), firsts)


def links_of_group(texts: pa.Array, ids: np.ndarray, words: int, percent: int, frequent
                   ) -> list[tuple[int, int]]:
    """Links that connect the documents of a group as all its links would."""
    found, sizes = [], []
    for block in blocks(texts):
        shingles, bounds = _shingles(block, words)
        found.append(shingles)
        sizes.append(np.diff(bounds))
    found, sizes = np.concatenate(found), np.concatenate(sizes)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    names, elements = np.unique(found, return_inverse=True)
    orders = []
    for order in MORE_ORDERS:
        prefix, firsts = _prefixes(found, bounds, order, percent, frequent)
        orders.append((np.searchsorted(names, prefix), firsts))
    part, mark, links = np.arange(len(ids)), np.zeros(len(names), dtype=bool), []
    for i in range(len(ids)):
        other = np.flatnonzero((part[i + 1:] != part[i])
                               & (100 * np.minimum(sizes[i + 1:], sizes[i]) >= percent * np.maximum(
                                   sizes[i + 1:], sizes[i]))) + i + 1
        for prefix, firsts in [*orders, (elements, bounds)]:
            if not len(other):
                break
            own = prefix[firsts[i]:firsts[i + 1]]
            mark[own] = True
            common = _shared(mark, prefix, firsts, other)
            mark[own] = False
            if prefix is elements:
                close = 100 * common >= percent * (sizes[i] + sizes[other] - common)
                for j in other[close]:
                    if part[j] != part[i]:
                        links.append((int(ids[i]), int(ids[j])))
                        part[part == part[j]] = part[i]
            other = other[common > 0]
    return links


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that links connect. Two documents link when the Jaccard
    similarity of their shingle sets is at least ``percent`` per cent.

    Returns ``doc_id, n_shingles, component_id``, one row per input row with an
    id; ``component_id`` is the smallest id that links lead to. Words are
    separated by ASCII white space and compared with A-Z in lower case. A text
    with fewer than ``words`` words has one shingle, all of it. A null or blank
    text has none and links with nothing. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    spark = docs.sparkSession
    frequent = spark.sparkContext.broadcast(frequent_shingles(docs, words))
    sets = docs.mapInArrow(lambda b: _sets(b, words, percent, frequent), SETS)
    groups = pin(_groups(sets, percent))

    # A group that is too large for one task is compared in pairs of blocks.
    sizes = groups.groupBy("head").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    placed = groups.join(sizes, "head").withColumn("part", part).select(
        "head", "doc_id", F.explode(F.transform(
            F.sequence(F.lit(0), F.col("parts") - 1),
            lambda i: F.struct(F.least(i, F.col("part")).alias("x"),
                               F.greatest(i, F.col("part")).alias("y")))).alias("blocks"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        found = links_of_group(table.column("text"), table.column("doc_id").to_numpy(), words,
                               percent, frequent.value)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})

    links = docs.join(placed, "doc_id").groupBy("head", "blocks").applyInArrow(compare, LINKS)
    components = connected_components(links)

    alone = F.when(F.col("n") == 0, F.col("doc_id"))
    members = pin(docs.mapInArrow(lambda b: _sets(b, words, percent, None), SETS).select(
        "doc_id", "n", "set", F.coalesce(alone, F.lit(0)).alias("alone")))
    heads = members.groupBy("n", "set", "alone").agg(F.min("doc_id").alias("node")) \
        .join(components, "node", "left") \
        .select("n", "set", "alone", F.coalesce("component", "node").alias("component_id"))
    return members.join(heads, ["n", "set", "alone"]).select(
        "doc_id", F.col("n").alias("n_shingles"), "component_id")
