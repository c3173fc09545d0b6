"""Find where a window of a text repeats one that starts earlier in the corpus.

A text is a sequence of units, words or bytes, and a window is a fixed number
of them. Comparing every window of a corpus would shuffle many times its size.
Only some positions are sampled instead, chosen by content: a window's anchor
is the short gram in it with the smallest hash, so equal windows have equal
anchors at equal places. Neighbouring windows mostly share their anchor and
form one run. The steps are:

1. Name every run by a fingerprint of all its units, and bring the runs of one
   anchor together. A run whose name an earlier run has repeats as a whole.
2. Where runs of one anchor have several names, some of their windows may still
   be equal. Their texts are spelled out and compared window by window in
   corpus order. An anchor with very many runs is split by longer prefixes.
3. Join the repeated windows to the texts.

Rows are told apart by their id and ``version``, a hash of the text, so rows
that share an id never lose each other's passages. Exact copies of a row have
the same windows at the same places. These count once, and each copy gets the
result of the one row.

Each batch first drops what repeats within itself, so a passage that a large
part of the corpus shares reaches its group once per batch only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prognos.llm.textblocks import Block, Spans, blocks, mix, owner
from prognos.session import pin

BLOCK_BYTES = 1_000_000
LOW = np.uint64(0xFFFFFFFF)

RUNS = "doc_id long, version int, start int, count int, prefix long, name long, known boolean"
SPELLED = "prefix long, doc_id long, version int, start int, count int, units binary"
REPEATS = "doc_id long, version int, start int, count int"


@dataclass(frozen=True)
class Repetition:
    """What counts as a repeat.

    ``units`` turns a block of texts into one hash per unit and the index of
    each text's first unit. ``bytes_of`` gives the byte range of a range of
    units. With ``within_document`` a window may also repeat an earlier one of
    its own document. ``crowd`` is the number of runs from which an anchor is
    split by longer prefixes.
    """

    window: int
    gram: int
    units: Callable[[Block], tuple[np.ndarray, np.ndarray]]
    bytes_of: Callable[[Block, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    within_document: bool
    crowd: int = 50_000


def _runs(values: np.ndarray, bounds: np.ndarray, rule: Repetition):
    """Text, first window, number of windows, anchor and name of every run."""
    starts = len(values) - rule.window + 1
    if starts < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    spans = Spans(values)
    grams = spans.rolling(rule.gram)
    least = (grams & ~LOW) | np.arange(len(grams), dtype=np.uint64)
    width, reach = rule.window - rule.gram + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:reach - width], least[width - reach:])
    text = owner(bounds)
    whole = np.flatnonzero(text[:starts] == text[rule.window - 1:])
    if not len(whole):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    anchors = (least[whole] & LOW).astype(np.int64)
    edges = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1], [True]]))
    first, last = whole[edges[:-1]], whole[edges[1:] - 1]
    return text[first], first, last - first + 1, grams[anchors[edges[:-1]]], \
        spans.hash(first, last + rule.window)


def _earliest(keys: np.ndarray) -> np.ndarray:
    """For every row the first row with the same key."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]]) if len(keys) else np.zeros(0, bool)
    first = np.empty(len(keys), dtype=np.int64)
    first[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    return first


def _repeated(keys: np.ndarray, places: np.ndarray, rule: Repetition) -> np.ndarray:
    """Which rows, in corpus order, repeat an earlier one. ``places`` holds the
    document, version and start of each."""
    before = places[:, _earliest(keys)]
    return (before != places).any(axis=0) if rule.within_document else before[0] < places[0]


def _batch(columns: dict[str, np.ndarray], schema: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[n], t) for n, t in schema],
                                      names=[n for n, _ in schema])


def _name_runs(batches: Iterator[pa.RecordBatch], rule: Repetition) -> Iterator[pa.RecordBatch]:
    schema = [("doc_id", pa.int64()), ("version", pa.int32()), ("start", pa.int32()), ("count", pa.int32()),
              ("prefix", pa.int64()), ("name", pa.int64()), ("known", pa.bool_())]
    for batch in batches:
        ids, versions = (batch.column(c).to_numpy() for c in ("doc_id", "version"))
        order = np.lexsort((versions, ids))
        ids, versions, parts = ids[order], versions[order], []
        for block in blocks(batch.column("text").take(pa.array(order)), BLOCK_BYTES):
            values, bounds = rule.units(block)
            text, first, count, anchor, name = _runs(values, bounds, rule)
            parts.append((ids[block.first + text], versions[block.first + text], first - bounds[text], count, anchor, name))
        if not parts:
            continue
        doc, version, start, count, prefix, name = (np.concatenate(x) for x in zip(*parts))
        prefix, name = prefix.astype(np.uint64), name.astype(np.uint64)
        known = _repeated(prefix ^ mix(name), np.stack([doc, version, start]), rule)
        # Neighbouring runs known to repeat go on as one row, under a key of
        # their own: they need no comparison.
        follows = np.zeros(len(doc), dtype=bool)
        follows[1:] = known[1:] & known[:-1] & (doc[1:] == doc[:-1]) \
            & (version[1:] == version[:-1]) & (start[1:] == start[:-1] + count[:-1])
        heads = np.flatnonzero(~follows)
        if not len(heads):
            continue
        count = np.add.reduceat(count, heads)
        doc, version, start, prefix, name, known = (x[heads] for x in (doc, version, start, prefix, name, known))
        own = mix(doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + start.astype(np.uint64))
        prefix = np.where(known, own, prefix)
        yield _batch({"doc_id": doc, "version": version, "start": start, "count": count,
                      "prefix": prefix.view(np.int64), "name": name.view(np.int64), "known": known}, schema)


def _ranges(column: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The row of every element of a list column, and the elements' fields.
    Null counts as the empty list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    items = column.flatten()
    sizes = np.asarray(pa.compute.fill_null(pa.compute.list_value_length(column), 0))
    return np.repeat(np.arange(len(column)), sizes), {
        f.name: items.field(i) for i, f in enumerate(items.type)}


def _spell(batches: Iterator[pa.RecordBatch], rule: Repetition) -> Iterator[pa.RecordBatch]:
    """The units of the runs that need comparing."""
    schema = [("prefix", pa.int64()), ("doc_id", pa.int64()), ("version", pa.int32()), ("start", pa.int32()),
              ("count", pa.int32()), ("units", pa.binary())]
    for batch in batches:
        ids, versions = (batch.column(c).to_numpy() for c in ("doc_id", "version"))
        rows, fields = _ranges(batch.column("open"))
        start, count = (fields[x].to_numpy().astype(np.int64) for x in ("start", "count"))
        prefix = fields["prefix"].to_numpy()
        crowded = fields["crowded"].to_numpy(zero_copy_only=False)
        for block in blocks(batch.column("text"), BLOCK_BYTES):
            a, b = np.searchsorted(rows, [block.first, block.first + len(block)])
            text = rows[a:b] - block.first
            values, bounds = rule.units(block)
            first, n, keys = bounds[text] + start[a:b], count[a:b], prefix[a:b]
            fits = first + n + rule.window - 1 <= bounds[text + 1]
            text, first, n, keys, split = (x[fits] for x in (text, first, n, keys, crowded[a:b]))
            if split.any():
                windows = np.where(split, n, 1)
                place = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
                text, first, n, keys, split = (np.repeat(x, windows) for x in (text, first, n, keys, split))
                first, n = first + place, np.where(split, 1, n)
                longer = mix(Spans(values).hash(first, first + rule.window)
                             ^ keys.view(np.uint64)).view(np.int64)
                keys = np.where(split, longer, keys)
            lo, hi = rule.bytes_of(block, first, first + n + rule.window - 1)
            data = block.data.tobytes()
            yield _batch({"prefix": keys, "doc_id": ids[block.first + text],
                          "version": versions[block.first + text], "start": first - bounds[text],
                          "count": n, "units": [data[x:y] for x, y in zip(lo.tolist(), hi.tolist())]}, schema)


def _compare(batches: Iterator[pa.RecordBatch], rule: Repetition) -> Iterator[pa.RecordBatch]:
    """Compare the windows of runs that arrive by prefix and in corpus order."""
    schema = [("doc_id", pa.int64()), ("version", pa.int32()), ("start", pa.int32()), ("count", pa.int32())]
    open_prefix, seen_keys, seen_places = None, np.zeros(0, np.uint64), np.zeros((3, 0), np.int64)
    for batch in batches:
        every = [batch.column(x).to_numpy() for x in ("prefix", "doc_id", "version", "start", "count")]
        for block in blocks(batch.column("units"), BLOCK_BYTES):
            prefix, doc, version, start, count = (x[block.first:block.first + len(block)] for x in every)
            values, bounds = rule.units(block)
            row = np.repeat(np.arange(len(count)), count)
            place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            at = bounds[row] + place
            keys = Spans(values).hash(at, at + rule.window) ^ mix(prefix.view(np.uint64))[row]
            places = np.stack([doc[row], version[row], start[row] + place])
            if prefix[0] != open_prefix:
                seen_keys, seen_places = seen_keys[:0], seen_places[:, :0]
            old = len(seen_keys)
            all_keys, all_places = np.concatenate([seen_keys, keys]), np.hstack([seen_places, places])
            again = _repeated(all_keys, all_places, rule)[old:]
            # Keep the first windows of the last prefix: it may go on.
            open_prefix = prefix[-1]
            tail = np.concatenate([np.full(old, prefix[0] == open_prefix), (prefix == open_prefix)[row]])
            tail &= _earliest(all_keys) == np.arange(len(all_keys))
            seen_keys, seen_places = all_keys[tail], all_places[:, tail]
            ends = np.flatnonzero(np.concatenate(
                [[True], (again[1:] != again[:-1]) | (row[1:] != row[:-1]), [True]])) \
                if len(again) else np.zeros(1, int)
            heads = ends[:-1][again[ends[:-1]]] if len(again) else ends[:0]
            sizes = np.diff(ends)[again[ends[:-1]]] if len(again) else ends[:0]
            found = dict(zip(("doc_id", "version", "start"), places[:, heads]))
            yield _batch(found | {"count": sizes}, schema)


def covered(batch_ranges: pa.Array, block: Block, bounds: np.ndarray, window: int) -> np.ndarray:
    """Which units of a block lie in a repeated window."""
    rows, fields = _ranges(batch_ranges)
    a, b = np.searchsorted(rows, [block.first, block.first + len(block)])
    text = rows[a:b] - block.first
    start = bounds[text] + fields["start"].to_numpy()[a:b]
    end = np.minimum(start + fields["count"].to_numpy()[a:b] + window - 1, bounds[text + 1])
    depth = np.zeros(bounds[-1] + 1, dtype=np.int64)
    np.add.at(depth, np.minimum(start, end), 1)
    np.add.at(depth, end, -1)
    return np.cumsum(depth[:-1]) > 0


def with_repeats(docs: DataFrame, rule: Repetition) -> DataFrame:
    """``doc_id``, ``text`` and the list ``repeats`` of every row: the start
    unit of each series of repeated windows and their number (null if none).
    Rows without an id neither repeat nor are repeated."""
    # The texts are needed twice. Without a cast both uses have the same plan,
    # and Spark shuffles them once.
    texts = docs.select("doc_id", "text", F.hash("text").alias("version"))
    if dict(docs.dtypes)["doc_id"] != "bigint":
        texts = texts.withColumn("doc_id", F.col("doc_id").cast("long"))
    placed = texts.where("doc_id is not null").repartition("doc_id")
    runs = texts.where("doc_id is not null").mapInArrow(lambda b: _name_runs(b, rule), RUNS)
    same_prefix = Window.partitionBy("prefix")
    same_name = Window.partitionBy("prefix", "name")
    place = F.struct("doc_id", "version", "start") if rule.within_document else F.col("doc_id")
    later = place > F.min(place).over(same_name)

    def of_version(ranges: str) -> Column:
        return F.filter(ranges, lambda x: x["version"] == F.col("version")).alias(ranges)

    judged = runs.select(
        "doc_id", "version", "start", "count", "prefix", (F.col("known") | later).alias("again"),
        (F.min("name").over(same_prefix) != F.max("name").over(same_prefix)).alias("mixed"),
        (F.count("*").over(same_prefix) > rule.crowd).alias("crowded")).where("again or mixed")
    marked = pin(judged.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("again"), F.struct("version", "start", "count"))).alias("repeats"),
        F.collect_list(F.when(~F.col("again"), F.struct("version", "start", "count", "prefix", "crowded")))
        .alias("open")))
    compared = placed.join(marked.where("size(open) > 0").select("doc_id", "open"), "doc_id") \
        .select("doc_id", "text", "version", of_version("open")) \
        .mapInArrow(lambda b: _spell(b, rule), SPELLED) \
        .repartition("prefix").sortWithinPartitions("prefix", "doc_id", "version", "start") \
        .mapInArrow(lambda b: _compare(b, rule), REPEATS)
    repeats = marked.select("doc_id", F.explode("repeats").alias("range")) \
        .unionByName(compared.select("doc_id", F.struct("version", "start", "count").alias("range"))) \
        .groupBy("doc_id").agg(F.collect_list("range").alias("repeats"))
    unnamed = texts.where("doc_id is null").select("doc_id", "text", F.lit(None).cast(
        "array<struct<version: int, start: int, count: int>>").alias("repeats"))
    return placed.join(repeats, "doc_id", "left").select("doc_id", "text", of_version("repeats")).unionByName(unnamed)
