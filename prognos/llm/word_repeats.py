"""Remove passages of words that an earlier document already has.

No suffix tree is built. Windows of words are grouped by a short sequence in
them that is chosen by content, with longer sequences where a group would be too
large, and each group is compared on its own (see :mod:`prognos.llm.repeats`).
The document with the smallest id keeps a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from prognos.llm.repeats import BLOCK_BYTES, Repetition, covered, with_repeats
from prognos.llm.textblocks import Block, blocks, word_hashes, word_spans

# Words of a prefix; shorter ones are often shared by chance.
PREFIX_WORDS = 6

CLEANED = "doc_id long, n_words long, n_removed long, kept string"


def _words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, bounds = word_spans(block)
    return word_hashes(block.data, starts, ends), bounds


def _bytes_of(block: Block, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, _ = word_spans(block)
    return starts[first], ends[end - 1]


def _remove(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, kept = [], [], []
        for block in blocks(batch.column("text"), BLOCK_BYTES):
            starts, ends, bounds = word_spans(block)
            gone = covered(batch.column("repeats"), block, bounds, window)
            stay = np.flatnonzero(~gone)
            firsts = np.searchsorted(stay, bounds)
            # Keep the bytes of the words that stay, and the white space after
            # each but a text's last as one space.
            edge = np.zeros(len(block.data) + 1, dtype=np.int8)
            edge[starts[stay]] += 1
            edge[ends[stay]] -= 1
            shown = np.cumsum(edge[:-1], dtype=np.int8) > 0
            spaced = np.ones(len(stay), dtype=bool)
            spaced[firsts[1:][firsts[1:] > firsts[:-1]] - 1] = False
            spaces = ends[stay][spaced]
            data = block.data.copy()
            data[spaces] = 0x20
            shown[spaces] = True
            text = data[shown].tobytes()
            cuts = np.concatenate([[0], np.cumsum(shown)])[block.offsets].tolist()
            counts.append(np.diff(bounds))
            removed.append(np.diff(bounds) - np.diff(firsts))
            kept += [text[a:b] for a, b in zip(cuts, cuts[1:])]
        if counts:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(counts), pa.int64()),
                 pa.array(np.concatenate(removed), pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word in a run of ``window`` words that also starts in a
    document with a smaller ``doc_id``. Repeats are judged on the input.

    Returns ``doc_id, n_words, n_removed, kept``, one row per input row; the
    kept words are joined by single spaces. Words are separated by ASCII white
    space. A null text has no words. Rows with equal ids count as one document,
    so they never remove from each other; rows with a null id stay as they are.
    Other columns are ignored.
    """
    rule = Repetition(window, min(PREFIX_WORDS, window), _words, _bytes_of, within_document=False)
    return with_repeats(docs, rule).mapInArrow(lambda b: _remove(b, window), CLEANED)
