"""Remove byte strings that already occur earlier in the corpus.

No suffix array is built. Positions are sampled by content, so that equal
strings are sampled at equal places, and the runs of strings between them are
compared by fingerprint, then byte by byte where fingerprints leave it open
whether they repeat (see :mod:`prognos.llm.repeats`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from prognos.llm.repeats import BLOCK_BYTES, Repetition, covered, with_repeats
from prognos.llm.textblocks import BYTE_VALUES, Block, blocks

# Bytes of a sampled gram; shorter ones are often shared by chance.
GRAM_BYTES = 32

CLEANED = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _bytes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_VALUES[block.data], block.offsets


def _bytes_of(_: Block, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return first, end


def _remove(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, spans, kept = [], [], [], []
        for block in blocks(batch.column("text"), BLOCK_BYTES):
            gone = covered(batch.column("repeats"), block, block.offsets, length)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            starts = block.offsets[:-1][np.diff(block.offsets) > 0]
            begins[starts] = gone[starts]
            text = block.data[~gone].tobytes()
            left = np.concatenate([[0], np.cumsum(~gone)])[block.offsets]
            sizes.append(np.diff(block.offsets))
            removed.append(np.diff(block.offsets) - np.diff(left))
            spans.append(np.diff(np.concatenate([[0], np.cumsum(begins)])[block.offsets]))
            kept += [text[a:b] for a, b in zip(left.tolist(), left[1:].tolist())]
        if sizes:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 *(pa.array(np.concatenate(x), pa.int64()) for x in (sizes, removed, spans)),
                 pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte in a string of ``length`` bytes that also starts
    earlier: in a document with a smaller ``doc_id``, or further ahead in the
    same one. Repeats are judged on the input and never cross documents.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``, one row per input
    row. ``kept`` is binary, since a cut may fall inside a character. A null
    text is empty. Exact copies of a row (same id and text) count as one row and
    get the same result. Different texts under one id are ordered by a hash of
    the text. Rows with a null id stay as they are. Other columns are ignored.
    """
    rule = Repetition(length, min(GRAM_BYTES, length), _bytes, _bytes_of, within_document=True)
    return with_repeats(docs, rule).mapInArrow(lambda b: _remove(b, length), CLEANED)
