"""Large batches pass through in parts; the quick test for leaks loses none."""

import numpy as np
import pyarrow as pa

from prognos.llm import bpe, decontaminate, textblocks


def test_encodings_are_passed_on_block_by_block():
    text = "a few plain words " * 2_000
    rows = 3 * textblocks.BLOCK_BYTES // len(text)
    batch = pa.RecordBatch.from_arrays([pa.array(range(rows)), pa.array([text] * rows)], names=["doc_id", "text"])
    found = list(bpe._encoded(iter([batch]), None, True))
    assert len(found) > 1
    table = pa.Table.from_batches(found)
    assert table.column("doc_id").to_pylist() == list(range(rows))
    assert len(set(table.column("ids_sha256").to_pylist())) == 1


def test_texts_that_lack_an_items_words_are_no_leaks():
    rng = np.random.default_rng(4)
    told = {True: 0, False: 0}
    for _ in range(400):
        item = decontaminate.Item(1, rng.integers(0, 30, rng.integers(1, 25)).astype(np.uint32))
        text = np.where(rng.random(len(item.words)) < rng.random(), item.words, 99).tolist()
        may = item.may_be_in(set(text))
        told[may] += 1
        assert may or decontaminate._leak(item, text) == 0
    assert min(told.values()) > 20
