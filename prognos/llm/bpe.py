"""Byte-pair encoding and decoding with reuse of content-defined chunks.

A rolling hash over the text chooses where chunks end, so passages that
documents share fall into the same chunks wherever they stand. Each task keeps
the encoding of the chunks it has met and encodes a shared chunk once. A chunk
may end inside a word. The encoding of a chunk therefore covers its whole
words only, and every join of two chunks is repaired by encoding the word that
spans it, widened until white space on both sides. The tokenizer never merges
across white space, so from there on the pieces agree exactly with the
encoding of the whole text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from prognos.llm.textblocks import BYTE_VALUES, LOWER, WHITE, Block, Spans, blocks

VOCABULARY = "word_bpe_49k.json"

# A chunk ends where the hash of the last HASHED bytes is 0 modulo CHUNK.
HASHED = 16
CHUNK = 256

# Entries kept by a task. A full store is emptied; that costs time only.
KEPT_WORDS = 100_000
KEPT_CHUNKS = 30_000

ENCODED = "doc_id long, n_tokens long, ids array<int>, decoded string"
DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

# Number of tokens, their ids, and the decoded tokens.
Encoding = tuple[int, str, str]
NOTHING: Encoding = (0, "", "")


class ChunkEncoder:
    """Encodes texts with a tokenizer that drops white space and never merges
    across it. Encodings are held as text: the ids and the decoded tokens,
    both joined by single spaces, as the tokenizer's own decoding joins them."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.words: dict[str, Encoding] = {}
        self.chunks: dict[str, Chunk] = {}

    def _learn(self, words: set[str]) -> None:
        """Encode the words that are not known yet, in one call."""
        new = list(words - self.words.keys())
        if len(self.words) + len(new) > KEPT_WORDS:
            self.words = {}
            new = list(words)
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            ids = found.ids
            self.words[word] = (len(ids), " ".join(map(str, ids)),
                                self.tokenizer.decode(ids, skip_special_tokens=False) if ids else "")

    def encode(self, texts: list[list[str]]) -> list[Encoding]:
        """The encodings of texts that are given as lists of chunks."""
        if len(self.chunks) > KEPT_CHUNKS:
            self.chunks = {}
        fresh, wanted, plans = [], set(), []
        for chunks in texts:
            plan, open_word = [], ""
            for text in chunks:
                chunk = self.chunks.get(text)
                if chunk is None:
                    chunk = self.chunks[text] = Chunk(text.split(" "))
                    fresh.append(chunk)
                    wanted.update(chunk.words)
                open_word += chunk.head
                if chunk.split:
                    plan += open_word, chunk
                    open_word = chunk.tail
            plans.append([*plan, open_word])
            wanted.update(plans[-1][::2])
        self._learn(wanted)
        known = self.words
        for chunk in fresh:
            chunk.encoding = joined([known[w] for w in chunk.words])
            chunk.words = ()
        return [joined([known[x] if isinstance(x, str) else x.encoding for x in plan])
                for plan in plans]


class Chunk:
    """A chunk cut at its spaces: the piece of a word before the first one, the
    whole words and their encoding, and the piece after the last one."""

    __slots__ = ("encoding", "head", "split", "tail", "words")

    def __init__(self, parts: list[str]):
        self.split = len(parts) > 1
        self.head = parts[0]
        self.words = parts[1:-1]
        self.tail = parts[-1] if self.split else ""
        self.encoding = NOTHING


def joined(found: list[Encoding]) -> Encoding:
    """The encoding of pieces that white space separates."""
    if not found:
        return NOTHING
    counts, ids, decoded = zip(*found)
    if 0 in counts:
        return joined([f for f in found if f[0]])
    return sum(counts), " ".join(ids), " ".join(decoded)


@lru_cache(maxsize=1)
def load_tokenizer(path: str):
    """The tokenizer of a vocabulary file, kept between a worker's tasks."""
    # Spark runs one worker per core; threads inside it only get in the way.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def vocabulary_path(folder: str | None = None) -> str:
    """The default vocabulary in ``folder``, or in the folder that
    TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _levelled(block: Block) -> Block:
    """The block with A-Z in lower case, every run of white space as one space,
    and a space between a word and the full stop or comma that ends it, so that
    more words and chunks are equal.

    The tokenizer lower-cases every text, starts a new piece where a letter
    meets punctuation and drops white space, so the encoding stays the same.
    Only its special tokens are read from the raw text: texts that may hold one
    keep their capitals.
    """
    data = LOWER[block.data]
    special = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
    for i in np.unique(np.searchsorted(block.offsets, special, side="right") - 1):
        start, end = block.offsets[i], block.offsets[i + 1]
        data[start:end] = block.data[start:end]
    white = WHITE[data]
    data[white] = 0x20
    kept = ~white
    kept[1:] |= ~white[:-1]
    edges = block.offsets[:-1][block.offsets[:-1] < len(data)]
    kept[edges] = True
    data = data[kept]
    offsets = np.concatenate([[0], np.cumsum(kept)])[block.offsets]
    last = np.zeros(len(data), dtype=bool)
    last[:-1] = data[1:] == 0x20
    last[1:] &= (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    last[offsets[:-1][offsets[:-1] < len(data)]] = False
    marks = np.flatnonzero(last & ((data == ord(".")) | (data == ord(","))))
    return Block(block.first, np.insert(data, marks, 0x20),
                 offsets + np.searchsorted(marks, offsets))


def content_chunks(texts: pa.Array) -> Iterator[list[list[str]]]:
    """The chunks of every text of a column, in order, some texts at a time."""
    for block in map(_levelled, blocks(texts)):
        hashes = Spans(BYTE_VALUES[block.data]).rolling(HASHED)
        ends = np.flatnonzero(hashes % np.uint64(CHUNK) == 0) + HASHED
        # A chunk ends before a character, never inside its bytes.
        inside = ends < len(block.data)
        ends = ends[inside][(block.data[ends[inside]] & 0xC0) != 0x80]
        data = block.data.tobytes()
        bounds = np.searchsorted(ends, block.offsets)
        found = []
        for i in range(len(block)):
            start, end = int(block.offsets[i]), int(block.offsets[i + 1])
            cuts = ends[bounds[i]:bounds[i + 1]]
            cuts = [start, *cuts[cuts - HASHED >= start].tolist(), end]
            found.append([data[a:b].decode() for a, b in zip(cuts, cuts[1:]) if b > a])
        yield found


def _encoded(batches: Iterator[pa.RecordBatch], path: str | None, digests: bool
             ) -> Iterator[pa.RecordBatch]:
    # What a task has learnt goes with it, so later stages find the memory free.
    tool = ChunkEncoder(path or vocabulary_path())
    names = ["doc_id", "n_tokens", *(["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"])]
    for batch in batches:
        done = 0
        # Each block is passed on by itself: encodings are larger than their texts.
        for texts in content_chunks(batch.column("text")):
            counts, ids, decoded = [], [], []
            for n, found, text in tool.encode(texts):
                counts.append(n)
                if digests:
                    ids.append(hashlib.sha256(found.encode()).hexdigest())
                    decoded.append(hashlib.sha256(text.encode()).hexdigest())
                else:
                    ids.append(np.array(found.split(), dtype=np.int32))
                    decoded.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(done, len(texts)).cast(pa.int64()), pa.array(counts, pa.int64()),
                 pa.array(ids, pa.string() if digests else pa.list_(pa.int32())),
                 pa.array(decoded, pa.string())], names=names)
            done += len(texts)


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode ``text`` of every row and decode it again.

    Returns ``doc_id, n_tokens, ids, decoded``, one row per input row. A null
    or empty text has no tokens and decodes to the empty text. Other columns
    are ignored. ``vocabulary`` is the path of a tokenizer file on every
    machine; the default lies in the folder that TOKENIZER_DIR names.
    """
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _encoded(batches, vocabulary, False), ENCODED)


def encoding_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encode_documents`` with SHA-256 digests in place of the ids (decimal,
    joined by single spaces) and of the decoded text, for comparing two
    encodings without storing them."""
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _encoded(batches, vocabulary, True), DIGESTS)
