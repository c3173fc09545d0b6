"""Find secrets in texts: labelled credentials, access keys, long hexadecimal
strings, and random strings that a tokenizer gives away.

A byte-pair vocabulary packs language into few tokens, while a random string
breaks into pieces of one or two characters. A long string of letters and
digits with few characters per token is therefore a likely secret. Digests of
the usual lengths and UUIDs look the same and are known not to be secrets, so
the random-string test leaves them out. Words joined to a secret, as in the path
of a link, would hide it, so the parts of a long string are tested as well.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKS = "byte_bpe_50k.tiktoken"

# How the vocabulary of RANKS splits a text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
         r"|\s+(?!\S)|\s+")

# A string counts as random up to this many characters per token.
CHARS_PER_TOKEN = 2.0

KINDS = ["assign", "access", "hex", "random"]

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ASSIGN_LEAST = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

# What may stand by itself in a long string: all of it, or a part between joints.
PARTS = [LONG, *(re.compile(f"[A-Za-z0-9+{own}]{{20,}}") for own in ("_-", "/", ""))]

# MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 in hexadecimal; UUIDs.
KNOWN = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}"
                   r"|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
                   r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})")
KNOWN_PART = re.compile(f"(?<![A-Za-z0-9]){KNOWN.pattern}(?![A-Za-z0-9])")

# A quick test of whole texts; a text without a match holds no secret.
POSSIBLE = (r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA[A-Z0-9]{16}"""
            r"|[0-9a-f]{24}|[A-Za-z0-9+/_=-]{20}")

SPANS = "array<struct<kind: string, start: long, end: long, value_start: long>>"


@lru_cache(maxsize=2)
def token_counter(path: str):
    """The tokenizer of a rank file, loaded once per worker."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def is_random(string: str, counter) -> bool:
    """Whether a long string has few characters per token and is neither a
    known digest or identifier nor made of digits alone. Joined words without a
    digit have short tokens too and do not count."""
    if not any(c.isalpha() for c in string) or KNOWN.fullmatch(string) \
            or not (string.isalpha() or any(c.isdigit() for c in string)):
        return False
    return len(string) <= CHARS_PER_TOKEN * len(counter.encode_ordinary(string))


def random_parts(string: str, taken: list[tuple[int, int]], counter) -> list[tuple[int, int]]:
    """Start and end of the random strings in a long one: all of it, or else
    its parts, without those that overlap ``taken`` or a known identifier."""
    found: list[tuple[int, int]] = []
    known = [m.span() for m in KNOWN_PART.finditer(string)]
    for start, end in dict.fromkeys(m.span() for part in PARTS for m in part.finditer(string)):
        others = taken + found + (known if end - start < len(string) else [])
        if all(end <= a or b <= start for a, b in others) and is_random(string[start:end], counter):
            found.append((start, end))
    return found


def spans_of(text: str, counter) -> list[tuple[str, int, int, int]]:
    """Kind, start, end and start of the secret value of every find, by start
    and then kind. Random strings that overlap another find add nothing."""
    found = [("assign", m.start(), m.end(), m.start(2)) for m in ASSIGN.finditer(text)
             if len(m[2]) >= ASSIGN_LEAST]
    found += [("access", m.start(), m.end(), m.start()) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end(), m.start()) for m in HEX.finditer(text)]
    found.sort(key=lambda x: x[1])
    extra, at, near = [], 0, []
    for m in LONG.finditer(text):
        while at < len(found) and found[at][1] < m.end():
            near.append(found[at][1:3])
            at += 1
        near = [span for span in near if span[1] > m.start()]
        taken = [(a - m.start(), b - m.start()) for a, b in near]
        extra += [("random", m.start() + a, m.start() + b, m.start() + a)
                  for a, b in random_parts(m[0], taken, counter)]
    return sorted(found + extra, key=lambda x: (x[1], KINDS.index(x[0])))


def redacted(text: str, spans: list[tuple[str, int, int, int]]) -> str:
    """The text with every secret value replaced by its kind in brackets."""
    parts, done = [], 0
    for kind, _, end, value in spans:
        if end > done:
            parts += text[done:max(value, done)], f"[{kind}]" if value >= done else ""
            done = end
    return "".join(parts) + text[done:]


def _scan(batches: Iterator[pa.RecordBatch], ranks: str | None, redact: bool
          ) -> Iterator[pa.RecordBatch]:
    counter = token_counter(ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                               ("end", pa.int64()), ("value_start", pa.int64())]))
    for batch in batches:
        texts = batch.column("text")
        possible = pc.fill_null(pc.match_substring_regex(texts, POSSIBLE), False)
        spans: list = [[] for _ in range(len(batch))]
        changed = texts.to_pylist() if redact else []
        for i in pc.indices_nonzero(possible).to_pylist():
            text = texts[i].as_py()
            spans[i] = spans_of(text, counter)
            if redact and spans[i]:
                changed[i] = redacted(text, spans[i])
        if redact:
            columns = [pa.array(changed, pa.string()) if name == "text" else batch.column(name)
                       for name in batch.schema.names]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)
        else:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(
                    [[dict(zip(("kind", "start", "end", "value_start"), s)) for s in row]
                     for row in spans], kind)], names=["doc_id", "spans"])


def find_secrets(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id`` and the ``spans`` of all secrets in ``text``, one row per
    input row, by start and then kind. Offsets are characters, ends exclusive;
    ``value_start`` is where the secret itself begins. A null or empty text
    has no spans. ``ranks`` is the path of a tokenizer rank file on every
    machine; the default lies in the folder that TOKENIZER_DIR names."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _scan(batches, ranks, False), f"doc_id long, spans {SPANS}")


def redact_secrets(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """The same rows and columns with each secret value in ``text`` replaced
    by its kind in brackets. Null texts stay null."""
    return docs.mapInArrow(lambda batches: _scan(batches, ranks, True), docs.schema)


def secret_report(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Per document the number of finds of each fixed pattern, a digest of
    those finds, and all finds as text: ``kind:start:end``, comma-joined."""
    found = find_secrets(docs, ranks)
    fixed = F.filter("spans", lambda s: s["kind"] != "random")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def text(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS[:3]),
                        F.sha2(text(fixed), 256).alias("base_sha256"),
                        text(F.col("spans")).alias("spans"))
