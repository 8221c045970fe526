"""Byte-level BPE encoding and decoding with a given vocabulary file.

The file is a ``tokenizer.json`` with a byte-level pre-tokenizer. A text is cut at special tokens,
then into words, numbers, punctuation and white space. Each piece is merged on its own: its symbols
form a doubly linked list, and a priority queue yields the adjacent pair of the lowest merge rank.
Entries whose symbols have changed since they were queued are stale and are skipped. Merged pieces
are remembered up to a bound, since most of a text repeats a few of them. Decoding joins the tokens'
byte strings.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

REMEMBERED_PIECES = 400_000

# Contractions, letters, digits, other signs (each with a leading space, if any), white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, and its byte.

    Printable Latin-1 characters stand for themselves, the other bytes for U+0100 onwards.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encodes texts to ids and decodes ids, as the vocabulary file defines."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        alphabet = byte_alphabet()
        as_bytes = lambda token: bytes(map(alphabet.__getitem__, token))
        vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self._special_pattern = (
            regex.compile("|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True))) if self.special else None
        )
        self.bytes_of = [b""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for token, i in vocabulary.items():
            self.bytes_of[i] = as_bytes(token)
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self._byte_ids = [vocabulary[c] for c, _ in sorted(alphabet.items(), key=lambda x: x[1])]
        self._merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._merges[vocabulary[left], vocabulary[right]] = (rank, vocabulary[left + right])
        self._known: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece."""
        ids = [self._byte_ids[b] for b in piece]
        n = len(ids)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        queue = [
            (*found, i, ids[i], ids[i + 1]) for i in range(n - 1) if (found := self._merges.get((ids[i], ids[i + 1])))
        ]
        heapq.heapify(queue)
        while queue:
            _, merged, i, left, right = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue  # stale
            ids[i], ids[j] = merged, -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (found := self._merges.get((ids[a], ids[b]))):
                    heapq.heappush(queue, (*found, a, ids[a], ids[b]))
        return [i for i in ids if i >= 0]

    def _packed(self, piece: str) -> bytes:
        found = self._known.get(piece)
        if found is None:
            if len(self._known) >= REMEMBERED_PIECES:
                self._known.clear()
            found = np.array(self.merge(piece.encode()), dtype="<u4").tobytes()
            if len(piece) <= 64:
                self._known[piece] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text`` as little-endian unsigned 32-bit integers; special tokens' strings give their ids."""
        if self._special_pattern is None or not self._special_pattern.search(text):
            return np.frombuffer(b"".join(map(self._packed, PIECES.findall(text))), dtype="<u4")
        out, at = [], 0
        for found in self._special_pattern.finditer(text):
            out += [*map(self._packed, PIECES.findall(text[at : found.start()])), np.array([self.special[found[0]]], "<u4").tobytes()]
            at = found.end()
        out += map(self._packed, PIECES.findall(text[at:]))
        return np.frombuffer(b"".join(out), dtype="<u4")

    def decode(self, ids) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", errors="replace")


_codecs: dict[str, BytePairCodec] = {}


def _codec(tokenizer_json: str) -> BytePairCodec:
    """The worker's codec: kept between tasks with the pieces it remembers."""
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = BytePairCodec(tokenizer_json)
    return _codecs[key]


def tokenizer_json(path: str | None = None) -> str:
    """Text of a tokenizer file; by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode_documents(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True
) -> DataFrame:
    """Encode every whole text and decode it again.

    ``vocabulary`` is the text of a tokenizer file (a few megabytes, broadcast). Returns ``doc_id``,
    ``n_tokens``, ``ids`` (with ``with_ids``), ``ids_sha256`` over the ids as little-endian unsigned 32-bit
    integers, and ``decoded_sha256`` over the decoded text. A null text counts as empty; repeated
    rows and null ids each get their row. Texts are encoded in place: nothing is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.selectExpr(f"`{id_col}` as doc_id", f"coalesce(`{text_col}`, '') as text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens bigint, " + "ids array<int>, " * with_ids + "ids_sha256 string, decoded_sha256 string"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                texts = part.column("text")
                encoded = [codec.encode(texts[i].as_py()) for i in range(len(texts))]
                columns = {
                    "doc_id": part.column("doc_id"),
                    "n_tokens": pa.array([len(x) for x in encoded], pa.int64()),
                    "ids": pa.array([x.astype(np.int32) for x in encoded], pa.list_(pa.int32())) if with_ids else None,
                    "ids_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in encoded], pa.string()),
                    "decoded_sha256": pa.array(
                        [hashlib.sha256(codec.decode(x.tolist()).encode()).hexdigest() for x in encoded], pa.string()
                    ),
                }
                yield pa.RecordBatch.from_pydict({k: v for k, v in columns.items() if v is not None})

    return rows.mapInArrow(encode, schema)
