"""Byte-level BPE with forced boundaries.

A pair of bytes that stands inside no token of the vocabulary can never end up inside one,
so every text may be cut there: the merges on either side are independent, and the ids of
the fragments, one after another, are the ids of the whole. Fragments recur, so each task
merges a fragment once and looks it up after that.

The ids are those of the `tokenizers` library for a byte-level vocabulary file that uses
the GPT-2 split pattern, has no normaliser and no post-processing: added tokens are found
in the text first, then words, then merges. Truncation and padding don't apply.

Defined cases: a null text is encoded as the empty one, which has no ids. Extra columns
are left out of the result, or kept as they are by `with_tokens`.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY_FILE = "byte_bpe_50k.json"
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A task forgets what it has merged when it holds this many words, to bound its memory.
REMEMBERED = 400_000
#: Fragments above this many bytes are merged in passes over the whole fragment.
LONG_FRAGMENT = 100
_NO_MERGE = 1 << 63


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: printable Latin-1 as itself, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


#: Token ids leave a task in batches of about so many.
BATCH_TOKENS = 1 << 20


class _Remembered(dict):
    """A dictionary that works out missing entries."""

    def __init__(self, make: Callable[[str], str]):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> str:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.make(key)
        return value


class BytePairs:
    """Encoder and decoder for one vocabulary file's text. Ids are handled as comma-joined decimals."""

    def __init__(self, vocabulary: str):
        held = json.loads(vocabulary)
        letters = _byte_letters()
        ids = held["model"]["vocab"]
        as_bytes = {token: bytes(letters[letter] for letter in token) for token in ids}
        self.single = {as_bytes[token][0]: token_id for token, token_id in ids.items() if len(as_bytes[token]) == 1}
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in held["model"]["merges"]]
        # Both as one number each: the pair of ids, and the rank with the id that the pair becomes.
        self.merges = {ids[left] << 32 | ids[right]: rank << 32 | ids[left + right]
                       for rank, (left, right) in enumerate(pairs)}
        added = {token["content"]: token["id"] for token in held.get("added_tokens", [])}
        self.token_bytes = {str(token_id): as_bytes[token] for token, token_id in ids.items()}
        self.token_bytes |= {str(token_id): token.encode() for token, token_id in added.items()}
        self.added = {token: str(token_id) for token, token_id in added.items()}
        self.added_pattern = re.compile("|".join(f"({re.escape(token)})" for token in added)) if added else None
        self.joined = {pair for token in as_bytes.values() for pair in zip(token, token[1:], strict=False)}
        self.pattern = regex.compile(WORD_PATTERN)
        self.words = _Remembered(self._encode_word)
        self.fragments = _Remembered(self._merge)

    def _encode_word(self, word: str) -> str:
        data = word.encode("utf-8", "replace")
        cuts = [i for i, pair in enumerate(zip(data, data[1:], strict=False), 1) if pair not in self.joined]
        if not cuts:
            return self._merge(data)
        return ",".join(self.fragments[data[a:b]] for a, b in zip([0, *cuts], [*cuts, len(data)], strict=True))

    def _merge(self, fragment: bytes) -> str:
        """Join the pair of lowest rank, from the left, until no pair can be joined."""
        parts = [self.single[byte] for byte in fragment]
        if len(parts) > LONG_FRAGMENT:
            return ",".join(map(str, self._merge_in_passes(parts)))
        find = self.merges.get
        ranked = [find(left << 32 | right, _NO_MERGE) for left, right in zip(parts, parts[1:], strict=False)]
        while ranked and (best := min(ranked)) != _NO_MERGE:
            i = ranked.index(best)
            joined = best & 0xFFFFFFFF
            parts[i : i + 2] = [joined]
            del ranked[i]
            if i:
                ranked[i - 1] = find(parts[i - 1] << 32 | joined, _NO_MERGE)
            if i < len(ranked):
                ranked[i] = find(joined << 32 | parts[i + 1], _NO_MERGE)
        return ",".join(map(str, parts))

    def _merge_in_passes(self, parts: list[int]) -> list[int]:
        """The same for long fragments: each pass joins every place of one pair, so time stays near linear."""
        while True:
            keys = {left << 32 | right for left, right in zip(parts, parts[1:], strict=False)}
            best, pair = min(((self.merges[key], key) for key in keys if key in self.merges), default=(0, 0))
            if not best:
                return parts
            done, i, last = [], 0, len(parts) - 1
            while i <= last:
                if i < last and parts[i] << 32 | parts[i + 1] == pair:
                    done.append(best & 0xFFFFFFFF)
                    i += 2
                else:
                    done.append(parts[i])
                    i += 1
            parts = done

    def encode(self, text: str) -> str:
        pieces = [text]
        if self.added_pattern and self.added_pattern.search(text):
            pieces = [piece for piece in self.added_pattern.split(text) if piece]
        return ",".join(self.added[piece] if piece in self.added else
                        ",".join(map(self.words.__getitem__, self.pattern.findall(piece))) for piece in pieces if piece)

    def decode(self, ids: str) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids.split(",") if ids else [])).decode("utf-8", "replace")


_READY: dict[str, BytePairs] = {}


def _ready(vocabulary: str) -> BytePairs:
    """One encoder for each vocabulary and worker process."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _READY:
        _READY[key] = BytePairs(vocabulary)
    return _READY[key]


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary file's text, from a folder that defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def _texts(batch: pa.RecordBatch) -> Iterable[str]:
    return (value.as_py() or "" for value in batch.column("text"))


def _share(spark: SparkSession, vocabulary: str):
    """Vocabulary files hold one or two megabytes whatever the corpus, so they are broadcast."""
    return spark.sparkContext.broadcast(vocabulary)


def digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document its number of ids, and SHA-256 of its ids and of the text that they decode to."""
    shared = _share(docs.sparkSession, vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _ready(shared.value)
        for batch in batches:
            counts, of_ids, of_texts = [], [], []
            for text in _texts(batch):
                ids = coder.encode(text)
                counts.append(ids.count(",") + 1 if ids else 0)
                of_ids.append(hashlib.sha256(ids.encode()).hexdigest())
                of_texts.append(hashlib.sha256(coder.decode(ids).encode()).hexdigest())
            yield pa.record_batch([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()),
                                   pa.array(of_texts, pa.string())],
                                  ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encoded, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def with_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document row its id and source, and its token ids as an array."""
    shared = _share(docs.sparkSession, vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _ready(shared.value)
        for batch in batches:
            start, held, size = 0, [], 0
            for row, text in enumerate(_texts(batch), 1):
                held.append(np.fromstring(coder.encode(text), np.int32, sep=","))
                size += len(held[-1])
                if size > BATCH_TOKENS or row == batch.num_rows:
                    offsets = pa.array(np.cumsum([0, *map(len, held)]), pa.int32())
                    own = batch.slice(start, len(held))
                    yield pa.record_batch([own.column("doc_id"), own.column("source"),
                                           pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(held)))], ["doc_id", "source", "tokens"])
                    start, held, size = row, [], 0

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("source").cast("string"), "text").mapInArrow(
        encoded, f"doc_id {kind}, source string, tokens array<int>")


def decoded(tokenised: DataFrame, vocabulary: str) -> DataFrame:
    """The texts that `with_tokens` encoded: per row its id and text."""
    shared = _share(tokenised.sparkSession, vocabulary)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _ready(shared.value)
        for batch in batches:
            found = [coder.decode(",".join(map(str, ids.as_py() or []))) for ids in batch.column("tokens")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.string())], ["doc_id", "text"])

    kind = tokenised.schema["doc_id"].dataType.simpleString()
    return tokenised.select("doc_id", "tokens").mapInArrow(texts, f"doc_id {kind}, text string")
