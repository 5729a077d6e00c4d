"""Byte-level BPE: texts to token ids and back, with any vocabulary given as byte ranks.

A sentencepiece BPE model is written directly from the vocabulary: each token's bytes become
printable characters, its score is its negative rank, and nothing is normalised, so sentencepiece
merges the same pairs in the same order as the ranks ask.  Texts are first split by the
vocabulary's pattern; decoding maps each piece's characters back to bytes.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tidemark.llm.tables import read_table
from tidemark.llm.words import pieces

# White space as Unicode defines it; the pattern's \s, spelled out because libraries differ on it.
SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
PIECE_BYTES = 1 << 20  # ids and strings of a piece take many times its size
CACHED_CHUNKS = 150_000  # chunks whose ids a worker remembers before it starts anew

_CUT = re.compile(r"(?<=\S) (?=\S)")
_WIDE_SPACE = re.compile(r"\s\s")
_SEPARATOR = 0xFF  # no UTF-8 text holds this byte
_UNKNOWN, _BPE = 2, 2  # piece type and model type in the model's format


def printable_bytes() -> list[str]:
    """A printable character for each byte: itself where it has one, else the next from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _message(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def _piece(text: str, score: float, kind: int = 1) -> bytes:
    return _message(1, _message(1, text.encode()) + _varint(2 << 3 | 5) + struct.pack("<f", score) + _number(3, kind))


def serialised_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece model whose piece ``i`` is ``tokens[i]``; the unknown piece comes last."""
    shown = printable_bytes()
    vocabulary = b"".join(_piece("".join(shown[b] for b in token), -rank) for rank, token in enumerate(tokens))
    trainer = _message(2, _number(3, _BPE) + _number(40, len(tokens)))
    normaliser = _message(3, _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0))
    return vocabulary + _piece("<unk>", 0, _UNKNOWN) + trainer + normaliser


@dataclass
class Vocabulary:
    """Tokens by id.  Encoders are made on first use in each process and not shipped."""

    tokens: list[bytes]

    @classmethod
    def from_ranks(cls, path: str | Path) -> Vocabulary:
        """Read lines of a base64 token and its rank; ranks run from 0 without gaps."""
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, Path(path).read_bytes().splitlines()))
        if [rank for rank, _ in ranked] != list(range(len(ranked))):
            raise ValueError(f"ranks in {path} have gaps or repeat")
        return cls([token for _, token in ranked])

    def __getstate__(self) -> dict:
        return {"tokens": self.tokens}

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=serialised_model(self.tokens))

    @cached_property
    def _shown(self) -> dict[int, int]:
        return {b: ord(c) for b, c in enumerate(printable_bytes())} | {_SEPARATOR: ord(" ")}

    @cached_property
    def _unmerged(self) -> dict[str, int]:
        """Tokens that merging never reaches; a pre-token equal to one still becomes that token."""
        shown = printable_bytes()
        texts = ["".join(shown[b] for b in token) for token in self.tokens]
        return {text: i for i, (text, ids) in enumerate(zip(texts, self._processor.encode(texts, num_threads=1))) if ids != [i]}

    @cached_property
    def _split(self) -> regex.Pattern:
        return regex.compile(PATTERN)

    @cached_property
    def _cache(self) -> dict[str, bytes]:
        return {}

    def _encode_chunks(self, chunks: list[str]) -> Iterator[bytes]:
        """Ids of each chunk, packed; all pre-tokens of a chunk go through the model separated."""
        split = [self._split.findall(chunk) for chunk in chunks]
        joined = ["\udcff".join(found).encode("utf-8", "surrogateescape").decode("latin-1").translate(self._shown) for found in split]
        unknown = len(self.tokens)
        for text, ids in zip(joined, self._processor.encode(joined, num_threads=1)):
            if self._unmerged and not self._unmerged.keys().isdisjoint(parts := text.split(" ")):
                ids = [i for part in parts for i in ([self._unmerged[part]] if part in self._unmerged else self._processor.encode(part))]
            yield np.array([i for i in ids if i != unknown], "<u4").tobytes()

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Token ids of each whole text as little-endian unsigned 32-bit integers; null is empty.

        A single blank between other characters always begins a pre-token, so texts are cut there
        and the ids of each distinct chunk are found once.
        """
        rows = []
        for text in texts:
            parts = _CUT.split(text or "") if text and _WIDE_SPACE.search(text) else (text or "").split(" ")
            rows.append([parts[0], *(" " + part for part in parts[1:])] if text else [])
        cache = self._cache
        if len(cache) > CACHED_CHUNKS:
            cache.clear()
        missing = list({chunk for row in rows for chunk in row if chunk not in cache})
        cache.update(zip(missing, self._encode_chunks(missing)))
        return [b"".join([cache[chunk] for chunk in row]) for row in rows]

    def decode(self, packed: bytes | None) -> bytes:
        """The bytes that the packed ids stand for."""
        tokens = self.tokens
        return b"".join([tokens[i] for i in np.frombuffer(packed or b"", "<u4").tolist()])


def _added(df: DataFrame, source: str, steps: dict[str, Callable[[list], list]]) -> DataFrame:
    """``df`` with a binary column per step, made from ``source`` or from the step before; all columns stay.

    One worker takes all steps, so it holds the vocabulary and each batch once.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, source, PIECE_BYTES):
            values, made = piece[source].to_pylist(), []
            for convert in steps.values():
                values = convert(values)
                made.append(pa.array(values, pa.binary()))
            yield pa.RecordBatch.from_arrays([*piece.columns, *made], [*piece.schema.names, *steps])

    return df.mapInArrow(add, StructType([*df.schema.fields, *(StructField(column, BinaryType()) for column in steps)]))


def encode_texts(df: DataFrame, vocabulary: Vocabulary, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """Add the token ids of every whole text as packed little-endian unsigned 32-bit integers."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    return _added(df, text, {tokens: lambda texts: shared.value.encode(texts)})


def decode_tokens(df: DataFrame, vocabulary: Vocabulary, tokens: str = "tokens", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    return _added(df, tokens, {decoded: lambda rows: [shared.value.decode(row) for row in rows]})


def encode_and_decode(df: DataFrame, vocabulary: Vocabulary, text: str = "text", tokens: str = "tokens", decoded: str = "decoded") -> DataFrame:
    """Add the token ids of every whole text and the bytes that these ids decode to."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    return _added(df, text, {tokens: lambda texts: shared.value.encode(texts), decoded: lambda rows: [shared.value.decode(row) for row in rows]})


def default_ranks() -> Path:
    """The multilingual vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_multi_50k.tiktoken"


def token_digests(spark: SparkSession, data_dir: str, rank_file: str | Path | None = None) -> DataFrame:
    """Encode and decode all documents; give token counts and digests of ids and decoded bytes."""
    vocabulary = Vocabulary.from_ranks(rank_file or default_ranks())
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    both = encode_and_decode(docs, vocabulary)
    return both.select(
        "doc_id", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
