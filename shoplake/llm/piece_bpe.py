"""Byte-level BPE through sentencepiece: a model file made straight from a table of ranked byte strings.

Each byte becomes one character, so that sentencepiece works on bytes; each ranked token becomes
a piece with the same number as its id and the negative rank as its score. sentencepiece then
merges the pair with the highest score first, which is the pair with the lowest rank, and the
normaliser leaves the text as it is. Texts are first split by the vocabulary's pattern; every
part is encoded by itself. Decoding looks up the bytes of each id.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from shoplake.llm.common import free_memory

#: How the vocabulary splits a text into parts.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: One character per byte, none of them white space or a control character.
CHARACTERS = {b: chr(0x4E00 + b) for b in range(256)}
#: Encoded chunks that a task keeps, the characters that such a chunk has at most, and those encoded at once.
REMEMBERED = 200_000
LONGEST = 40
BLOCK = 4 << 20


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank in each line), by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def as_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(CHARACTERS)


def model_file(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model with the given tokens as pieces; one more piece stands for the unknown."""
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = 2  # BPE
    for name in ("bos_id", "eos_id", "pad_id"):
        setattr(model.trainer_spec, name, -1)
    model.trainer_spec.unk_id = len(tokens)
    model.normalizer_spec.name = "identity"
    for name in ("add_dummy_prefix", "remove_extra_whitespaces", "escape_whitespaces"):
        setattr(model.normalizer_spec, name, False)
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=as_characters(token), score=-rank, type=1)
    model.pieces.add(piece="<unk>", score=0, type=2)
    return model.SerializeToString()


class PieceEncoder:
    """Encodes texts to ids and remembers the chunks that it has encoded."""

    def __init__(self, path: str, pattern: str = PATTERN):
        self.tokens = read_ranks(path)
        self.whole = {t: i for i, t in enumerate(self.tokens)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_file(self.tokens))
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self.after_space: dict[str, bytes] = {}

    def _pack(self, parts: list[str]) -> dict[str, bytes]:
        """The packed ids of each different part."""
        new = list(set(parts))
        raw = [p.encode("utf-8", "surrogatepass") for p in new]
        merged = self.model.encode(list(map(as_characters, raw)), num_threads=1)
        # A part that is a token by itself is taken whole, not merged from pieces.
        return {p: array("i", [self.whole[r]] if r in self.whole else ids).tobytes() for p, r, ids in zip(new, raw, merged)}

    def _learn(self, parts: set[str]) -> None:
        """Encode parts that the pattern has already cut."""
        self.known.update(self._pack([p for p in parts if p not in self.known]))

    def _learn_after_space(self, chunks: set[str]) -> None:
        """Encode chunks that each follow one space; laid end to end, one call of the pattern cuts them all."""
        new = [c for c in chunks if c not in self.after_space]
        if not new:
            return
        parts = self.split(" " + " ".join(new))
        packed = list(map(self._pack(parts).__getitem__, parts))
        begins = [i for i, p in enumerate(parts) if p[0] == " "] + [len(parts)]
        self.after_space.update((c, b"".join(packed[i:j])) for c, i, j in zip(new, begins, begins[1:]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers.

        A space between a character and a following non-space always begins a new part, so a
        text is cut there and the chunks, most of them seen before, are looked up. Texts where a
        space meets more white space are split by the pattern as a whole.
        """
        out, begin, size = [], 0, 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= BLOCK or i == len(texts) - 1:
                out += self._encode(texts[begin : i + 1])
                begin, size = i + 1, 0
                self._forget()
        return out

    def _forget(self) -> None:
        """Drop long chunks, then those that came last, which are rare."""
        for kept in (self.known, self.after_space):
            for chunk in [c for c in kept if len(c) > LONGEST]:
                del kept[chunk]
            for _ in range(len(kept) - REMEMBERED):
                kept.popitem()

    def _encode(self, texts: list[str]) -> list[bytes]:
        plain = [not _SPACE_RUN.search(t) for t in texts]
        heads, tails = [], []
        for text, ok in zip(texts, plain):
            head, _, tail = text.partition(" ") if ok else (text, "", "")
            heads.append(self.split(head))
            tails.append(tail.split(" ") if tail else [])
        self._learn(set().union(*heads))
        self._learn_after_space(set().union(*tails))
        known, after = self.known.__getitem__, self.after_space.__getitem__
        return [b"".join(map(known, h)) + b"".join(map(after, t)) for h, t in zip(heads, tails)]


_SPACE_RUN = re.compile(r" (?=\s|\Z)")


@lru_cache(maxsize=2)
def tokens_of(path: str) -> list[bytes]:
    """The tokens of a rank file, read once per worker process."""
    return read_ranks(path)


def _kept(df: DataFrame, *columns: str) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name in columns)


def encode_texts(df: DataFrame, key: str, text: str, ranks: str, pattern: str = PATTERN) -> DataFrame:
    """``key`` and ``ids`` (array of int) of each row's whole text; a null text has no ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceEncoder(ranks, pattern)  # made for each task, so that a worker does not keep it for other work
        for batch in batches:
            found = pieces.encode(batch.column(1).to_pylist())
            bounds = np.concatenate(([0], np.cumsum([len(x) // 4 for x in found]))).astype(np.int32)
            values = np.frombuffer(b"".join(found), dtype="<i4")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))], [key, "ids"])
        del pieces
        free_memory()

    source = df.select(F.col(key), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    return source.mapInArrow(run, f"{_kept(df, key)}, ids array<int>")


def decode_ids(df: DataFrame, ids: str, ranks: str, decoded: str = "decoded") -> DataFrame:
    """Every column of ``df`` and the bytes that ``ids`` stand for; null ids give no bytes."""
    order = [*df.columns, decoded]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = tokens_of(ranks).__getitem__
        at = order.index(ids)
        for batch in batches:
            # Row by row: as Python integers, the ids of a whole batch would take ten times their size.
            data = [b"".join(map(piece, row.values.to_numpy().tolist())) if row.is_valid else b"" for row in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], order)

    return df.mapInArrow(run, f"{_kept(df, *df.columns)}, `{decoded}` binary")
