"""Token ids in raw binary files with a minimal perfect hash index over the document keys.

Shards hold nothing but little-endian ids of 16 bits (32 for vocabularies over 65,536), document after document in the order of their
keys. The index is cut into buckets by a hash of the key. In each bucket a minimal perfect hash
gives every key a slot of its own: bit arrays, one below the other, each place the keys that meet
no other key there and pass the rest on; the slot is the number of set bits before the key's own.
A slot stores the shard, the offset, the length and a fingerprint of the key, which tells a
foreign key from an indexed one. One lookup costs a few bit tests, whatever the number of keys.
"""

from __future__ import annotations

import io
import re
import uuid
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

from shoplake.llm.common import as_bytes, file_system, saved, words

BUCKET_KEYS = 1_000_000
#: Words that a task remembers, and the bytes that such a word has at most.
REMEMBERED = 400_000
LONGEST = 40
#: Text that is encoded at once.
BLOCK_BYTES = 4 << 20
#: New words that the tokenizer takes as one text.
JOINED = 1000
ENTRY = ("shard", "offset", "n_tokens", "start")


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A one-to-one scrambling of 64-bit keys, another for each seed."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """A minimal perfect hash of distinct integer keys, with their fingerprints."""

    def __init__(self, levels: list[np.ndarray], marks: np.ndarray | None = None):
        self.levels = levels
        self.marks = marks
        self.before = np.concatenate(([0], np.cumsum([x.sum() for x in levels]))).astype(np.int64)
        self.ranks = [np.cumsum(x) - 1 for x in levels]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        left, levels = keys, []
        while len(left):
            at = (mix(left, len(levels)) % np.uint64(2 * len(left))).astype(np.int64)
            alone = np.bincount(at, minlength=2 * len(left)) == 1
            levels.append(alone)
            left = left[~alone[at]]
        made = cls(levels)
        made.marks = np.zeros(len(keys), dtype=np.uint32)
        made.marks[made._slots(keys)] = cls._mark(keys)
        return made

    @staticmethod
    def _mark(keys: np.ndarray) -> np.ndarray:
        return (mix(keys, 1_000) >> np.uint64(32)).astype(np.uint32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for number, level in enumerate(self.levels):
            at = (mix(keys[left], number) % np.uint64(len(level))).astype(np.int64)
            found = level[at]
            slots[left[found]] = self.before[number] + self.ranks[number][at[found]]
            left = left[~found]
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for a key that is not indexed."""
        slots = self._slots(keys)
        if not len(self.marks):
            return slots
        return np.where((slots >= 0) & (self.marks[slots] == self._mark(keys)), slots, -1)


class WordEncoder:
    """Encodes texts word by word and remembers frequent words.

    For tokenizers that ignore the case of letters, let no token span white space, and split marks
    from letters. A comma or full stop after a letter is therefore a word of its own here, which
    leaves fewer different words.

    Where the vocabulary marks the ends of words, new words of letters alone are encoded many at a
    time and told apart by these marks, which is much faster than one by one. Such words are one piece
    each for the tokenizer, so they go to its merges without the search for pieces.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.width = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[bytes, bytes] = {}
        suffix, vocabulary = getattr(self.tokenizer.model, "end_of_word_suffix", None), self.tokenizer.get_vocab()
        self.ends = None  # whether an id ends a word; any byte can do so
        if suffix and all(c + suffix in vocabulary for c in ByteLevel.alphabet()):
            self.ends = np.zeros(1 + max(vocabulary.values()), dtype=bool)
            self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
            self.normalizer, self.splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
            self.merges = Tokenizer(self.tokenizer.model)  # for words whose bytes are already written as letters
            self.merges.pre_tokenizer = WhitespaceSplit()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian integers of ``width``."""
        out, begin, size = [], 0, 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= BLOCK_BYTES or i == len(texts) - 1:
                out += self._encode(texts[begin : i + 1])
                begin, size = i + 1, 0
        return out

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        tokens = [words(_LAST_MARK.sub(rb" \g<0>", t.lower())) for t in texts]
        new = list(set().union(*tokens).difference(self.known))
        self._learn(new)
        ids = [b"".join(map(self.known.__getitem__, t)) for t in tokens]
        spare = max(0, len(self.known) - REMEMBERED)
        for i, word in enumerate(new):  # words that come late are rare
            if len(word) > LONGEST or i >= len(new) - spare:
                del self.known[word]
        return ids

    def _learn(self, new: list[bytes]) -> None:
        """Add the ids of new words to those known."""
        plain, foreign, single = [], [], []
        for word in new:
            if self.ends is None:
                single.append(word)
            elif word.isalpha():
                plain.append(word)
            else:
                (foreign if not word.isascii() and word.decode("utf-8", "replace").isalpha() else single).append(word)
        groups, texts = [], []
        for letters in (plain, foreign):
            for i in range(0, len(letters), JOINED):
                group = letters[i : i + JOINED]
                text = self._pieces(b" ".join(group).decode("utf-8", "replace"))
                if text is None:
                    single += group
                else:
                    groups.append(group)
                    texts.append(text)
        size = self.width.itemsize
        for group, encoded in zip(groups, self.merges.encode_batch_fast(texts, add_special_tokens=False) if texts else []):
            ids = np.array(encoded.ids, dtype=self.width)
            ends = (size * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
            if len(ends) != len(group):
                single += group
                continue
            data = ids.tobytes()
            self.known.update(zip(group, map(data.__getitem__, map(slice, [0, *ends], ends))))
        code = {2: "H", 4: "I"}[size]
        found = self.tokenizer.encode_batch_fast([word.decode("utf-8", "replace") for word in single], add_special_tokens=False)
        self.known.update((word, array(code, e.ids).tobytes()) for word, e in zip(single, found))

    def _pieces(self, text: str) -> str | None:
        """Words of letters as the tokenizer's merges take them; None if it may not take each word as one piece."""
        letters = "".join(set(text) - {" "})
        if self.normalizer and not (text.isascii() and self.normalizer.normalize_str(letters) == letters):
            text = self.normalizer.normalize_str(text)
            letters = "".join(set(text) - {" "})
        if len(self.splitter.pre_tokenize_str(letters)) != 1:  # a letter that the tokenizer does not know as one
            return None
        return text if text.isascii() else text.encode().decode("latin-1").translate(_BYTE_LETTERS)


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in byte-level vocabularies; a space stays, to part words."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    return {b: b for b in printed} | {b: 256 + i for i, b in enumerate(others)} | {0x20: 0x20}


_BYTE_LETTERS = _byte_letters()
_LAST_MARK = re.compile(rb"[.,](?<=[a-z].)(?=\s|\Z)")


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per worker process."""
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
    return WordEncoder(path)


@dataclass(frozen=True)
class TokenFiles:
    """Where the shards and index buckets of one corpus lie."""

    folder: str
    buckets: int
    width: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenFiles:
        layout = spark.read.parquet(f"{folder}/layout").first()
        return cls(folder, layout["buckets"], layout["width"])


def _bucket(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(buckets)).cast("int")


def write_token_files(df: DataFrame, key: str, text: str, tokenizer: str, folder: str, end_id: int = 1) -> TokenFiles:
    """Encode each row's whole text, add ``end_id``, and write shards and index below ``folder``.

    ``key`` is an integer. Null texts count as empty. Documents lie in ascending order of the key,
    those without a key first; these are in the shards but not in the index. If a key repeats, its
    documents lie next to each other in a fixed order and the index leads to the first of them.
    """
    texts = df.select(F.col(key).cast("long").alias("key"), as_bytes(text).alias("text")).withColumn("tie", F.xxhash64("text"))
    ordered = texts.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").select("key", "text")
    names = ["key", "part", "shard", "offset", "n_tokens"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, at, out = TaskContext.get().partitionId(), f"ids-{uuid.uuid4().hex}.bin", 0, None
        encode = encoder(tokenizer)
        end = np.array([end_id], dtype=encode.width).tobytes()
        for batch in batches:
            files, name = file_system(f"{folder}/{shard}")
            out = out or files.open_output_stream(name, compression=None)
            data = [x + end for x in encode.encode(batch.column(1).to_pylist())]
            out.write(b"".join(data))
            sizes = np.array([len(x) // encode.width.itemsize for x in data], dtype=np.int64)
            n = len(data)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([part] * n, pa.int32()), pa.array([shard] * n), pa.array(at + np.cumsum(sizes) - sizes), pa.array(sizes)], names)
            at += int(sizes.sum())
        encode.known.clear()
        if out:
            out.close()

    entries = saved(ordered.mapInArrow(write, "key long, part int, shard string, offset long, n_tokens long"), f"{folder}/entries")
    # One row per shard: its ids come after those of all shards before it.
    shards = entries.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    before = F.coalesce(F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = saved(shards.select("part", before.alias("before")), f"{folder}/shards")
    placed = entries.join(shards, "part").withColumn("start", F.col("before") + F.col("offset")).where("key is not null")
    buckets = 1 + entries.count() // BUCKET_KEYS
    slots = placed.withColumn("bucket", _bucket("key", buckets)).select("bucket", "key", *ENTRY)

    def index(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["key", "start"]).drop_duplicates("key")
        keys = rows["key"].to_numpy()
        perfect = PerfectHash.build(keys)
        order = np.argsort(perfect.find(keys))
        names, shard = np.unique(rows["shard"].to_numpy(dtype=str), return_inverse=True)
        stored = io.BytesIO()
        numbers = {c: rows[c].to_numpy()[order] for c in ENTRY[1:]}
        sizes = np.array([len(x) for x in perfect.levels])
        np.savez(stored, bits=np.packbits(np.concatenate(perfect.levels)), sizes=sizes, marks=perfect.marks, names=names, shard=shard[order], **numbers)
        files, path = file_system(f"{folder}/index-{uuid.uuid4().hex}.npz")
        with files.open_output_stream(path) as out:
            out.write(stored.getvalue())
        return pd.DataFrame({"bucket": [rows["bucket"].iloc[0]], "file": [path], "n_keys": [len(keys)]})

    saved(slots.groupBy("bucket").applyInPandas(index, "bucket int, file string, n_keys long"), f"{folder}/buckets")
    width = encoder(tokenizer).width.itemsize
    saved(df.sparkSession.range(1).select(F.lit(buckets).alias("buckets"), F.lit(width).alias("width")), f"{folder}/layout")
    return TokenFiles(folder, buckets, width)


def load_bucket(path: str) -> tuple[PerfectHash, dict[str, np.ndarray]]:
    """A bucket's hash and the columns of its slots."""
    files, name = file_system(path)
    with files.open_input_file(name) as file:
        stored = dict(np.load(io.BytesIO(file.read())))
    ends = np.cumsum(stored["sizes"])
    bits = np.unpackbits(stored["bits"], count=int(ends[-1])).astype(bool)
    slots = {"shard": stored["names"][stored["shard"]]} | {c: stored[c] for c in ENTRY[1:]}
    return PerfectHash(np.split(bits, ends[:-1]), stored["marks"]), slots


def fetch_tokens(files: TokenFiles, keys: DataFrame, key: str) -> DataFrame:
    """The ids of the documents named in ``keys``: ``key``, ``start``, ``n_tokens`` and ``ids`` (little-endian, 32 bits).

    Each key is looked up in its bucket, then the shards are read at the offsets found. Keys that
    are not indexed, null among them, have no row.
    """
    folder, width = files.folder, files.width
    found = keys.sparkSession.read.parquet(f"{folder}/buckets").select("bucket", "file")
    asked = keys.select(F.col(key).cast("long").alias("key")).where("key is not null").withColumn("bucket", _bucket("key", files.buckets))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = None
        for batch in batches:
            wanted, paths = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            for each in np.unique(paths.astype(str)):
                if each != path:
                    path, (perfect, slots) = each, load_bucket(each)
                mine = wanted[paths == each]
                at = perfect.find(mine)
                mine, at = mine[at >= 0], at[at >= 0]
                yield pa.RecordBatch.from_arrays([pa.array(mine), *(pa.array(slots[c][at]) for c in ENTRY)], ["key", *ENTRY])

    places = asked.join(found, "bucket").select("key", "file").sortWithinPartitions("file")
    places = places.mapInArrow(look_up, "key long, shard string, offset long, n_tokens long, start long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = file = None
        for batch in batches:
            data = []
            for shard, offset, n in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                if shard != name:
                    store, path = file_system(f"{folder}/{shard}")
                    name, file = shard, store.open_input_file(path)
                data.append(np.frombuffer(file.read_at(width * n, width * offset), dtype=f"<u{width}").astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(4), batch.column(3), pa.array(data, pa.binary())], [key, "start", "n_tokens", "ids"])

    spread = places.repartition("shard").sortWithinPartitions("shard", "offset")
    return spread.mapInArrow(read, f"`{key}` long, start long, n_tokens long, ids binary")
