"""Near-duplicates by SimHash, found through signatures with one bit left out.

A fingerprint has 64 bits; near-duplicates differ in at most two. Cut into two halves, one
half of such a pair differs in at most one bit. Each half is therefore indexed once as it is
and 32 times with one bit left out, and an equality join on these keys finds every pair, which
is then checked over all 64 bits. Three exact parts would need fewer keys, but much shorter
ones that many unrelated texts share.

Where more than ``CROWD`` fingerprints share a key, their pairs are not compared. Each of
these fingerprints is indexed instead with every choice of two bits left out of all 64; the
few that then agree are within two bits, so each is linked to the smallest of them. That finds
the same links with a number of rows in proportion to the fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.common import as_bytes, free_memory, saved, words
from shoplake.llm.components import connected_components

CROWD = 200
SEED = 42
_HALF = 32


def simhash(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of the lower-cased text's word shingles; 0 for a text without a word."""
    tokens = words(text.lower())
    if not tokens:
        return 0
    if len(tokens) <= shingle:
        parts: list[bytes] = [b" ".join(tokens)]
    else:
        parts = list(map(b" ".join, zip(*(tokens[i:] for i in range(shingle)))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(p, SEED) for p in parts), dtype=np.uint64, count=len(parts))
    ones = np.zeros(64, dtype=np.int64)
    for begin in range(0, len(hashes), 65_536):
        block = hashes[begin : begin + 65_536].astype(">u8").view(np.uint8)
        ones += np.unpackbits(block).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(df: DataFrame, key: str, text: str, shingle: int = 3) -> DataFrame:
    """``key`` and ``fingerprint`` (64 bits in a signed long) of each row's whole text; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t, shingle) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], [key, "fingerprint"])
        free_memory()

    schema = f"`{key}` {df.schema[key].dataType.simpleString()}, fingerprint long"
    return df.select(F.col(key), as_bytes(text).alias("text")).mapInArrow(run, schema)


def _half_keys(values: DataFrame) -> DataFrame:
    """Each fingerprint with its 66 keys: the number of the key's kind above 32 bits, half a fingerprint below."""
    keys = []
    for half in (0, 1):
        for number in range(_HALF + 1):
            mask = 0xFFFFFFFF & ~(1 << number - 1 if number else 0)
            value = F.shiftrightunsigned("fingerprint", _HALF * half).bitwiseAND(F.lit(mask))
            keys.append(value + F.lit((half * (_HALF + 1) + number) << _HALF))
    return values.select("fingerprint", F.explode(F.array(*keys)).alias("key"))


def near_links(values: DataFrame, folder: str, crowd: int = CROWD) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that connect all those within two bits of each other."""
    # Equal fingerprints are one row by now, so the members of a key differ; one shuffle counts them.
    members = F.count("*").over(Window.partitionBy("key"))
    shared = saved(_half_keys(values).withColumn("n", members).where("n > 1"), f"{folder}/shared")
    few = shared.where(F.col("n") <= crowd)
    one, two = F.col("one.fingerprint"), F.col("two.fingerprint")
    # Pairs that agree in the whole half are found by its plain key; the others have to differ in the bit left out.
    kind = F.shiftright("one.key", _HALF)
    number = (kind % (_HALF + 1)).cast("int")
    place = F.greatest(number - 1, F.lit(0)) + F.when(kind > _HALF, _HALF).otherwise(0)
    close = (one < two) & (F.bit_count(one.bitwiseXOR(two)) <= 2) & ((number == 0) | (F.getbit(one.bitwiseXOR(two), place) == 1))
    pairs = few.alias("one").join(few.alias("two"), (F.col("one.key") == F.col("two.key")) & close).select(one.alias("a"), two.alias("b"))

    crowded = shared.where(F.col("n") > crowd).select("fingerprint").distinct()
    signed = [(1 << i) - (1 << 64 if i == 63 else 0) for i in range(64)]
    bits = F.array(*(F.lit(x).cast("long") for x in signed))
    left_out = F.explode(F.flatten(F.transform(bits, lambda x: F.transform(F.filter(bits, lambda y: F.shiftrightunsigned(y, 1) >= F.shiftrightunsigned(x, 1)), lambda y: x.bitwiseOR(y)))))
    variants = crowded.select("fingerprint", left_out.alias("mask"))
    group = ["mask", F.col("fingerprint").bitwiseAND(F.bitwise_not("mask")).alias("rest")]
    met = variants.groupBy(*group).agg(F.min("fingerprint").alias("a"), F.collect_set("fingerprint").alias("all")).where("size(all) > 1")
    return pairs.unionByName(met.select("a", F.explode("all").alias("b")).where("a <> b"))


def near_duplicates(df: DataFrame, key: str, text: str, folder: str, shingle: int = 3, crowd: int = CROWD) -> DataFrame:
    """Each row's ``key``, ``fingerprint`` and ``component_id``.

    Texts whose fingerprints differ in at most two bits are linked; ``component_id`` is the
    smallest key that can be reached over such links, the row's own included. Equal texts meet
    as one fingerprint before anything is joined, so a large group of copies adds no pairs. Texts
    without a word share fingerprint 0 and are linked like others. Rows with a null key get the
    component of their text, null if no text in it has a key. Intermediate tables go below ``folder``.
    """
    prints = saved(fingerprints(df, key, text, shingle), f"{folder}/fingerprints")
    values = saved(prints.groupBy("fingerprint").agg(F.min(key).alias("least")), f"{folder}/values")
    roots = connected_components(near_links(values.select("fingerprint"), folder, crowd), folder)
    placed = values.join(roots, values["fingerprint"] == roots["node"], "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    placed = saved(placed, f"{folder}/placed")
    ids = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    places = saved(placed.join(ids, "root").select("fingerprint", "component_id"), f"{folder}/components")
    return prints.join(places, "fingerprint").select(key, "fingerprint", "component_id")
