"""Documents that share most of their word n-grams, found through an order of the n-grams.

Put the n-grams of two alike documents into any one order for the whole corpus: the first few of
each document, its prefix, then have one in common. The order here puts n-grams that are rare in the
corpus first. Pairs found in this way are sifted by sketches: a sketch tells for each of a few bits whether an odd
number of a document's n-grams falls on it. Two documents differ in at least as many n-grams as their
sketches do in bits, so most unlike pairs are told apart without their n-grams. What is left is compared n-gram by n-gram.

How rare an n-gram is, is first told by counters of a fixed number, which many n-grams share. The larger
the corpus, the less they tell. So the prefixes are looked over: n-grams that turn out to be in many of
them go behind all others in every order, and the texts concerned get new prefixes.

Where more than ``CROWD`` documents share a prefix n-gram, their pairs are not formed. All of them
are compared with one, the pivot, instead. Two documents like the pivot are linked through it. Of
any other alike pair one differs from the pivot by more than the limit, so the two have to differ
from it in part by the same n-grams; these are ordered and looked up in the same way, and so on. They even share more than
about half of what the less edited one of them differs by, which leaves few n-grams to look up. A large group of edited copies
thus adds rows in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.common import as_bytes, batches_bounded, maxima, saved, shuffles_dropped, words
from shoplake.llm.components import connected_components

CROWD = 16
#: The same among edited copies of one text, where another pivot separates less.
CROWD_OF_EDITS = 256
#: How often crowded n-grams are replaced before all pairs left are formed.
PASSES = 6
#: Bits of an n-gram's hash that tell which counter it belongs to.
COUNTER_BITS = 20
#: Bits of a hash that tell its place among those noted, such as the n-grams found to be in many prefixes.
PLACE_BITS = 24
#: Slices of the counters that are added up each by itself.
SLICES = 64
#: How often the prefixes are looked over.
LOOKS = 2
_FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def _mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers, another for each seed."""
    x = values + np.uint64(seed * int(_FACTORS[1]) & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(32))) * _FACTORS[3]
    x = (x ^ (x >> np.uint64(29))) * _FACTORS[0]
    return x ^ (x >> np.uint64(32))


def ngram_set(text: bytes, size: int = 4) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct n-grams of the lower-cased text's words; of all words as one if they are fewer."""
    found = words(text.lower())
    if len(found) < size:
        return np.array([xxhash.xxh64_intdigest(b" ".join(found))] if found else [], dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), dtype=np.uint64, count=len(found))
    n = len(hashes) - size + 1
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total = (total ^ (total >> np.uint64(31))) * _FACTORS[2] + hashes[i : i + n]
    return np.unique(_mixed(total))


def common_share(texts: DataFrame, size: int) -> np.ndarray:
    """How common the n-grams of each counter are, as the power of two below the number of documents that hold them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(1 << COUNTER_BITS, dtype=np.uint32)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                np.add.at(held, ngram_set(text, size) >> np.uint64(64 - COUNTER_BITS), 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array([x.tobytes() for x in np.split(held, SLICES)], pa.binary())], ["slice", "held"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            for i, held in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[i] = total.get(i, np.uint64(0)) + np.frombuffer(held, dtype=np.uint32)
        share = [np.log2(np.maximum(x, 1)).astype(np.uint8).tobytes() for x in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(share, pa.binary())], ["slice", "share"])

    # Each task counts for itself; a slice of all their counters is added up in one place.
    counted = texts.select("text").mapInArrow(count, "slice int, held binary")
    added = dict(counted.repartition("slice").mapInArrow(add, "slice int, share binary").collect())
    none = bytes((1 << COUNTER_BITS) // SLICES)
    return np.frombuffer(b"".join(added.get(i, none) for i in range(SLICES)), dtype=np.uint8)


def _bits(noted: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The bit at the place of each hash, 0 or 1."""
    place = (hashes >> np.uint64(64 - PLACE_BITS)).astype(np.int64)
    return (noted[place >> 3] >> (place & 7).astype(np.uint8)) & np.uint8(1)


def noted_places(hashes: DataFrame) -> np.ndarray:
    """One bit for each place of ``PLACE_BITS`` bits: whether one of the 64-bit hashes, the only column, is there."""
    place = F.shiftrightunsigned(hashes.columns[0], 64 - PLACE_BITS)
    blocks = hashes.select(F.shiftright(place, 15).alias("block"), place.bitwiseAND((1 << 15) - 1).alias("bit"))
    noted = np.zeros(1 << PLACE_BITS - 3, dtype=np.uint8)
    for block, bits in blocks.groupBy("block").agg(F.bitmap_construct_agg("bit")).collect():
        noted[block << 12 : block + 1 << 12] = np.frombuffer(bits, dtype=np.uint8)
    return noted


def _place(column: str) -> tuple[Column, Column]:
    """The place of a 64-bit hash, as the number of a block of 64 places and the place within it."""
    place = F.shiftrightunsigned(column, 64 - PLACE_BITS)
    return F.shiftright(place, 6), place.bitwiseAND(63).cast("int")


def noted_blocks(hashes: DataFrame) -> DataFrame:
    """The places of 64-bit hashes, the only column, as ``block`` and its ``places``, a bit for each; few rows for any number of hashes."""
    block, place = _place(hashes.columns[0])
    places = hashes.select(block.alias("block"), place.alias("place"))
    return places.groupBy("block").agg(F.expr("bit_or(shiftleft(1L, place))").alias("places"))


def at_noted(rows: DataFrame, noted: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose ``mark`` is at a noted place, or all others for "left_anti". The rows stay where they are."""
    block, place = _place("mark")
    return rows.join(F.broadcast(noted), (block == F.col("block")) & (F.getbit("places", place) == 1), how)


@dataclass(frozen=True)
class Commonness:
    """What is known of how common n-grams are: ``share`` by counter, and one bit each for those found to be ``frequent``."""

    share: np.ndarray
    frequent: np.ndarray

    def of(self, ngrams: np.ndarray) -> np.ndarray:
        """A number below 128 for each n-gram, larger for more common ones."""
        return self.share[(ngrams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)] | (_bits(self.frequent, ngrams) << np.uint8(6))


def frequent_ngrams(prints: DataFrame, crowd: int) -> np.ndarray:
    """The places of n-grams that are in more than ``crowd`` prefixes.

    Others at the same place count as frequent too, which changes their order and nothing else.
    """
    held = prints.select(F.explode("ngram").alias("ngram")).groupBy("ngram").agg(F.count("*").alias("held"))
    return noted_places(held.where(F.col("held") > crowd).select("ngram"))


def _ranks(ngrams: np.ndarray, common: Commonness) -> np.ndarray:
    """Places of n-grams in the order: by how common they are, then by a hash."""
    return (common.of(ngrams).astype(np.uint64) << np.uint64(56)) | (_mixed(ngrams, 1) >> np.uint64(8))


def _first(ngrams: np.ndarray, ranks: np.ndarray, n: int) -> np.ndarray:
    return ngrams[np.argpartition(ranks, n - 1)[:n]] if n < len(ngrams) else ngrams


def prefix(ngrams: np.ndarray, common: Commonness, percent: int) -> np.ndarray:
    """The first n-grams of a set, as many as have to hold one that an alike set's first ones hold too."""
    n = len(ngrams)
    return _first(ngrams, _ranks(ngrams, common), n - (percent * n + 99) // 100 + 1) if n else ngrams


def sketch(ngrams: np.ndarray) -> bytes:
    """One bit or more for each n-gram, a power of two in all: whether an odd number of n-grams falls on it."""
    bits = max(64, 1 << (len(ngrams) - 1).bit_length()) if len(ngrams) else 64
    held = np.bincount((ngrams & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((held & 1).astype(np.uint8), bitorder="little").tobytes()


def least_apart(a: bytes, b: bytes) -> int:
    """In how many n-grams the sets of two sketches differ at least."""
    x, y = int.from_bytes(a, "little"), int.from_bytes(b, "little")
    size, other = 8 * len(a), 8 * len(b)
    while size > other:  # fold the larger one to the size of the other
        size //= 2
        x = (x >> size) ^ (x & (1 << size) - 1)
    while other > size:
        other //= 2
        y = (y >> other) ^ (y & (1 << other) - 1)
    return (x ^ y).bit_count()


def _longs(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    bounds = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(values) if values else np.zeros(0, dtype=np.int64)))


def _kind(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def _prints(texts: DataFrame, common, size: int, percent: int) -> DataFrame:
    """``key``, ``mark`` (hash of the text), ``n``, ``set`` (hash of the n-gram set), its prefix (``ngram``) and its ``sketch``."""
    names = ["key", "mark", "n", "set", "ngram", "sketch"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, ids, first, sketches = [], [], [], []
            for text in batch.column(2).to_pylist():
                ngrams = ngram_set(text, size)
                n.append(len(ngrams))
                ids.append(xxhash.xxh64_intdigest(ngrams.tobytes()))
                first.append(_longs(prefix(ngrams, common.value, percent)))
                sketches.append(sketch(ngrams))
            columns = [pa.array(n, pa.int64()), pa.array(_longs(np.array(ids, dtype=np.uint64))), _lists(first), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names)

    return texts.mapInArrow(run, f"key {_kind(texts, 'key')}, mark long, n long, set long, ngram array<long>, sketch binary")


def _concerned(prints: DataFrame, frequent: Broadcast) -> DataFrame:
    """``mark`` of the texts whose prefix holds an n-gram noted in ``frequent``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = batch.column(1).offsets.to_numpy()
            hit = _bits(frequent.value, batch.column(1).flatten().to_numpy().view(np.uint64))
            yield batch.select(["mark"]).filter(pa.array(maxima(hit, bounds - bounds[0], 0) > 0))

    return prints.select("mark", "ngram").mapInArrow(run, "mark long")


def rarer_prefixes(texts: DataFrame, prints: DataFrame, common: Broadcast, folder: str, size: int, percent: int, crowd: int) -> tuple[DataFrame, Broadcast]:
    """``prints`` with n-grams that many prefixes hold moved out of them as far as rarer ones are there, and the new order.

    A text without such an n-gram in its prefix keeps it: what goes behind was not part of it. The places of
    the other texts' marks are noted, so that neither texts nor prefixes move; a text that is at such a place by
    chance gets the prefix that it had.
    """
    share = texts.sparkSession.sparkContext.broadcast
    for look in range(LOOKS):
        new = frequent_ngrams(prints, crowd) & ~common.value.frequent
        if not new.any():
            break
        common = share(Commonness(common.value.share, common.value.frequent | new))
        again = saved(noted_blocks(_concerned(prints, share(new))), f"{folder}/again-{look}")
        renewed = saved(_prints(at_noted(texts, again), common, size, percent), f"{folder}/prints-{look}")
        prints = at_noted(prints, again, "left_anti").unionByName(renewed)
    return prints, common


def _whole_sets(texts: DataFrame, one: DataFrame, size: int, folder: str) -> DataFrame:
    """``set`` and its ``ngrams``, read again from one text of each set: the one named in ``one`` (``set``, ``own``, ``own_mark``).

    ``paired`` and ``crowded`` of ``one`` tell what a set is compared with; they are passed on.
    """
    one = saved(one, f"{folder}/wanted")
    texts = at_noted(texts, noted_blocks(one.select("own_mark")))  # others need not move

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [ngram_set(text, size).tobytes() for text in batch.column(1).to_pylist()]
            columns = [batch.column(0), pa.array(whole, pa.binary()), batch.column(2), batch.column(3)]
            yield pa.RecordBatch.from_arrays(columns, ["set", "ngrams", "paired", "crowded"])

    found = texts.join(one, (F.col("mark") == F.col("own_mark")) & F.col("key").eqNullSafe(F.col("own"))).select("set", "text", "paired", "crowded")
    sets = saved(found.mapInArrow(run, "set long, ngrams binary, paired boolean, crowded boolean"), f"{folder}/sets")
    # Only a row that is there twice, key and text, gives a set twice.
    return sets if sets.count() == one.count() else saved(sets.dropDuplicates(["set"]), f"{folder}/sets-once")


def _once(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """What is in only one of two sorted sets."""
    both = np.sort(np.concatenate((a, b)), kind="stable")
    new = np.concatenate(([True], both[1:] != both[:-1], [True]))
    return both[new[1:] & new[:-1]]


def _alike(a: int, b: int, apart: int, percent: int) -> bool:
    """Whether sets of ``a`` and ``b`` n-grams that differ in ``apart`` share enough of them."""
    shared, whole = (a + b - apart) // 2, (a + b + apart) // 2
    return 100 * shared >= percent * whole


def _with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """Pairs ``a``, ``b`` with a column of both sets."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("set").alias(side), F.col(column).alias(f"{side}_{column}")), side)
    return pairs


def sifted_pairs(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` that may be alike by the sketches of their sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(*(batch.column(i).to_pylist() for i in range(2, 6)))
            near = [(100 + percent) * least_apart(a, b) <= (100 - percent) * (n + m) for a, b, n, m in sides]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    for side in "ab":
        pairs = pairs.join(sketches.select(F.col("set").alias(side), F.col("sketch").alias(f"{side}_sketch"), F.col("n").alias(f"{side}_n")), side)
    return pairs.select("a", "b", "a_sketch", "b_sketch", "a_n", "b_n").mapInArrow(run, "a long, b long")


def alike_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose sets share enough n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for sides in zip(*(batch.column(i).to_pylist() for i in (2, 3))):
                a, b = (np.frombuffer(s, dtype=np.uint64) for s in sides)
                alike.append(_alike(len(a), len(b), len(_once(a, b)), percent))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return _with_both(pairs, sets, "ngrams").select("a", "b", "a_ngrams", "b_ngrams").mapInArrow(run, "a long, b long")


def around_pivots(pairs: DataFrame, sets: DataFrame, common, percent: int, step: int) -> DataFrame:
    """Sets ``a`` compared with their pivots ``b``: ``alike``, and the n-grams to look up next (``ngram``, ``more``) with what goes with them.

    ``line`` stands for all pivots that a set has been compared with on its way, and ``ngram`` for an
    n-gram within a line. ``apart`` is the number of n-grams that only one of the two has.

    Of an alike pair that is not linked through the pivot, one set at least is unlike the pivot. So the other one
    shares with it more than about half of what it differs by itself, and ``ngram`` holds enough to meet there. Only a set unlike
    the pivot has ``more``, to meet sets that are like it.
    """
    names = ["a", "b", "n", "line", "open", "alike", "apart", "ngram", "more"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = _mixed(batch.column(3).to_numpy().view(np.uint64) ^ _mixed(batch.column(1).to_numpy().view(np.uint64)))
            alike, sizes, following, more = [], [], [], []
            for line, *sides in zip(lines, *(batch.column(i).to_pylist() for i in (5, 6))):
                a, b = (np.frombuffer(s, dtype=np.uint64) for s in sides)
                apart = _once(a, b)
                alike.append(_alike(len(a), len(b), len(apart), percent))
                sizes.append(len(apart))
                known = b[np.minimum(np.searchsorted(b, apart), len(b) - 1)] == apart
                ranks = (_ranks(apart, common.value) >> np.uint64(1)) | (known.astype(np.uint64) << np.uint64(63))
                ordered = _longs(_mixed(apart[np.argsort(ranks)] ^ line))
                # A partner of which one of the two is unlike the pivot shares more than this half.
                half = ((100 + percent) * len(apart) + (100 - percent) * (len(b) - len(a))) // (2 * (100 + percent))
                n = len(apart) - half
                following.append(ordered[:n])
                more.append(ordered[n : 0 if alike[-1] else (100 - percent) * len(a) // percent + 1])
            still = batch.column(4).to_numpy() | np.where(np.array(alike, dtype=bool), 0, 1 << step)
            columns = [pa.array(_longs(lines)), pa.array(still), pa.array(alike, pa.bool_()), pa.array(sizes, pa.int64()), _lists(following), _lists(more)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], names)

    source = _with_both(pairs, sets, "ngrams").select("a", "b", "n", "line", "open", "a_ngrams", "b_ngrams")
    return source.mapInArrow(run, "a long, b long, n long, line long, open long, alike boolean, apart long, ngram array<long>, more array<long>")


def shared_ngrams(prints: DataFrame) -> DataFrame:
    """``ngram`` and ``set`` of each prefix n-gram that several sets share, once. Copies are one set."""
    # Next to each other in order, sets are compared with their neighbours only: no n-gram is too common for that.
    order = Window.partitionBy("ngram").orderBy("set")
    index = prints.select(F.explode("ngram").alias("ngram"), "set")
    near = index.select("ngram", "set", F.lag("set").over(order).alias("before"), F.lead("set").over(order).alias("after"))
    return near.where("before <> set or after <> set").select("ngram", "set").distinct()


def alike_links(texts: DataFrame, prints: DataFrame, common, folder: str, size: int, percent: int, crowd: int) -> DataFrame:
    """Pairs ``a``, ``b`` of sets that connect all those alike.

    Each pass settles the n-grams that few sets share, and compares the sets of crowded ones with a
    pivot. Bit i of ``open`` says that a set is not linked to its pivot of pass i. Two sets without
    that bit are linked through the pivot, so a pair is of interest only if every bit is set in one
    of the two. Two sets that are both unlike the last pivot meet in an n-gram that is ``main`` for both.
    The last of ``PASSES`` passes forms all pairs that are left.
    """
    index = saved(shared_ngrams(prints), f"{folder}/index")
    weights = index.groupBy("set").agg(F.count("*").alias("weight"))  # the origin of many copies shares most
    own = F.min(F.struct("key", "mark", "n", "sketch")).alias("row")
    one = prints.select("set", "key", "mark", "n", "sketch").join(weights, "set").groupBy("set", "weight").agg(own)
    one = saved(one.select("set", "weight", F.col("row.key").alias("own"), F.col("row.mark").alias("own_mark"), "row.n", "row.sketch"), f"{folder}/firsts")

    zero = F.lit(0).cast("long")
    index = index.join(one.select("set", "n", "weight"), "set").select("ngram", "set", "n", zero.alias("line"), zero.alias("open"), "weight", F.lit(True).alias("main"))
    links = sets = None
    for step in range(PASSES):
        every = (1 << step) - 1
        linked = F.col("open").bitwiseAND((1 << step) >> 1) == 0  # to the last pivot
        lively = (F.col("open") > 0) | F.lit(step == 0)
        counts = [F.count("*").alias("members"), F.count_if("main").alias("mains"), F.count_if(linked).alias("linked"), F.count_if(lively).alias("lively"), F.count_if(lively & F.col("main")).alias("lively_mains")]
        met = index.groupBy("ngram").agg(*counts, F.bit_or("open").alias("any"), F.max(F.struct("weight", "set"))["set"].alias("pivot"))
        limit = crowd if step == 0 else CROWD_OF_EDITS if step < PASSES - 1 else (1 << 62)
        mixed = F.col("linked") > 0
        met = met.where(F.when(mixed, F.col("members") > 1).otherwise(F.col("mains") > 1) & (F.col("any") == every))
        met = met.select("ngram", "pivot", mixed.alias("mixed"), (F.when(mixed, F.col("lively")).otherwise(F.col("lively_mains")) > limit).alias("crowded"))
        shared = saved(index.join(met, "ngram").where("main or mixed").withColumn("linked", linked), f"{folder}/shared-{step}")
        few = shared.where("not crowded")
        x, y = few.alias("x"), few.alias("y")
        close = (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")) & (F.col("x.open").bitwiseOR(F.col("y.open")) == every)
        if step:  # both weights tell how far the sets are from the same pivot
            close &= (100 + percent) * F.abs(F.col("x.weight") - F.col("y.weight")) <= (100 - percent) * (F.col("x.n") + F.col("y.n"))
            close &= F.expr("x.linked or y.linked or (x.main and y.main)")
        partners = (F.col("x.ngram") == F.col("y.ngram")) & (F.col("x.set") < F.col("y.set")) & close
        pairs = x.join(y, partners).select(F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct()
        pairs = saved(sifted_pairs(pairs, one, percent), f"{folder}/pairs-{step}")
        around = shared.where("crowded and set <> pivot").select(F.col("set").alias("a"), F.col("pivot").alias("b"), "n", "line", "open").distinct()
        if sets is None:  # later passes meet no other sets
            uses = pairs.select(F.explode(F.array("a", "b")).alias("set"), F.lit(True).alias("paired"))
            uses = uses.unionByName(shared.where("crowded").select("set", F.lit(False).alias("paired")))
            wanted = uses.groupBy("set").agg(F.bool_or("paired").alias("paired"), F.bool_or(~F.col("paired")).alias("crowded"))
            sets = _whole_sets(texts, one.select("set", "own", "own_mark").join(wanted, "set"), size, folder)
        # Each comparison moves only the sets that take part in it.
        found = saved(alike_pairs(pairs, sets.where("crowded" if step else "paired"), percent), f"{folder}/links-{step}")
        links = found if links is None else links.unionByName(found)
        compared = saved(around_pivots(around, sets.where("crowded"), common, percent, step), f"{folder}/compared-{step}")
        if compared.isEmpty():
            break
        links = links.unionByName(compared.where("alike").select("a", "b"))
        # From now on the set least edited is the likeliest origin of those that share an edit.
        rest = [F.col("a").alias("set"), "n", "line", "open", (-F.col("apart")).alias("weight")]
        index = compared.select(F.explode("ngram").alias("ngram"), *rest, F.lit(True).alias("main"))
        index = index.unionByName(compared.select(F.explode("more").alias("ngram"), *rest, F.lit(False).alias("main")))
    return links


def ngram_groups(df: DataFrame, key: str, text: str, folder: str, size: int = 4, percent: int = 85, crowd: int = CROWD) -> DataFrame:
    """Each row's ``key``, ``n_shingles`` (distinct n-grams) and ``component_id``.

    Two texts are linked if they share at least ``percent`` of their n-grams of ``size`` words together;
    ``component_id`` is the smallest key reachable over links, the row's own included. A text with fewer
    words is one n-gram. Texts without a word, null ones too, are linked with nothing. Equal sets
    count as one, so copies add no pairs. Rows with a null key get the component of their text, null if
    no text in it has a key. N-grams stand for themselves as 64-bit hashes. Intermediate tables go below ``folder``.
    """
    with shuffles_dropped(df.sparkSession), batches_bounded(df.sparkSession):
        texts = df.select(F.col(key).alias("key"), as_bytes(text).alias("text")).select("key", F.xxhash64("text").alias("mark"), "text")
        known = Commonness(common_share(texts, size), np.zeros(1 << PLACE_BITS - 3, dtype=np.uint8))
        common = df.sparkSession.sparkContext.broadcast(known)
        prints = saved(_prints(texts, common, size, percent), f"{folder}/prints")
        rarer, common = rarer_prefixes(texts, prints, common, folder, size, percent, crowd)
        links = alike_links(texts, rarer, common, folder, size, percent, crowd)
        roots = connected_components(links, f"{folder}/components")

        values = saved(prints.where("n > 0").groupBy("set").agg(F.min("key").alias("least")), f"{folder}/values")
        placed = saved(values.join(roots, values["set"] == roots["node"], "left").select("set", "least", F.coalesce("root", "set").alias("root")), f"{folder}/placed")
        ids = placed.groupBy("root").agg(F.min("least").alias("component_id"))
        places = saved(placed.join(ids, "root").select("set", "component_id"), f"{folder}/places")
    empty = prints.where("n = 0").select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.col("key").alias("component_id"))
    return prints.where("n > 0").join(places, "set").select(F.col("key").alias(key), F.col("n").alias("n_shingles"), "component_id").unionByName(empty)
