"""Mixing sources to target token counts by entropy balancing.

Every document gets a rate, its expected number of copies. Of all rates that give each source
its target, the ones closest to one copy each (in relative entropy, at most ``MOST`` copies) are
exponential in the document's size: ``min(MOST, exp(tilt * size))``, with one tilt per source.
The tilts solve a convex dual problem, one unknown per source. Newton steps solve it for all
sources at once: each step is an aggregation over the table of sizes. Rates then become copies
by systematic rounding along the sizes, which keeps each source within one document of its target.

Everything here is DataFrame operations; the driver sees one number per step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.common import saved

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2
PRECISION = 1e-6
STEPS = 40
#: Rates are rounded to this many parts of a copy, so that their running sums are exact.
PARTS = 1 << 24


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    spaced = F.translate(F.col(text), "\t\n\u000b\f\r", "     ")
    return F.coalesce(F.size(F.filter(F.split(spaced, " +"), lambda w: w != "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of each source.

    Sources in code point order, null last, take the weights in turn and share ``share`` of all
    sizes. No target exceeds ``MOST`` times its source; what a source cannot take is shared again
    by weight. Sorted by capacity for a unit of weight, the sources that are full come first, so
    running sums give the result without repeating the sharing. The windows see one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    ranked = sources.withColumn("weight", weight).withColumn("most", MOST * F.col("source_size"))
    along = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    here, everywhere = along.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = share * F.sum("source_size").over(everywhere) - F.coalesce(F.sum("most").over(here), F.lit(0))
    level = left / (F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(here), F.lit(0)))
    ranked = ranked.withColumn("level", level).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(everywhere)
    target = F.when(F.col("full"), F.col("most").cast("double")).otherwise(F.least(F.col("most").cast("double"), common * F.col("weight")))
    return ranked.select("source", "source_size", target.alias("target"))


def _rate(tilt: str, size: Column) -> Column:
    return F.least(F.lit(float(MOST)), F.exp(F.least(F.lit(50.0), F.col(tilt) * size)))


def balance(sizes: DataFrame, targets: DataFrame, folder: str) -> DataFrame:
    """The tilt of each source: ``targets`` with ``scale`` and ``tilt`` (the rate is ``min(MOST, exp(tilt * size / scale))``).

    Newton steps on the dual, kept within bounds that each step narrows; a step that leaves them
    halves the interval instead. Stops once every source is within ``PRECISION`` of its target.
    """
    # Documents of one source and size share a rate: the steps need one row for them.
    counted = saved(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), f"{folder}/counted")
    scales = counted.groupBy("source").agg((F.sum(F.col("n") * F.col("size") * F.col("size")) / F.sum(F.col("n") * F.col("size"))).alias("scale"), F.min("size").alias("least"))
    state = targets.join(scales, targets["source"].eqNullSafe(scales["source"]), "left").select(targets["*"], "scale", "least")
    # At the upper bound every document reaches MOST copies; at the lower one next to nothing is left.
    upper = F.log(F.lit(MOST + 0.0)) * F.col("scale") / F.col("least")
    state = state.select("source", "source_size", "target", "scale", (-60 * F.col("scale") / F.col("least")).alias("low"), upper.alias("high"))
    full = F.col("target") >= MOST * F.col("source_size")
    state = state.withColumn("tilt", F.when(full, F.col("high")).otherwise(F.lit(0.0))).withColumn("off", F.when(full, 0.0).otherwise(1.0))
    state = saved(state, f"{folder}/tilt-0")
    for step in range(1, STEPS + 1):
        rows = counted.join(state, counted["source"].eqNullSafe(state["source"])).select(state["source"], "size", "n", "tilt", (F.col("size") / F.col("scale")).alias("x"))
        rate = _rate("tilt", F.col("x"))
        words = F.col("n") * F.col("size") * rate
        slope = F.when(rate < MOST, words * F.col("x")).otherwise(0.0)
        taken = rows.groupBy("source").agg(F.sum(words).alias("taken"), F.sum(slope).alias("slope"))
        now = state.join(taken, state["source"].eqNullSafe(taken["source"]), "left").select(state["*"], "taken", "slope")
        over = F.col("taken") > F.col("target")
        now = now.withColumn("low", F.when(over, F.col("low")).otherwise(F.col("tilt"))).withColumn("high", F.when(over, F.col("tilt")).otherwise(F.col("high")))
        newton = F.col("tilt") + F.try_divide(F.col("target") - F.col("taken"), F.col("slope"))
        inside = newton.isNotNull() & (newton > F.col("low")) & (newton < F.col("high"))
        off = F.coalesce(F.abs(F.col("taken") - F.col("target")) / F.greatest(F.col("target"), F.lit(1.0)), F.lit(0.0))
        done = (off <= PRECISION) | (F.col("off") == 0)
        tilt = F.when(done, F.col("tilt")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        state = saved(now.select("source", "source_size", "target", "scale", "low", "high", tilt.alias("tilt"), F.when(done, 0.0).otherwise(off).alias("off")), f"{folder}/tilt-{step}")
        if not state.where("off > 0").limit(1).count():
            break
    return state


def _running_sum(line: DataFrame, value: Column, path: str) -> DataFrame:
    """``line`` with ``end``: the sum of ``value`` over the rows of the same source up to each row.

    The line is cut into ranges of rows, however sources and sizes are spread. One row per range
    and source says where the sums of a range begin.
    """
    line = line.withColumn("value", value)
    parts = line.groupBy("source", "part").agg(F.sum("value").alias("sum"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = saved(parts.select("source", "part", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("begin")), path)
    placed = line.join(begins, (line["part"] == begins["part"]) & line["source"].eqNullSafe(begins["source"])).select(line["*"], "begin")
    within = F.sum("value").over(Window.partitionBy("part", "source").orderBy("place"))
    return placed.withColumn("end", F.col("begin") + within).drop("begin")


def mix_sources(df: DataFrame, key: str, text: str, source: str, folder: str, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """How often the mix takes each row: ``key``, ``size``, ``source_size``, ``target`` and ``copies`` (0 to ``MOST``).

    Documents of one source lie along a line by size, ties by a hash of the key, each as long as
    its rate; a copy is taken at every whole number. So copies follow rates closely among documents
    of like size, and a rerun takes the same ones. What a source then lacks or has too much, less
    than its largest document, is made up with its smallest documents. A null source is a source of
    its own; rows without a word add nothing. Rows that repeat a key are taken one by one.
    """
    sizes = saved(df.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"), word_count(text).alias("size")), f"{folder}/sizes")
    tilts = balance(sizes, saved(source_targets(sizes, weights, share), f"{folder}/targets"), folder)
    rate = F.coalesce(_rate("tilt", F.col("size") / F.col("scale")), F.lit(1.0))
    rated = sizes.join(tilts, sizes["source"].eqNullSafe(tilts["source"])).select(sizes["*"], "source_size", "target", F.round(PARTS * rate).cast("long").alias("rate"))
    order = ["source", "size", "tie", "key"]
    line = rated.withColumn("tie", F.xxhash64("key")).repartitionByRange(*order).sortWithinPartitions(*order).drop("tie")
    line = saved(line.withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.shiftright("place", 33)), f"{folder}/line")
    copies = F.expr(f"(end + {PARTS // 2}) div {PARTS} - (end - rate + {PARTS // 2}) div {PARTS}")
    rounded = saved(_running_sum(line, F.col("rate"), f"{folder}/rates").withColumn("copies", copies).drop("end", "rate", "value"), f"{folder}/rounded")

    lacking = rounded.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("lack"))
    lacking = saved(lacking, f"{folder}/lacking")
    open_rows = rounded.join(lacking, rounded["source"].eqNullSafe(lacking["source"])).select(rounded["*"], "lack")
    can_change = F.when(F.col("lack") > 0, F.col("copies") < MOST).otherwise(F.col("copies") > 0) & (F.col("size") > 0)
    changed = _running_sum(open_rows, F.when(can_change, F.col("size")).otherwise(0), f"{folder}/changes")
    change = F.when((F.col("value") > 0) & (F.col("end") <= F.abs("lack")), F.signum("lack").cast("long")).otherwise(0)
    return changed.select(F.col("key").alias(key), "size", "source_size", "target", (F.col("copies") + change).alias("copies"))
