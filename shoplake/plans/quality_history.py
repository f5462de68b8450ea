"""The quality of each feed over time, from measures that are stored per batch and merge.

A batch is measured once, when it is new. What holds for all data so far comes from the stored
measures: counts add up, minima take the smaller, and sketches of distinct values unite. No earlier
batch is read again. Measuring a batch again replaces its measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from shoplake.session import run_folder
from shoplake.sources.feeds import read_feed
from shoplake.specs import EVENT_TYPE, PROCESS_TYPE, SPECS, STAMP, TableSpec

# Sketches of 2**14 registers: their standard error is below 1 %.
SKETCH_BITS = 14

MEASURES = (
    "column_name string, batch_rows bigint, present bigint, minimum double, distinct_values binary, "
    f"table_name string, {STAMP} string"
)


def _measures(field: StructField) -> Column:
    """What is measured of one column over the rows of a batch."""
    value = F.col(field.name)
    numeric = isinstance(field.dataType, NumericType)
    # Sketches leave out empty text, so every value goes in behind a letter. Adding zero makes -0.0 equal to 0.0.
    text = F.concat(F.lit("v"), (value + F.lit(0) if numeric else value).cast("string"))
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count(F.lit(1)).alias("batch_rows"),
        F.count(value).alias("present"),
        (F.min(value) if numeric else F.lit(None)).cast("double").alias("minimum"),
        F.hll_sketch_agg(text, F.lit(SKETCH_BITS)).alias("distinct_values"),
    )


def measure_batches(batches: DataFrame, spec: TableSpec, store: str) -> None:
    """Measure every column of some batches of a feed in one scan, and put the result in the place of earlier ones."""
    fields = [f for f in batches.schema.fields if f.name not in (EVENT_TYPE, PROCESS_TYPE, STAMP)]
    measured = batches.groupBy(STAMP).agg(F.array(*[_measures(f) for f in fields]).alias("columns"))
    (
        measured.select(F.inline("columns"), F.lit(spec.table).alias("table_name"), STAMP)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("table_name", STAMP)
        .parquet(store)
    )


def history(spark: SparkSession, store: str) -> DataFrame:
    """Per feed, batch and column: the batch's measures, and those of all batches up to it.

    The windows go over one row for each batch, whatever the size of the batches.
    """
    so_far = Window.partitionBy("table_name", "column_name").orderBy(STAMP).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("batch_rows").over(so_far)
    return spark.read.schema(MEASURES).parquet(store).select(
        "table_name",
        STAMP,
        "column_name",
        "batch_rows",
        (F.col("present") / F.col("batch_rows")).alias("batch_completeness"),
        total.alias("total_rows"),
        (F.sum("present").over(so_far) / total).alias("total_completeness"),
        F.min("minimum").over(so_far).alias("total_minimum"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_values").over(so_far)).alias("total_distinct"),
    )


def quality_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the batches of the three feeds; per batch and column, its quality and that of all data so far."""
    store = f"{run_folder(spark, 'quality-history')}/measures"
    for spec in SPECS.values():
        measure_batches(read_feed(spark, tables_dir, spec), spec, store)
    return history(spark, store)
