"""From raw documents to token ids: language, quality, near-duplicates, mixing, encoding.

Each stage takes the documents that the one before has kept, written as Parquet in between. All
stages work on whole texts and, but for the last, return the columns of the documents table; other
columns are left behind. Every row is a document, also one without a ``doc_id`` or with one that
another row has too.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import language, mixing, piece_bpe, repetition, simhash
from shoplake.llm.common import saved
from shoplake.session import run_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Probability below which a document's language counts as unknown.
SURE = 0.4


def identify_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without a letter or in no language that the model knows well; fill in missing languages.

    The model is learnt from the documents whose language is given. If none is, there is nothing to
    tell languages by, and only documents without a letter go.
    """
    docs = docs.select(COLUMNS)
    model = language.train_language_model(docs, "doc_id", "text", "lang")
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.predict_language(docs, COLUMNS, "text", model)
    kept = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= SURE))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves too much."""
    return repetition.judge_repetition(docs, COLUMNS, "text").where("kept").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id, one without an id only if none has any.

    Of rows that share that id, the text's hash decides; rows equal in every column are one.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*COLUMNS).alias("content"))
    docs = docs.select(*COLUMNS, row.alias("row"))
    groups = simhash.near_duplicates(docs, "row", "text", run_folder(spark, "simhash"))
    first = groups.where("row = component_id").select("row")
    return docs.join(first, "row", "left_semi").dropDuplicates(["row"]).select(COLUMNS)


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or drop documents so that every source reaches its target size; rows equal in every column share one decision."""
    docs = docs.select(*COLUMNS, F.xxhash64(*COLUMNS).alias("content"))
    mixed = mixing.mix_sources(docs, "content", "text", "source", run_folder(spark, "mix"))
    copies = mixed.groupBy("content").agg(F.max("copies").alias("copies")).where("copies > 0")
    taken = docs.join(copies, "content")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode every document: ``doc_id`` and ``ids``, from which decoding gives the exact text."""
    return piece_bpe.encode_texts(docs, "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("mix", mix_to_targets),
    ("encode", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table and return the encoded documents."""
    folder = run_folder(spark, "pipeline")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), f"{folder}/{name}")
    return docs
