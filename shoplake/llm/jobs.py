"""Jobs that apply the text operators to a corpus: each takes a session and the folder of its tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import clusters, language, lm, mixing, ngram_join, piece_bpe, repetition, simhash, token_files, toxicity, warc
from shoplake.llm.common import fold
from shoplake.session import run_folder


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page in WARC bundles and report each record as read back."""
    folder = run_folder(spark, "warc")
    index = warc.write_archives(_table(spark, tables, "pages"), "page_id", "url", "html", folder, "2026-01-01T00:00:00Z")
    return warc.read_archives(index, "page_id").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repetition_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Measure repetition in every document and say which ones to keep."""
    return repetition.judge_repetition(_table(spark, tables, "documents"), ["doc_id"], "text").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "covered_words", "longest_repeat"
    )


def token_id_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write every document's token ids to indexed binary files and report each document as read back by its key."""
    documents = _table(spark, tables, "documents")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.write_token_files(documents, "doc_id", "text", tokenizer, run_folder(spark, "token-files"))
    found = token_files.fetch_tokens(files, documents, "doc_id")
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document to byte-level BPE ids, decode them again, and report digests of both."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = piece_bpe.encode_texts(_table(spark, tables, "documents"), "doc_id", "text", ranks)
    ids = F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256")
    return piece_bpe.decode_ids(encoded, "ids", ranks).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids, F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are at most two bits apart, link by link."""
    found = simhash.near_duplicates(_table(spark, tables, "documents"), "doc_id", "text", run_folder(spark, "simhash"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Mix the sources of the corpus to their target sizes and report what each document adds."""
    mixed = mixing.mix_sources(_table(spark, tables, "documents"), "doc_id", "text", "source", run_folder(spark, "mix"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def text_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document with a language model learnt from four fifths of them."""
    learn = fold("doc_id", 5) != 1
    scored = lm.score_texts(_table(spark, tables, "documents"), "doc_id", "text", learn, run_folder(spark, "lm"))
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document for toxicity, learning from the labels of two thirds of them."""
    documents, labels = _table(spark, tables, "documents"), _table(spark, tables, "labels")
    model = toxicity.train_toxicity(documents, labels.where(fold("doc_id", 3) != 1), "doc_id", "text", "toxic")
    scored = toxicity.score_toxicity(documents, "doc_id", "text", model)
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of every document, learning from three quarters of them."""
    documents = _table(spark, tables, "documents")
    model = language.train_language_model(documents.where(fold("doc_id", 4) != 2), "doc_id", "text", "lang")
    found = language.predict_language(documents, ["doc_id"], "text", model)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Group all whole embeddings around 40 centroids and report each vector's cluster and how tight it is."""
    return clusters.cluster_vectors(_table(spark, tables, "embeddings"), "vec_id", "embedding", 64, run_folder(spark, "clusters"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents that share at least 85 % of their four-word shingles, link by link."""
    return ngram_join.ngram_groups(_table(spark, tables, "documents"), "doc_id", "text", run_folder(spark, "ngrams"))
