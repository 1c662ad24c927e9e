"""The operators applied to whole landed tables, with production parameters.

Each function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlens.llm import bpe, counting, divergence, language, manifest, packing, quality, toxicity, vectors, warc
from tremorlens.llm.frames import stored, values, with_computed
from tremorlens.llm.vocabulary import BYTE_LEVEL_FILE, WORD_END_FILE, tokenizer_text
from tremorlens.session import run_dir
from tremorlens.sources.landed import read_table

MAX_TOKENS = 1024


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens."""
    return packing.pack(read_table(spark, root, "documents", ["doc_id", "text"]), tokenizer_text(spark, WORD_END_FILE))


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return bpe.round_trip_digests(docs, tokenizer_text(spark, BYTE_LEVEL_FILE)).drop("text")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over the limit of one context."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return counting.count_tokens(docs, tokenizer_text(spark, BYTE_LEVEL_FILE), limit=MAX_TOKENS).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def fold(folds: int) -> Column:
    """The fold of a document, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document; the network learns from two of three folds."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    model = language.fit_language(docs.where(~held_out))
    return language.predict_language(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document; the classifier learns labels from two of three folds."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    model = quality.fit_quality(docs.where(~held_out), read_table(spark, root, "labels", ["doc_id", "quality"]))
    return quality.score_quality(docs.withColumn("held_out", held_out), model).drop("text")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each document; the dictionaries come from four of five folds."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    held_out = F.coalesce(fold(5) == 0, F.lit(False))
    model = toxicity.fit_toxicity(docs, read_table(spark, root, "labels", ["doc_id", "toxic"]).where(~held_out))
    return toxicity.score_toxicity(docs.withColumn("held_out", held_out), model).drop("text")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, out of all others."""
    rows = read_table(spark, root, "embeddings", ["vec_id", "embedding"])
    return vectors.nearest_neighbours(rows, rows.where("vec_id % 50 = 0"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of one label with a cosine of at least 0.98, in groups of which one vector stays."""
    return vectors.near_duplicate_vectors(read_table(spark, root, "embeddings", ["vec_id", "embedding", "label"]))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which terms."""
    return divergence.source_divergence(read_table(spark, root, "documents", ["text", "lang", "source"]))


def verified_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Merkle manifest of the documents, and which of them still match it after line breaks were lost.

    Documents whose id has an even checksum are checked without their line breaks.
    """
    docs = read_table(spark, root, "documents", ["doc_id", "source", "lang", "n_chars", "text"])
    damaged = F.when(fold(2) == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    columns = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select("doc_id", "source", manifest.row_digest(*columns, "text").alias("leaf"), manifest.row_digest(*columns, damaged).alias("found"))
    proven = with_computed(manifest.merkle_manifest(leaves), "proof_sha256 string, folded_root string", _folded)
    return proven.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def _folded(batch: pa.RecordBatch) -> list:
    pairs = [(manifest.digest_of(proof), manifest.fold(found, proof)) for found, proof in zip(values(batch, "found"), values(batch, "proof"))]
    return [pa.array(c, pa.string()) for c in zip(*pairs)]


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to web archives and read back, with its payload's digest and what it revisits."""
    folder = run_dir(spark, "web-archives")
    warc.write_archives(read_table(spark, root, "pages", ["page_id", "url", "html"]), folder)
    pages = stored(warc.read_archives(spark, folder, payloads=False), "archived-pages")
    names = [F.col(c).cast("bigint").alias(n) for c, n in (("page", "page_id"), ("refers_to", "refers_to"))]
    return warc.with_referred(pages).select(names[0], "payload_bytes", "payload_digest", "record_type", names[1], "intact")
