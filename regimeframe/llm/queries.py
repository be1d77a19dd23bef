"""The operators applied to the whole tables of a folder of Parquet files."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeframe.llm.byte_pairs import decode_ids, encode_texts
from regimeframe.llm.conversation_trie import conversation_trie, end_digests
from regimeframe.llm.jaccard_join import similar_documents
from regimeframe.llm.languages import fit_language_model, label_languages
from regimeframe.llm.licenses import find_licenses
from regimeframe.llm.packing import pack_documents
from regimeframe.llm.personal_data import PATTERNS, find_personal_data, of_kind, span_texts
from regimeframe.llm.quality_model import fit_quality_model, score_quality
from regimeframe.llm.quality_rules import judge_quality
from regimeframe.llm.token_counts import with_token_counts
from regimeframe.llm.token_files import FILE_SCHEMA, read_token_files, write_token_files
from regimeframe.llm.top_products import top_products
from regimeframe.llm.vocabulary import vocabulary_file
from regimeframe.sources.tables import workspace


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def described_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Nodes of the prefix tree of conversations with a digest of the conversations that end at each."""
    trie = conversation_trie(turns, conversations)
    described = trie.nodes.join(end_digests(trie.ends), ["conv_id", "depth"], "left")
    return described.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def _held_out() -> Column:
    """Whether a document is kept from training, to measure models on it."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-identical documents: three-word runs, Jaccard similarity of 0.9 or more."""
    return similar_documents(_table(spark, folder, "documents"), words=3, percent=90)


def packed_sequences(spark: SparkSession, folder: str, vocabulary: str = "byte_bpe_50k.json") -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), vocabulary_file(vocabulary), capacity=2048, end_id=0)


def document_token_counts(spark: SparkSession, folder: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Bytes and tokens of each document, and which exceed a context of 4,096 tokens."""
    return with_token_counts(_table(spark, folder, "documents"), vocabulary_file(model), limit=4096)


def byte_pair_round_trip(spark: SparkSession, folder: str, vocabulary: str = "byte_bpe_50k.tiktoken") -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    ranks = vocabulary_file(vocabulary)
    decoded = decode_ids(encode_texts(_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_token_ids(spark: SparkSession, folder: str, vocabulary: str = "byte_bpe_50k.json") -> DataFrame:
    """Write all documents' token ids to compressed files and describe what is read back."""
    path = workspace(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), vocabulary_file(vocabulary), path, end_id=2)
    return read_token_files(spark.read.schema(FILE_SCHEMA).parquet(path), with_ids=False)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from the labelled documents that aren't held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = fit_quality_model(docs, labels.where(~_held_out()).select("doc_id", F.col("quality").alias("label")))
    scored = score_quality(docs, model)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language and language spans of each document, learned from those that aren't held out."""
    docs = _table(spark, folder, "documents")
    labelled = label_languages(docs, fit_language_model(docs.where(~_held_out())))
    return labelled.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "spans")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether the quality rules keep it."""
    return judge_quality(_table(spark, folder, "documents")).drop("row")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth embedding."""
    return top_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices found in each document."""
    return find_licenses(_table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: entities by pattern, and the terms that give them away."""
    found = find_personal_data(_table(spark, folder, "documents")).select("doc_id", "spans")
    counts = [F.size(of_kind(F.col("spans"), kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    digest = F.sha2(span_texts(of_kind(F.col("spans"), *PATTERNS)), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), span_texts(F.col("spans")).alias("spans"))
