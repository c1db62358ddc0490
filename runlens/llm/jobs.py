"""Predefined jobs over a directory of corpus tables. Each job takes ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``pages`` (page_id, url,
html) and ``embeddings`` (vec_id, embedding), each a Parquet file or directory named ``<table>.parquet``.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import quality, warc
from runlens.llm.embedding_duplicates import find_embedding_duplicates
from runlens.llm.language_id import Vocabulary, identify_languages, train_language_model
from runlens.llm.mixing import Mixture
from runlens.llm.near_duplicates import cluster_near_duplicates
from runlens.llm.packing import pack_pieces
from runlens.llm.sharding import shuffle_into_shards, write_shards
from runlens.llm.support.workers import resolve_tokenizer_path
from runlens.llm.tokens import tokenize_into_pieces
from runlens.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from runlens.session import new_workspace_path

SEQUENCE_TOKENS, END_OF_DOCUMENT = 4096, 1
SHARDS, LENGTH_PREFIX_BYTES = 24, 8
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the holdout set: a third of the documents by id hash, plus those with a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))


def fit_corpus_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents outside the holdout set."""
    return train_toxicity_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").where(~held_out())
    )


def build_source_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture of 1.5 times the corpus word count, cycling source weights 5, 2, 1, capped at two epochs."""
    return Mixture(docs, SOURCE_WEIGHTS, MIX_VOLUME, MAX_EPOCHS)


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces of at most 4,096 token ids."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return tokenize_into_pieces(docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each piece a position in a 4,096-token sequence, replacing its token ids with their checksum."""
    pieces = tokenize_documents(docs, tokenizer_dir).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the same rows as ``build_packing_plan``, including each piece's token ``ids``."""
    return pack_pieces(
        tokenize_documents(docs, tokenizer_dir).withColumn("ids_crc32", F.crc32("ids")),
        SEQUENCE_TOKENS,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_toxicity(docs, fit_corpus_toxicity_model(docs, data_dir))
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents and return their packing plan."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules on each document, using language references fitted on the same corpus."""
    docs = read_table(spark, data_dir, "documents")
    evaluated_df = quality.evaluate_quality(docs, quality.fit_language_references(docs))
    return evaluated_df.select(
        "doc_id", *quality.COUNT_COLUMNS, *quality.VERDICT_COLUMNS
    )


def archived_records(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Add all pages to a content-addressed archive, then read it back and return each record's metadata."""
    archive = warc.ContentArchive(
        spark, archive_dir or new_workspace_path(spark, "archive")
    )
    archive.add_pages(read_table(spark, data_dir, "pages"), datetime.now(UTC))
    return archive.records().select(
        warc.extract_header_field("head", warc.PAGE_ID).cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        warc.base32_sha1("payload").alias("payload_digest"),
        warc.extract_header_field("head", "WARC-Type").alias("record_type"),
        warc.extract_header_field("head", warc.REFERS_TO_PAGE_ID)
        .cast("bigint")
        .alias("refers_to"),
        F.length("record").cast("bigint").alias("record_bytes"),
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to a connected component of near-duplicate embeddings."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def shard_slots(
    spark: SparkSession, data_dir: str, shards_dir: str | None = None
) -> DataFrame:
    """Shuffle all documents into 24 shards, then read them back and return each document's metadata.

    ``law`` is ``rows``, meaning that shards are balanced by row count. Adding a shard would redistribute rows
    across all shards, so ``grown_shard`` is null.
    """
    sharded_df = shuffle_into_shards(read_table(spark, data_dir, "documents"), SHARDS)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return write_shards(
        sharded_df, shards_dir or new_workspace_path(spark, "shards")
    ).select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + LENGTH_PREFIX_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the source mixture samples from each document."""
    return build_source_mixture(read_table(spark, data_dir, "documents")).usage()


def predicted_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = Vocabulary.from_rank_file(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    predictions_df = identify_languages(
        docs, train_language_model(docs.where(~held_out()), vocabulary)
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
