"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the input
directory, from which the ``documents`` (doc_id, text, lang, source, n_chars) and ``labels`` (doc_id, toxic) tables are
read. All stages except the last preserve their input columns, including extra columns with any name.
Every stage reads the full text of each document and returns an empty DataFrame for empty input.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import jobs
from runlens.llm.near_duplicates import drop_near_duplicates
from runlens.llm.packing import assemble_sequences, pack_pieces
from runlens.llm.quality import evaluate_quality, fit_language_references
from runlens.llm.support.columns import ColumnAliaser
from runlens.llm.support.scratch import Scratch
from runlens.llm.toxicity import score_toxicity
from runlens.session import new_workspace_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher.

    Null text is treated as empty, and duplicate rows are kept or dropped together.
    """
    aliaser = ColumnAliaser(docs, text="text")
    scored_df = score_toxicity(
        aliaser.rows, jobs.fit_corpus_toxicity_model(docs, sf_dir)
    )
    return aliaser.restore(scored_df.where(F.col("predicted") == 0))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or matches no language in the input."""
    aliaser = ColumnAliaser(docs, lang="lang", text="text")
    return aliaser.restore(
        evaluate_quality(aliaser.rows, fit_language_references(docs)).where("kept")
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each cluster of near duplicates, keeping the row with the smallest id (nulls last)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per passage sampled for the source mixture, with the id of its document.

    Texts with no words are never sampled.
    """
    aliaser = ColumnAliaser(jobs.build_source_mixture(docs).passages(), text="text")
    return aliaser.restore(
        aliaser.rows.withColumn(
            aliaser.alias_of("n_chars"), F.length("text").cast("bigint")
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the pieces of every input row with their token ids and positions in the packed sequences.

    Null text produces only the end token.
    """
    return jobs.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", keep_one_per_class),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return every piece with its token ids and sequence position."""
    return _apply(STAGES, spark, sf_dir)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline like ``run``, but concatenate the pieces of each sequence into one row."""
    pieces_df = jobs.tokenize_documents(_apply(STAGES[:-1], spark, sf_dir))
    return assemble_sequences(pack_pieces(pieces_df, jobs.SEQUENCE_TOKENS))


def _apply(
    stages: Sequence[tuple[str, Callable[..., DataFrame]]],
    spark: SparkSession,
    sf_dir: str,
) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet in the shared workspace for the next stage."""
    scratch = Scratch(new_workspace_path(spark, "corpus"))
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = scratch.store(stage(spark, docs, sf_dir))
    return docs
