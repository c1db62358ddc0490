"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The lexicon used for the density features is learned from the labels, so it works for any language with labelled
data. Training features are computed out-of-fold: each example uses a lexicon that was fitted without its fold.
Otherwise target leakage would make the trees rely on the lexicon more than is justified on unseen texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.bag_minhash import Bags
from runlens.llm.support.arrays import to_list_array
from runlens.llm.support.columns import ColumnAliaser, pick, text_or_empty
from runlens.llm.support.scratch import Scratch
from runlens.llm.support.words import Words
from runlens.llm.support.workers import apply_text_udf, iter_chunk_slices
from runlens.llm.toxicity_features import Lexicon, Spellings, build_feature_matrix

_NUM_FOLDS = 5
_CALIBRATION_FOLD = 0
_MIN_CALIBRATION_EXAMPLES = 10
_EXAMPLES_PER_TASK = 20_000

# Thresholds for lexicon terms: the minimum toxic-to-clean frequency ratio, and each tier's log-likelihood ratio.
_MIN_RATE_RATIO = 8.0
_LIKELY_EVIDENCE, _CERTAIN_EVIDENCE = 5.0, 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. If either class had no examples, ``trees`` is None and all texts score ``base_rate``."""

    base_rate: float
    lexicon: Lexicon = Lexicon((), ())
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 50_000,
    trees: int = 16,
    id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train on the full texts of at most ``max_examples`` labelled ids, sampled by hash.

    The lexicon keeps the top ``max_terms`` terms by log-likelihood ratio. Duplicates and near-duplicates with the
    same label count once. Calibration uses a held-out fold, or all examples if that fold has fewer than ten of
    either class.

    Null ids and labels are skipped, and an id with conflicting labels counts as toxic. Null text is treated as
    empty. With no training examples, every score is 0. Other columns are ignored.
    """
    with Scratch.open(docs.sparkSession, "toxicity") as scratch:
        texts_df = pick(docs, id=id, text=text)
        labels_df = pick(labels, id=id, label=label)
        examples_df = scratch.store(
            _build_training_examples(texts_df, labels_df, max_examples)
        )
        class_counts = np.zeros((_NUM_FOLDS, 2), np.int64)
        for fold, class_id, count in (
            examples_df.groupBy("fold", "label").count().collect()
        ):
            class_counts[fold, class_id] = count
        base_rate = float(class_counts[:, 1].sum() / max(class_counts.sum(), 1))
        if base_rate in (0, 1):
            return ToxicityModel(base_rate)

        *out_of_fold_lexicons, full_lexicon = _fit_lexicons(
            examples_df, class_counts, max_terms
        )
        fold_dfs = (
            _with_features(examples_df.where(F.col("fold") == fold), lexicon)
            for fold, lexicon in enumerate(out_of_fold_lexicons)
        )
        features_df = scratch.store(
            reduce(DataFrame.union, fold_dfs).select("fold", "label", "features")
        )
        train_df = calibration_df = features_df.coalesce(
            int(class_counts.sum()) // _EXAMPLES_PER_TASK + 1
        )
        if min(class_counts[_CALIBRATION_FOLD]) >= _MIN_CALIBRATION_EXAMPLES:
            is_holdout = F.col("fold") == _CALIBRATION_FOLD
            train_df, calibration_df = train_df.where(
                ~is_holdout
            ), calibration_df.where(is_holdout)

        gbt = GBTClassifier(
            maxIter=trees,
            stepSize=0.3,
            maxDepth=3,
            maxBins=128,
            minInstancesPerNode=4,
            seed=0,
        )
        gbt_model = gbt.fit(train_df)
        isotonic = IsotonicRegression(featuresCol="margin", predictionCol="score")
        return ToxicityModel(
            base_rate,
            full_lexicon,
            gbt_model,
            isotonic.fit(_with_margin(calibration_df, gbt_model)),
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, text: str = "text"
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and a ``predicted`` label: 1 if the score is at least ``threshold``, else 0.

    The score depends only on the text, which is not truncated. Null text is treated as empty. Rows are scored
    independently, without a shuffle. Other columns are preserved; existing ``score`` and ``predicted`` columns
    are replaced.
    """
    aliaser = ColumnAliaser(docs, text=text)
    if model.trees is None:
        scored_df = aliaser.rows.withColumn("score", F.lit(model.base_rate))
    else:
        scored_df = model.calibration.transform(
            _with_margin(_with_features(aliaser.rows, model.lexicon), model.trees)
        )
    predictions_df = scored_df.withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
    return aliaser.restore(predictions_df, "score", "predicted")


def _build_training_examples(
    texts_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts, keep one per label and ``family``, and assign folds.

    ``family`` is the text's minimum shingle hash, which near-duplicates usually share.
    """
    binary_labels_df = (
        labels_df.dropna()
        .groupBy("id")
        .agg(F.max((F.col("label").cast("int") > 0).cast("int")).alias("label"))
    )
    sampled_df = texts_df.join(
        F.broadcast(
            binary_labels_df.orderBy(F.xxhash64("id"), "id").limit(max_examples)
        ),
        "id",
    )
    min_hash = apply_text_udf(
        texts_df.sparkSession,
        lambda texts: pa.array(Bags.of(texts).least()),
        "bigint",
        "text",
    )
    duplicate_groups = sampled_df.withColumn("family", min_hash).groupBy(
        "family", "label"
    )
    examples_df = duplicate_groups.agg(F.min(text_or_empty("text")).alias("text"))
    return examples_df.select(
        F.pmod("family", F.lit(_NUM_FOLDS)).alias("fold"), "label", "text"
    )


def _fit_lexicons(
    examples_df: DataFrame, class_counts: np.ndarray, max_terms: int
) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon fitted on all examples."""
    cell_sums = [
        F.sum(F.col("texts")[cell]).alias(f"cell{cell}")
        for cell in range(2 * _NUM_FOLDS)
    ]
    counts_df = (
        examples_df.mapInArrow(_count_terms, "term string, texts array<int>")
        .groupBy("term")
        .agg(*cell_sums)
    )

    def compute_llr(folds: list[int]) -> Column:
        clean_count, toxic_count = (
            sum(F.col(f"cell{2 * fold + class_id}") for fold in folds)
            for class_id in (0, 1)
        )
        return _log_likelihood_ratio(
            clean_count,
            toxic_count,
            *np.maximum(class_counts[folds].sum(axis=0), 1).tolist(),
        )

    splits = [
        [fold for fold in range(_NUM_FOLDS) if fold != held_out]
        for held_out in range(_NUM_FOLDS + 1)
    ]
    candidates_df = counts_df.where(
        sum(F.col(f"cell{2 * fold + 1}") for fold in range(_NUM_FOLDS)) > 1
    )
    scored_df = candidates_df.select(
        "term", F.array(*map(compute_llr, splits)).alias("evidence")
    )
    max_llr = F.array_max("evidence")
    top_terms = (
        scored_df.where(max_llr >= _LIKELY_EVIDENCE)
        .orderBy(max_llr.desc(), "term")
        .limit(max_terms)
        .collect()
    )
    return [
        Lexicon(
            [
                term
                for term, llrs in top_terms
                if llrs[split_index] >= _CERTAIN_EVIDENCE
            ],
            [
                term
                for term, llrs in top_terms
                if _LIKELY_EVIDENCE <= llrs[split_index] < _CERTAIN_EVIDENCE
            ],
        )
        for split_index in range(len(splits))
    ]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency by fold and label, one record batch per chunk."""
    return (
        _count_chunk_terms(batch[chunk])
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"])
    )


def _count_chunk_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count one chunk's terms. Words are deduplicated per text first, since each expands into several terms."""
    words = Words.of(batch["text"])
    vocab_indices, text_indices = np.divmod(
        _sorted_unique(words.entries.astype(np.int64) * len(batch) + words.owners),
        len(batch),
    )
    term_arrays = Spellings.of(words.vocabulary).terms()
    terms = pa.concat_arrays(term_arrays).dictionary_encode()
    term_text_keys = (
        terms.indices.to_numpy()
        .astype(np.int64)
        .reshape(len(term_arrays), -1)
        .take(vocab_indices, axis=1)
    )
    term_text_keys *= len(batch)
    term_text_keys += text_indices
    term_text_keys = _sorted_unique(term_text_keys.ravel())
    cell_indices = (2 * batch["fold"].to_numpy() + batch["label"].to_numpy())[
        term_text_keys % len(batch)
    ]
    counts = np.zeros((len(terms.dictionary), 2 * _NUM_FOLDS), np.int32)
    np.add.at(
        counts.ravel(),
        term_text_keys // len(batch) * 2 * _NUM_FOLDS + cell_indices,
        np.int32(1),
    )
    return pa.record_batch({"term": terms.dictionary, "texts": to_list_array(counts)})


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort ``values`` in place and return the distinct values."""
    values.sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def _log_likelihood_ratio(
    clean_count: Column, toxic_count: Column, total_clean: int, total_toxic: int
) -> Column:
    """Return the log-likelihood ratio against the null hypothesis that a term's texts are toxic at the base rate.

    The result is 0 unless the term is at least ``_MIN_RATE_RATIO`` times as frequent in toxic texts as in clean ones.
    """

    def class_llr(observed: Column, class_total: int) -> Column:
        expected = (clean_count + toxic_count) * (
            class_total / (total_clean + total_toxic)
        )
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    is_toxic_term = (
        toxic_count / total_toxic >= _MIN_RATE_RATIO * clean_count / total_clean
    )
    return F.when(
        is_toxic_term,
        class_llr(toxic_count, total_toxic) + class_llr(clean_count, total_clean),
    ).otherwise(0.0)


def _with_features(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    feature_array = apply_text_udf(
        df.sparkSession,
        lambda texts: to_list_array(build_feature_matrix(texts, lexicon)),
        "array<double>",
        "text",
    )
    return df.withColumn("features", array_to_vector(feature_array))


def _with_margin(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(df).withColumn(
        "margin", vector_to_array(F.col("probability"))[1]
    )
