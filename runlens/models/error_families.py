"""Cluster error messages into families with a common cause, despite differing paths, names and phrasing.

Each message is normalized to a ``wording``: the tokens left after removing ids, numbers, paths, quoted
values and stack frames. Each wording is linked to a more frequent parent that shares most of its tokens,
and a family is a root wording with all its descendants, so the number of families is determined by the
data. MinHash LSH generates the candidate parents: a wording is compared only with the most frequent one
in each of its buckets, so the cost scales with the number of wordings rather than the number of pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.operators.graphs import find_roots
from runlens.operators.joins import join_lookup
from runlens.reports.errors import GUID_PATTERN
from runlens.session import pin

_STACK_FRAME_PATTERN = r"(?m:^[ \t]+at .*$)"
_QUOTED_PATTERN = r"""(?<!\p{L})(?:"[^"\n]*+"|'[^'\n]*+')(?!\p{L})"""
_PATH_OR_NAME_PATTERN = r"(?<!\S)(?=\S*?(?:[/\\_]|\w\.\w))\S++"
_VARIABLE_PART_PATTERN = "|".join(
    (_STACK_FRAME_PATTERN, GUID_PATTERN, _QUOTED_PATTERN, _PATH_OR_NAME_PATTERN)
)

# With 24 bands of two hashes, wordings with a Jaccard similarity of 0.5 share a bucket 99.9% of the time.
_NUM_LSH_BANDS = 24


def extract_message_tokens(message: Column) -> Column:
    """Return the message's distinct lowercase tokens, space-separated, without variable parts such as ids and paths."""
    static_text = F.regexp_replace(F.lower(message), _VARIABLE_PART_PATTERN, " ")
    tokens = F.regexp_extract_all(static_text, F.lit(r"[\p{L}\p{M}]+"), 0)
    return F.concat_ws(" ", F.array_distinct(tokens))


def label_families(failures: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Cluster rows by ``error_message`` and add ``family_id``, ``family_label`` and ``family_size``.

    The label is the family's most frequent wording, and the size is its row count. Rows without any
    tokens form a family with an empty label. ``min_similarity`` is a Jaccard threshold on token sets.
    """
    tokenized = pin(
        failures.withColumn("wording", extract_message_tokens(F.col("error_message")))
    )
    wording_counts = pin(tokenized.groupBy("wording").agg(F.count("*").alias("uses")))
    roots = find_roots(_find_parent_nodes(wording_counts, min_similarity)).select(
        F.col("node").alias("wording"), "root"
    )
    members = wording_counts.join(roots, "wording", "left").select(
        "*", F.coalesce("root", "wording").alias("family_label")
    )
    family_sizes = members.groupBy("family_label").agg(
        F.sum("uses").alias("family_size")
    )
    labelled = join_lookup(
        tokenized, join_lookup(members, family_sizes, ["family_label"]), ["wording"]
    )
    family_id = F.xxhash64("family_label").alias("family_id")
    return labelled.select(*failures.columns, family_id, "family_label", "family_size")


def _find_parent_nodes(wording_counts: DataFrame, min_similarity: float) -> DataFrame:
    """Link each wording (``node``) to the most similar of its more frequent LSH candidates (``parent``)."""
    tokens = F.split("wording", " ")

    def compute_minhash(band: Column, hash_index: int) -> Column:
        return F.array_min(
            F.transform(
                tokens, lambda token: F.xxhash64(band, F.lit(hash_index), token)
            )
        )

    band = F.col("band")
    buckets = (
        wording_counts.where(F.col("wording") != "")
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(_NUM_LSH_BANDS))))
        .select(
            "wording",
            "uses",
            F.xxhash64(compute_minhash(band, 0), compute_minhash(band, 1)).alias(
                "bucket"
            ),
        )
    )
    leaders = buckets.groupBy("bucket").agg(
        F.max(F.struct("uses", "wording")).alias("leader")
    )
    leader_tokens = F.split("leader.wording", " ")
    similarity = F.size(F.array_intersect(tokens, leader_tokens)) / F.size(
        F.array_union(tokens, leader_tokens)
    )
    candidates = (
        join_lookup(buckets, leaders, ["bucket"], "inner")
        .where(F.col("wording") != F.col("leader.wording"))
        .withColumn("similarity", similarity)
        .where(F.col("similarity") >= min_similarity)
    )
    best_match = F.max(F.struct("similarity", "leader"))["leader"]["wording"]
    return candidates.groupBy(F.col("wording").alias("node")).agg(
        best_match.alias("parent")
    )
