"""Collocation mining: find phrases whose parts co-occur above chance at every split point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from tickerloom.functions.numbers import div, zero_if_null
from tickerloom.llm.phrase_counts import PhraseCounts, count_phrases
from tickerloom.operators.common.keyed import broadcast_if_small, lookup, top_per_key
from tickerloom.session import get_shuffle_partitions

SCORE_SCALE = 1000

# Buckets merged at each stage of the top-k ranking, so that no task sorts an entire language.
_PARTIAL_RANK_BUCKETS = 64


def mine_collocations(
    docs_df: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    absorbed_percent: int = 100,
    top: int = 2000,
) -> DataFrame:
    """Return the `top` highest-scoring phrases for each language.

    Output columns are `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`. Phrases are counted
    by `count_phrases` and scored by `score_phrases`. Ties are broken by descending frequency, then
    by ascending UTF-8 byte order.

    A null language is treated as `und`. Null and blank texts have no words, long texts are not
    truncated, and rows are not deduplicated. Other columns are ignored. Empty input produces an
    empty DataFrame.
    """
    counts = count_phrases(docs_df, col("lang"), max_words, min_count)
    ranked_df = _top_phrases_per_language(score_phrases(counts, absorbed_percent), top)
    return ranked_df.select(
        "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def score_phrases(counts: PhraseCounts, absorbed_percent: int = 100) -> DataFrame:
    """Score each multi-word phrase by its lowest-scoring split, choosing the leftmost on ties.

    A split scores `1000 * a * n / (l * r)`, computed exactly and rounded down, where `a` is the
    phrase count, `l` and `r` are the counts of its two parts, and `n` is the total word count.
    A phrase is dropped if a longer counted phrase containing it has at least `absorbed_percent`
    percent of its count.
    """
    words = col("words")
    split_pos = col("cut")
    num_words = size("words")
    phrases_df = counts.phrases.withColumn("words", split("phrase", " ")).filter(
        num_words > 1
    )

    # Counts never increase as a phrase grows, so only one-word extensions need checking.
    subphrases = array(
        *[array_join(F.slice(words, start, num_words - 1), " ") for start in (1, 2)]
    )
    extensions_df = (
        phrases_df.filter(num_words > 2)
        .select("lang", explode(subphrases).alias("phrase"), "count")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("extended"))
    )
    splits_df = (
        lookup(phrases_df, extensions_df, ["lang", "phrase"])
        .filter(100 * zero_if_null("extended") < absorbed_percent * col("count"))
        .withColumn("cut", explode(sequence(lit(1), num_words - 1)))
        .select(
            "lang",
            "phrase",
            col("count").alias("a"),
            "cut",
            array_join(F.slice(words, 1, split_pos), " ").alias("left"),
            array_join(F.slice(words, split_pos + 1, num_words), " ").alias("right"),
        )
    )
    part_counts_df = counts.phrases.select("lang", "phrase", "count")
    for part_col, count_col in (("left", "l"), ("right", "r")):
        splits_df = lookup(
            splits_df,
            part_counts_df.toDF("lang", part_col, count_col),
            ["lang", part_col],
            "inner",
        )

    phrase_count, left_count, right_count, total_words = (
        col(name).cast("decimal(19,0)") for name in "alrn"
    )
    score = div(
        SCORE_SCALE * phrase_count * total_words, left_count * right_count
    ).alias("score")
    return (
        lookup(splits_df, broadcast_if_small(counts.totals), "lang", "inner")
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(struct(score, "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )


def _top_phrases_per_language(scored_df: DataFrame, top: int) -> DataFrame:
    """Rank the `top` phrases per language using a multi-stage top-k over hash buckets."""
    order_by = [desc("score"), desc("a"), "phrase"]
    num_buckets = get_shuffle_partitions(scored_df.sparkSession)
    while num_buckets > 1:
        bucketed_df = scored_df.withColumn(
            "heat", pmod(xxhash64("phrase"), lit(num_buckets))
        )
        scored_df = top_per_key(bucketed_df, ["lang", "heat"], order_by, top)
        num_buckets //= _PARTIAL_RANK_BUCKETS
    return top_per_key(scored_df, "lang", order_by, top)
