"""Ticker autocomplete for users and free-text search for staff."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    left,
    length,
    lit,
    lower,
    posexplode,
    sequence,
    upper,
    when,
)

from tickerloom.functions.columns import all_of, any_of
from tickerloom.functions.text import empty_if_null
from tickerloom.operators.common.keyed import lookup, top_per_key
from tickerloom.operators.common.requests import filter_by_action
from tickerloom.operators.common.running import rank_in_group, with_running_aggregates
from tickerloom.operators.common.substrings import find_patterns
from tickerloom.operators.market.listings import first_listings
from tickerloom.session import checkpoint

MAX_SUGGESTIONS = 10


def search_terms(requests: DataFrame) -> DataFrame:
    """Return each distinct raw search `term` with its uppercase match `pattern`."""
    terms = (
        filter_by_action(requests, "search")
        .select(empty_if_null("message").alias("term"))
        .distinct()
    )
    return checkpoint(terms.withColumn("pattern", upper("term")))


def suggest_tickers(
    terms: DataFrame, listings: DataFrame, limit: int = MAX_SUGGESTIONS
) -> DataFrame:
    """Return the top substring matches per term, ranking ticker matches above company names."""
    unique_listings = checkpoint(
        first_listings(listings).select("listing_pos", "symbol", "organ_name")
    )
    search_fields = posexplode(array(upper("symbol"), upper("organ_name")))
    texts = unique_listings.select("listing_pos", search_fields.alias("field", "text"))
    empty_term_matches = (
        unique_listings.orderBy("listing_pos")
        .limit(limit)
        .select("listing_pos", lit(0).alias("field"), lit("").alias("pattern"))
    )
    matches = (
        find_patterns(texts, terms.select("pattern").distinct())
        .unionByName(empty_term_matches)
        .groupBy("pattern", "listing_pos")
        .agg(F.min("field").alias("field"))
    )
    top_matches = top_per_key(matches, "pattern", ["field", "listing_pos"], limit)
    return (
        top_matches.join(unique_listings, "listing_pos")
        .join(terms, "pattern")
        .select(
            "term",
            "rank",
            col("symbol").alias("ticker"),
            when(col("field") == 0, "ticker").otherwise("name").alias("matched_on"),
        )
    )


def suggest_by_prefix(
    terms: DataFrame, assets: DataFrame, limit: int = MAX_SUGGESTIONS
) -> DataFrame:
    """Return the top assets whose symbol starts with each term, by joining on exploded prefixes."""
    upper_symbol = upper("symbol")
    lengths = assets.withColumn(
        "length", explode(sequence(lit(0), length(upper_symbol)))
    )
    prefixes = lengths.select(
        "asset_id", "symbol", left(upper_symbol, "length").alias("pattern")
    )
    matches = lookup(
        prefixes, terms.select("pattern").distinct(), "pattern", "left_semi"
    )
    top_matches = top_per_key(matches, "pattern", ["symbol", "asset_id"], limit)
    return top_matches.join(terms, "pattern").select(
        "term", "rank", "asset_id", "symbol"
    )


def searchable_text(fields: Sequence[str]) -> Column:
    """Concatenate `fields` in lowercase, space-separated so no token matches across fields."""
    return lower(concat_ws(" ", *[col(name).cast("string") for name in fields]))


def search_records(
    df: DataFrame, searches: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return each row once per matching `search_text`, evaluating all searches in one pass.

    A row matches if every search token occurs, case-insensitively, in at least one of `fields`.
    """
    return _match_searches(
        df.withColumn("searched", searchable_text(fields)), searches, ["searched"]
    )


def search_joined(
    df: DataFrame,
    parents: Mapping[str, DataFrame],
    searches: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    """Join `df` to its parent tables and search the result, as in `search_records`.

    `parents` maps each join key to a parent table. Parent fields are lowercased once before the
    join instead of once per joined row.
    """
    dfs = [df, *parents.values()]
    if unknown_fields := set(fields).difference(*[side.columns for side in dfs]):
        raise ValueError(f"Unknown search fields: {', '.join(sorted(unknown_fields))}")
    text_cols = [f"searched_{index}" for index in range(len(dfs))]
    joined, *searchable_parents = [
        side.withColumn(
            name, searchable_text([field for field in fields if field in side.columns])
        )
        for name, side in zip(text_cols, dfs)
    ]
    for join_key, parent in zip(parents, searchable_parents):
        joined = joined.join(parent, join_key)
    return _match_searches(joined, searches, text_cols)


def _match_searches(
    df: DataFrame, searches: Sequence[str], text_cols: Sequence[str]
) -> DataFrame:
    def has_token(token: str) -> Column:
        return any_of(col(name).contains(lower(lit(token))) for name in text_cols)

    hits = [
        when(all_of(map(has_token, text.split())), text)
        for text in dict.fromkeys(searches)
    ]
    exploded = df.select(explode(array(*hits)).alias("search_text"), "*")
    return exploded.dropna(subset="search_text").drop(*text_cols)


def filter_choices(fields: Mapping[str, DataFrame]) -> DataFrame:
    """Sort and number the distinct values of each field, given as a single-column DataFrame."""
    value_dfs = [
        df.toDF("value").withColumn("field", lit(name)) for name, df in fields.items()
    ]
    choices = checkpoint(reduce(DataFrame.unionByName, value_dfs).distinct())
    ranked = with_running_aggregates(
        choices, "field", ["value"], position=rank_in_group()
    )
    return ranked.select("field", "value", "position")
