"""Multi-pattern literal substring matching using only equi-joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    encode,
    explode,
    lit,
    posexplode,
    split,
    substring,
)

from tickerloom.operators.common.keyed import broadcast_if_few_rows, lookup
from tickerloom.session import checkpoint

ANCHOR_LENGTH = 4


def find_patterns(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return one row per pattern occurrence, with the text's ID columns and `pattern`.

    `texts` has a `text` column; its other columns identify the row. `patterns` has a single
    `pattern` column with no duplicates. Empty patterns are ignored.

    Patterns are grouped by a short prefix, the anchor. At each anchor match in a text, a candidate
    substring is extracted for each of that anchor's pattern lengths and joined to the patterns.
    Cost scales with total text length, not with the cross product of texts and patterns.
    """
    id_columns = [name for name in texts.columns if name != "text"]
    patterns = patterns.filter(col("pattern") != "")
    anchors = checkpoint(
        patterns.groupBy(substring("pattern", 1, ANCHOR_LENGTH).alias("anchor")).agg(
            collect_set(F.length("pattern")).alias("lengths")
        )
    )
    # Safe to collect: the two sets are bounded by `ANCHOR_LENGTH` and the alphabet size.
    anchor_count, anchor_lengths, first_chars = anchors.agg(
        count("*"),
        collect_set(F.length("anchor")),
        collect_set(substring("anchor", 1, 1)),
    ).first()

    texts = texts.withColumn("wide_text", _to_fixed_width("text"))
    prefixes = [
        _substring_at_offset(lit(length))
        for length in anchor_lengths or [ANCHOR_LENGTH]
    ]
    positions = (
        texts.select("*", posexplode(split("text", "")).alias("offset", "character"))
        .filter(col("character").isin(first_chars))
        .select(*id_columns, "offset", explode(array(*prefixes)).alias("anchor"))
    )
    anchors = broadcast_if_few_rows(
        anchors.withColumn("anchor", _to_fixed_width("anchor")), anchor_count
    )
    candidates = (
        lookup(positions.join(anchors, "anchor"), texts, id_columns, "inner")
        .withColumn("length", explode("lengths"))
        .select(*id_columns, _substring_at_offset(col("length")).alias("cut"))
    )
    encoded_patterns = patterns.withColumn("cut", _to_fixed_width("pattern"))
    return lookup(candidates, encoded_patterns, "cut", "inner").drop("cut")


def _to_fixed_width(column: str) -> Column:
    """Encode as UTF-32, four bytes per character. A UTF-8 substring would scan from the start."""
    return encode(column, "UTF-32")


def _substring_at_offset(length: Column) -> Column:
    return substring("wide_text", col("offset") * 4 + 1, length * 4)
