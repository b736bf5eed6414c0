"""Deduplicate blocks of lines using content-defined chunking and native Spark expressions.

A chunk boundary follows each line where a rolling hash of the last few lines has a local minimum.
Boundaries depend only on nearby lines, so a block is chunked the same way at any document offset.
Blank lines do not affect boundaries and stay with the preceding line. A run of identical lines has
tied hashes and therefore no minimum, so it is split at fixed intervals into identical chunks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    element_at,
    flatten,
    get,
    inline,
    inline_outer,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickerloom.llm.columns import (
    alias_passthrough_columns,
    doc_id_sort_key,
    restore_column_names,
)
from tickerloom.llm.words import WORD_PATTERN
from tickerloom.operators.common.keyed import lookup
from tickerloom.session import checkpoint

_DOCUMENT = ["order", "version"]


def remove_repeated_chunks(
    docs: DataFrame, hash_lines: int = 2, radius: int = 1
) -> DataFrame:
    """Remove from `text` every multi-line chunk that is byte-identical to an earlier chunk.

    Chunks are ordered by `doc_id`, then by position in the document. Text is split on line feeds.
    The rolling hash covers `hash_lines` lines, and a boundary requires it to be lower than at the
    `radius` lines on either side, giving an average chunk length of `2 * radius + 1` lines. These
    counts exclude blank lines, and a text with fewer than two non-blank lines is always kept. Adds
    `n_lines`, `n_removed_lines` and `removed_chunks`, whose counts and offsets include blank lines.

    Hashes are counted first, and only chunks with a duplicate hash are compared by content. Both
    steps use map-side aggregation before the shuffle, so a chunk can occur in any number of documents.

    Null text has zero lines and stays null; an empty string has one line. A null `doc_id` sorts
    last. Rows with the same ID and text are treated as one document and get the same result; other
    `doc_id` ties are broken by a hash of the text. Long texts are chunked without truncation. Empty
    input returns an empty DataFrame.
    """
    if min(hash_lines, radius) < 1:
        raise ValueError("hash_lines and radius must be positive.")
    rows = alias_passthrough_columns(docs).withColumns(
        {"order": doc_id_sort_key(), "version": xxhash64("text")}
    )
    lines = split("text", "\n")

    chunk_hashes = _bind(
        lines,
        lambda doc_lines: _hashed_chunks(
            doc_lines, chunk_spans(doc_lines, hash_lines, radius)
        ),
    )
    chunks = rows.select(*_DOCUMENT, inline_outer(chunk_hashes)).filter(
        "hash is not null"
    )
    chunks = checkpoint(chunks.distinct())
    duplicate_hashes = chunks.groupBy("hash").count().filter("count > 1").select("hash")
    candidate_docs = _with_spans(
        rows, lookup(chunks, duplicate_hashes, "hash", "inner"), "inner"
    )

    contents = _bind(
        lines,
        lambda doc_lines: transform(
            "spans", lambda span: _span_with_content(doc_lines, span)
        ),
    )
    candidate_chunks = candidate_docs.select(*_DOCUMENT, inline(contents))
    position = struct(*_DOCUMENT, "span")
    first_occurrences = candidate_chunks.groupBy("content").agg(
        F.min(position).alias("first")
    )
    duplicate_chunks = lookup(
        candidate_chunks, first_occurrences, "content", "inner"
    ).filter(position != col("first"))

    spans = coalesce("spans", array())
    output_columns = {
        "text": when(col("spans").isNull(), col("text")).otherwise(
            _remove_spans(lines, spans)
        ),
        "n_lines": coalesce(array_size(lines), lit(0)).cast("long"),
        "n_removed_lines": aggregate(
            spans, lit(0).cast("long"), lambda acc, span: acc + span["length"]
        ),
        "removed_chunks": spans,
    }
    deduplicated_docs = _with_spans(rows, duplicate_chunks, "left").withColumns(
        output_columns
    )
    return restore_column_names(
        deduplicated_docs, docs, "n_lines", "n_removed_lines", "removed_chunks"
    )


def chunk_spans(lines: Column, hash_lines: int = 2, radius: int = 1) -> Column:
    """Split an array of lines into chunks and return the `start` and `length` of each."""

    def compute_rolling_hashes(line_hashes: Column) -> Column:
        def hash_window(_: Column, index: Column) -> Column:
            return xxhash64(
                *[get(line_hashes, index - lag) for lag in range(hash_lines)]
            )

        return transform(line_hashes, hash_window)

    def get_neighbors(rolling_hashes: Column, index: Column) -> list[Column]:
        return [
            get(rolling_hashes, index + offset)
            for offset in range(-radius, radius + 1)
            if offset
        ]

    def find_boundaries_at_minima(rolling_hashes: Column) -> Column:
        def get_boundary_after(value: Column, index: Column) -> Column:
            is_local_min = value < least(*get_neighbors(rolling_hashes, index))
            within_margins = index.between(radius, size(rolling_hashes) - radius - 2)
            return when(
                (is_local_min & within_margins) | (index == size(rolling_hashes) - 1),
                index + 1,
            )

        return array_compact(transform(rolling_hashes, get_boundary_after))

    def build_spans(boundaries: Column) -> Column:
        def build_span(end: Column, chunk_index: Column) -> Column:
            start = coalesce(get(boundaries, chunk_index - 1), lit(0))
            return struct(start.alias("start"), (end - start).alias("length"))

        return transform(boundaries, build_span)

    def find_boundaries(rolling_hashes: Column) -> Column:
        min_length = radius + 1

        def follows_hash_tie(boundary: Column) -> Column:
            return get(rolling_hashes, boundary - 1).isin(
                get_neighbors(rolling_hashes, boundary - 1)
            )

        def find_span_boundaries(span: Column) -> Column:
            start = span["start"]
            end = span["start"] + span["length"]
            offsets = sequence(start, end, lit(min_length))
            candidates = F.filter(
                offsets,
                lambda offset: offset.between(start + min_length, end - min_length),
            )
            return array_append(F.filter(candidates, follows_hash_tie), end)

        return flatten(
            transform(
                _bind(find_boundaries_at_minima(rolling_hashes), build_spans),
                find_span_boundaries,
            )
        )

    def find_boundaries_with_blanks(non_blank: Column) -> Column:
        boundaries = _bind(
            _bind(non_blank["hash"], compute_rolling_hashes), find_boundaries
        )
        next_starts = transform(boundaries, lambda end: get(non_blank, end)["number"])
        return array_append(array_compact(next_starts), size(lines))

    return _bind(
        _bind(_non_blank_lines(lines), find_boundaries_with_blanks), build_spans
    )


def _non_blank_lines(lines: Column) -> Column:
    """Return the `number` and `hash` of each non-blank line."""

    def hash_if_non_blank(line: Column, line_number: Column) -> Column:
        entry = struct(line_number.alias("number"), xxhash64(line).alias("hash"))
        return when(line.rlike(WORD_PATTERN), entry)

    return array_compact(transform(lines, hash_if_non_blank))


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once per row instead of once per element in a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def _slice_lines(lines: Column, span: Column) -> Column:
    return F.slice(lines, span["start"] + 1, span["length"])


def _hashed_chunks(lines: Column, spans: Column) -> Column:
    """Pair each span with the hash of its lines, or a null hash if fewer than two are non-blank."""

    def hash_chunk(span: Column) -> Column:
        chunk_lines = _slice_lines(lines, span)
        non_blank = F.filter(chunk_lines, lambda line: line.rlike(WORD_PATTERN))
        chunk_hash = when(size(non_blank) > 1, xxhash64(chunk_lines))
        return struct(span.alias("span"), chunk_hash.alias("hash"))

    return transform(spans, hash_chunk)


def _span_with_content(lines: Column, span: Column) -> Column:
    return struct(
        span.alias("span"), array_join(_slice_lines(lines, span), "\n").alias("content")
    )


def _with_spans(rows: DataFrame, chunks: DataFrame, how: str) -> DataFrame:
    """Join documents to the `spans` of their chunks.

    Each row is packed into a single value to prevent column pruning, so that all of these joins
    reuse the same shuffle of the document text.
    """
    spans = chunks.groupBy(*_DOCUMENT).agg(
        sort_array(collect_set("span")).alias("spans")
    )
    packed_rows = rows.select(*_DOCUMENT, array(struct("*")).alias("whole"))
    joined = lookup(packed_rows, spans, _DOCUMENT, how)
    return joined.select(element_at("whole", 1).alias("row"), "spans").select(
        "row.*", "spans"
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    """Drop the lines covered by `spans` and join the remaining lines into text."""
    removed_ranges = transform(
        spans, lambda span: sequence(span["start"], span["start"] + span["length"] - 1)
    )

    def join_remaining_lines(doc_lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(doc_lines) - 1), flatten(removed_ranges)
        )
        return array_join(
            transform(remaining_indices, lambda index: get(doc_lines, index)), "\n"
        )

    return _bind(lines, join_remaining_lines)
