"""Near-duplicate clustering using bottom-k MinHash sketches with a single hash function.

1. Sketch each text as the k smallest hashes of its shingles, and deduplicate identical sets.
2. Build an inverted index of the sketch values and apply prefix filtering: matching sets overlap
   enough that they must share one of their rarest values, the *probes*. Most sets share no probe
   with any other set and are pruned.
3. Assign each remaining set to a *home* group, keyed by the set with the highest typicality (total
   frequency of its shared sketch values) in any posting list it probes. Large groups are split
   into bounded blocks, and each group's most typical set, the pivot, is replicated to all of them.
4. Exactly resolve posting lists that still span multiple blocks and components: blocks with sets
   outside the list's main component are compared pairwise with the list's other blocks.

Within each tile, `sketches.Tile` estimates Jaccard similarity from the union sketch and verifies
it on the full sets. Tasks emit component merges instead of pairs, so the cost of a near-duplicate
cluster is linear in its size. Only sets that are similar but not yet connected reach step 4.

A set's unique shingles bound its similarity to any other set. The smaller set of a matching pair
is therefore always a *hub*: a set with enough shared shingles to match another of its own size.
Non-hubs are never compared with each other, so the cost of templated texts is linear in their count.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tickerloom.llm.columns import (
    alias_passthrough_columns,
    doc_id_sort_key,
    restore_column_names,
)
from tickerloom.llm.pinned import BLOCK_BYTES, Block, PinnedCorpus, get_block_id
from tickerloom.llm.sketches import SimilarityRule, Tile
from tickerloom.operators.common.components import find_component_roots
from tickerloom.operators.common.keyed import lookup
from tickerloom.session import checkpoint

_SKETCHES = "row long, doc_id long, n_shingles long, digest binary, sketch array<long>"

# Minimum load per set when sizing blocks. This also bounds the number of sets in a block.
_LEAST_LOAD = 256


def mark_near_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    block_shingles: int = 2**19,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `n_shingles`, `component_id` (smallest `doc_id` in the connected component) and `kept`.

    Text is split on ASCII whitespace, and A-Z are lowercased. A text shorter than the shingle size
    forms a single shingle. Each task compares about `block_shingles` shingles, or twice that in
    the last step. Very long texts are shingled in full and may occupy an entire block.

    Null or blank texts have no shingles and never match. Null `doc_id`s sort last. Exactly one row
    per component is marked `kept`, even if that row is duplicated. Empty input gives empty output.
    """
    corpus = PinnedCorpus(alias_passthrough_columns(docs), block_bytes)
    sketches = checkpoint(corpus.scan(partial(_sketch_block, rule), _SKETCHES))
    set_ids = sketches.groupBy("digest").agg(F.min("row").alias("set_id"))
    doc_sets = checkpoint(
        lookup(sketches.drop("sketch"), set_ids, "digest").drop("digest")
    )
    distinct_sets = sketches.join(doc_sets.filter("row = set_id"), "row", "left_semi")

    members = checkpoint(
        _assign_home_groups(
            checkpoint(_select_probes(distinct_sets, rule)), block_shingles
        )
    )
    merges = _compare(_build_home_tiles(_with_shingles(corpus, members, rule)), rule)
    members = members.join(merges.toDF("row", "merged"), "row", "left")
    members = checkpoint(members.withColumn("component", coalesce("merged", "row")))

    postings = _flag_hub_candidates(
        corpus, _unresolved_postings(members), rule, block_shingles
    )
    tile_assignments = checkpoint(
        _assign_cross_component_tiles(postings, block_shingles)
    )
    assigned_sets = _with_shingles(
        corpus, members.join(tile_assignments.select("row").distinct(), "row"), rule
    )
    roots = find_component_roots(
        _compare(lookup(tile_assignments, assigned_sets, "row", "inner"), rule)
    )

    groups = lookup(members, roots.toDF("component", "root"), "component").select(
        col("row").alias("set_id"), coalesce("root", "component").alias("group")
    )
    labels = _assign_group_ids(lookup(doc_sets, groups, "set_id"))
    return restore_column_names(
        corpus.join(labels), docs, "n_shingles", "component_id", "kept"
    )


def _sketch_block(rule: SimilarityRule, block: Block) -> pa.RecordBatch:
    """Compute a sketch and a 128-bit digest per shingle set. Empty sets get unique digests."""
    rows = block.row_numbers()
    sets = rule.shingle_sets(block.docs["text"])
    digests = [
        xxh3_128_digest(shingles) if len(shingles) else row.tobytes()
        for row, shingles in zip(rows, sets)
    ]
    return pa.record_batch(
        {
            "row": rows,
            "doc_id": block.docs["doc_id"],
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": digests,
            "sketch": [
                shingles[: rule.sketch_size].view(np.int64) for shingles in sets
            ],
        }
    )


def _select_probes(sets: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Apply prefix filtering and return the remaining sets with their probes, rarest first.

    If two sketches share n values, the rarest of those cannot be among the n - 1 most frequent of
    either. Posting lists for boilerplate are therefore probed only by mostly boilerplate texts.
    """
    postings = sets.select("row", "n_shingles", explode("sketch").alias("value"))
    value_counts = (
        postings.groupBy("value").agg(count("*").alias("length")).filter("length > 1")
    )
    shared_values = (
        lookup(postings, value_counts, "value", "inner")
        .groupBy("row", "n_shingles")
        .agg(
            sort_array(collect_list(struct("length", "value"))).alias("shared"),
            F.sum("length").alias("typicality"),
        )
    )
    sketch_size = least("n_shingles", lit(rule.sketch_size))
    min_overlap = least(
        lit(rule.least_overlap()), ceil(sketch_size * rule.percent / 100)
    )
    num_probes = (F.size("shared") - min_overlap + 1).cast("int")
    return shared_values.filter(num_probes > 0).select(
        "row",
        "typicality",
        greatest("n_shingles", lit(_LEAST_LOAD)).alias("load"),
        F.slice("shared.value", 1, num_probes).alias("probes"),
    )


def _assign_home_groups(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Add each set's `home` group, along with the group's block count and `pivot`."""
    priority = struct("typicality", "row")
    postings = sets.select("row", "typicality", explode("probes").alias("value"))
    leaders = postings.groupBy("value").agg(F.max(priority).alias("leader"))
    home = F.max("leader")["row"].alias("home")
    sets = checkpoint(
        sets.join(lookup(postings, leaders, "value").groupBy("row").agg(home), "row")
    )
    pivot = F.max(priority)["row"].alias("pivot")
    return lookup(
        sets, sets.groupBy("home").agg(_num_blocks(block_shingles), pivot), "home"
    )


def _num_blocks(block_shingles: int) -> Column:
    """Return an aggregate expression for the number of blocks a group of sets needs."""
    return least(ceil(F.sum("load") / block_shingles), count("*")).alias("parts")


def _block_index() -> Column:
    return pmod(xxhash64("row"), "parts")


def _with_shingles(
    corpus: PinnedCorpus, sets: DataFrame, rule: SimilarityRule
) -> DataFrame:
    def append_shingles(block: Block, requests: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = rule.shingle_sets(
            block.docs["text"].take(block.places(requests["row"]))
        )
        return requests.append_column(
            "shingles",
            pa.array([shingles.tobytes() for shingles in shingle_sets], "binary"),
        )

    schema = sets.schema.toNullable().add("shingles", "binary")
    return corpus.deliver(
        sets.withColumn("block", get_block_id("row")), append_shingles, schema
    )


def _build_home_tiles(members: DataFrame) -> DataFrame:
    """Assign each set to one block of its home group, replicating the pivot to every block."""
    all_parts = sequence(lit(0), col("parts") - 1)
    parts = when(col("row") == col("pivot"), all_parts).otherwise(array(_block_index()))
    return members.withColumn("part", explode(parts)).withColumns(
        {"tile": xxhash64("home", "part"), "component": col("row")}
    )


def _unresolved_postings(members: DataFrame) -> DataFrame:
    """Return the postings of lists that span both multiple components and multiple home tiles."""
    postings = members.select(
        "row",
        "load",
        "component",
        xxhash64("home", _block_index()).alias("met"),
        xxhash64("home", col("component") == col("pivot")).alias("camp"),
        explode("probes").alias("value"),
    )
    list_status = postings.groupBy("value").agg(
        (_has_multiple_values("component") & _has_multiple_values("met")).alias("open")
    )
    return checkpoint(lookup(postings, list_status.filter("open"), "value", "inner"))


def _flag_hub_candidates(
    corpus: PinnedCorpus, postings: DataFrame, rule: SimilarityRule, block_shingles: int
) -> DataFrame:
    """Add a `hub` candidate flag. Shingles are counted only for lists larger than one block."""
    is_long = (F.sum("load") > block_shingles).alias("is_long")
    postings = lookup(postings, postings.groupBy("value").agg(is_long), "value")
    long_list_rows = checkpoint(postings.filter("is_long").select("row").distinct())
    if long_list_rows.isEmpty():
        return postings.withColumn("hub", lit(True))

    def count_shingles(block: Block, requests: pa.RecordBatch) -> pa.RecordBatch:
        sets = rule.shingle_sets(block.docs["text"].take(block.places(requests["row"])))
        sizes = np.array([len(shingle_set) for shingle_set in sets], np.int64)
        all_shingles = np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64)
        shingles, first_indices, counts = np.unique(
            all_shingles, return_index=True, return_counts=True
        )
        rows, sizes = (
            np.repeat(values, sizes)[first_indices]
            for values in (requests["row"].to_numpy(), sizes)
        )
        return pa.record_batch(
            {"shingle": shingles, "sets": counts, "row": rows, "size": sizes}
        )

    schema = "shingle long, sets long, row long, size long"
    size = col("size")
    hub_flags = (
        corpus.deliver(
            long_list_rows.withColumn("block", get_block_id("row")),
            count_shingles,
            schema,
        )
        .groupBy("shingle")
        .agg(
            F.sum("sets").alias("sets"),
            F.min("row").alias("row"),
            F.min(size).alias("size"),
        )
        .filter("sets = 1")
        .groupBy("row", "size")
        .agg(rule.allows(size - count("*"), size, size).alias("hub"))
    )
    is_hub = coalesce(col("hub") | ~col("is_long"), lit(True))
    return lookup(postings, checkpoint(hub_flags.drop("size")), "row").withColumn(
        "hub", is_hub
    )


def _assign_cross_component_tiles(
    postings: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign a shared `tile` to each cross-component pair in a posting list if either is a hub."""
    # Re-block each home group by hub flag and membership in the pivot's component, so that hubs
    # and sets outside that component are concentrated in few blocks.
    postings = postings.withColumn("camp", xxhash64("camp", "hub"))
    subgroups = postings.select("camp", "row", "load").distinct().groupBy("camp")
    cells = checkpoint(
        lookup(postings, subgroups.agg(_num_blocks(block_shingles)), "camp")
        .groupBy("value", "hub", xxhash64("camp", _block_index()).alias("block"))
        .agg(
            collect_list("row").alias("rows"),
            when(~_has_multiple_values("component"), F.min("component")).alias("only"),
        )
    )
    return (
        _pair_candidate_cells(cells)
        .groupBy("tile")
        .agg(array_distinct(flatten(collect_list("rows"))).alias("rows"))
        .select("tile", explode("rows").alias("row"))
    )


def _pair_candidate_cells(cells: DataFrame) -> DataFrame:
    """Pair each posting list's outlier cells with all its cells, returning `tile` and `rows`.

    A cell is the part of a posting list within one block. It is an outlier (`strays`) unless its
    `only` component is the list's main component. At least one cell in each pair contains hubs.
    """
    main_component = max_by(
        "only", when(col("only").isNotNull(), F.size("rows"))
    ).alias("main")
    cells = lookup(
        cells, cells.groupBy("value").agg(main_component), "value"
    ).withColumn("strays", coalesce(col("only") != col("main"), lit(True)))
    cell = struct("block", "rows", "only", "strays")
    hub_join_key = explode(when(col("hub"), lit([True, False])).otherwise(lit([True])))
    outlier_cells = cells.filter("strays").select(
        "value", hub_join_key.alias("hub"), cell.alias("a")
    )
    pairs = lookup(
        cells.select("value", "hub", cell.alias("b")),
        outlier_cells,
        ["value", "hub"],
        "inner",
    )
    is_canonical_pair = ~col("b.strays") | (col("a.block") <= col("b.block"))
    is_cross_component = coalesce(col("a.only") != col("b.only"), lit(True))
    tile = xxhash64(least("a.block", "b.block"), greatest("a.block", "b.block"))
    rows = array_union("a.rows", "b.rows")
    return pairs.filter(is_canonical_pair & is_cross_component).select(
        tile.alias("tile"), rows.alias("rows")
    )


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


def _compare(tiles: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Compare sets within each tile and map each changed `component` to its `merged` component."""

    def find_merges(members: pa.Table) -> pa.Table:
        members = members.sort_by([("typicality", "descending"), ("row", "descending")])
        before = members["component"].to_numpy()
        after = Tile(rule, members).merged_components()
        changed, first_indices = np.unique(before[before != after], return_index=True)
        return pa.table(
            {"component": changed, "merged": after[before != after][first_indices]}
        )

    tile_inputs = tiles.select(
        "tile", "row", "component", "typicality", "probes", "shingles"
    )
    return tile_inputs.groupBy("tile").applyInArrow(
        find_merges, "component long, merged long"
    )


def _assign_group_ids(rows: DataFrame) -> DataFrame:
    """Label each `group` with its smallest `doc_id`. Each ungrouped set forms its own group."""
    rows = checkpoint(rows.withColumn("group", coalesce("group", "set_id")))
    first_doc = F.min(struct(doc_id_sort_key(), "row", "doc_id")).alias("first")
    return lookup(rows, rows.groupBy("group").agg(first_doc), "group").select(
        "row",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        (col("row") == col("first.row")).alias("kept"),
    )
