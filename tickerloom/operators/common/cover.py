"""Apply balance movements in order, rejecting those with insufficient funds.

A window function cannot express this: a rejected order affects every later order. Spark sorts each
key's rows, and `books.Bookkeeper` evaluates them batch by batch using running sums.

A hot key is split into slices that are evaluated in parallel from *speculative* opening balances.
For each account, a slice reports its net change and the range of opening balances for which its
results are valid. Summing the net changes of preceding slices gives a better estimate, and only
slices whose range excludes it are recomputed. Each round finalizes the first stale slice of every
key, so the result equals that of a sequential pass. A few rejections converge in a round or two.
A key that is always close to overdraft takes one round per slice, since each decision then depends
on the previous one. All other keys skip this process and are evaluated once, without joins.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, inline, lit, struct, when

from tickerloom.functions.numbers import zero_if_null, total
from tickerloom.operators.common.books import Bookkeeper
from tickerloom.operators.common.hot_groups import (
    GROUP_COLUMN,
    SLICE_COLUMN,
    may_have_hot_groups,
    plan_slices,
)
from tickerloom.operators.common.keyed import broadcast_if_few_rows, lookup, reshuffled
from tickerloom.operators.common.shipping import pickle_by_value
from tickerloom.session import checkpoint, new_scratch_path

# A task sorts and evaluates this many rows in a few seconds, roughly the overhead of slicing them.
SMALL_GROUP_ROWS = 1_000_000
SLICES_AT_LIMIT = 4
# Writing the hot rows partitioned by slice costs several scans, so defer it for this many rounds.
ROUNDS_BEFORE_STORING = 3


@dataclass(frozen=True)
class Leg:
    """A row's effect on one of its key's accounts. All values must be non-null.

    `opening` is the account's balance before the key's first row, a bigint or `MONEY_TOTAL_TYPE`.
    When `needs_cover` is true, the row is rejected if it would leave a negative balance.
    """

    account: Column
    opening: Column
    change: Column
    needs_cover: Column


def apply_if_covered(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    legs: Mapping[str, Leg],
    largest: float = math.inf,
) -> DataFrame:
    """Add a `covered` flag and a column named after each leg with its balance after the row.

    A rejected row changes no balances. `order` must have no ties. Pass `largest` if an upper bound
    on the rows per key is known.
    """
    slice_plan = None
    if may_have_hot_groups(rows.sparkSession, largest, SMALL_GROUP_ROWS):
        rows = checkpoint(rows)
        slice_plan = plan_slices(rows, [key], order, SMALL_GROUP_ROWS, SLICES_AT_LIMIT)
    rows = rows.withColumns({name: _as_struct(rows, leg) for name, leg in legs.items()})
    leg_names = list(legs)
    if slice_plan is None:
        return _with_balances(_decide(rows, [key], order, leg_names), leg_names)

    def evaluate_slices(slices: DataFrame) -> DataFrame:
        inputs = slices.drop(
            GROUP_COLUMN, "covered", *[f"{name}_after" for name in leg_names]
        )
        return _decide(inputs, [key, SLICE_COLUMN], order, leg_names).withColumn(
            GROUP_COLUMN, struct(key)
        )

    # Initially assume that every slice starts from its key's opening balances.
    speculative = checkpoint(
        evaluate_slices(slice_plan.assign(slice_plan.hot_rows(rows)))
    )
    carries, invalidated = _speculate_carries(speculative, evaluate_slices, leg_names)
    rebased = _with_carries(speculative, carries, leg_names)
    is_invalidated = col(SLICE_COLUMN).isin(invalidated)
    adjusted = {
        f"{name}_after": col(f"{name}_after") + col(name)["carried"]
        for name in leg_names
    }
    valid = rebased.filter(~is_invalidated).withColumns(adjusted)
    hot_results = (
        valid.unionByName(evaluate_slices(rebased.filter(is_invalidated)))
        if invalidated
        else valid
    )
    ordinary_results = _decide(slice_plan.ordinary_rows(rows), [key], order, leg_names)
    return _with_balances(
        ordinary_results.unionByName(hot_results.drop(GROUP_COLUMN, SLICE_COLUMN)),
        leg_names,
    )


def _as_struct(rows: DataFrame, leg: Leg) -> Column:
    dtype = rows.select(leg.opening).schema[0].dataType
    fields = vars(leg) | {
        "account": leg.account.cast("string"),
        "change": leg.change.cast(dtype),
    }
    fields["carried"] = lit(0)
    return struct(*[value.alias(name) for name, value in fields.items()])


def _decide(
    rows: DataFrame, group_cols: list[str], order: Sequence[str], legs: list[str]
) -> DataFrame:
    """Add `covered` and `<leg>_after`, evaluating each group from its own opening balances."""
    pickle_by_value(Bookkeeper)
    new_cols = {
        "covered": lit(True),
        **{f"{leg}_after": col(leg)["opening"] for leg in legs},
    }
    ordered = rows.repartition(*map(reshuffled, group_cols)).sortWithinPartitions(
        *group_cols, *order
    )
    return ordered.mapInArrow(
        Bookkeeper(group_cols, legs).decide, rows.withColumns(new_cols).schema
    )


def _with_balances(decided: DataFrame, legs: list[str]) -> DataFrame:
    return decided.drop(*legs).withColumnsRenamed({f"{leg}_after": leg for leg in legs})


def _stored_by_slice(hot_rows: DataFrame) -> DataFrame:
    """Materialize the rows as Parquet partitioned by slice to enable partition pruning."""
    path = new_scratch_path(hot_rows.sparkSession)
    hot_rows.repartition(SLICE_COLUMN).write.partitionBy(SLICE_COLUMN).parquet(path)
    return hot_rows.sparkSession.read.schema(hot_rows.schema).parquet(path)


def _speculate_carries(
    hot_rows: DataFrame,
    evaluate_slices: Callable[[DataFrame], DataFrame],
    legs: list[str],
) -> tuple[DataFrame, list[int]]:
    """Return the converged `carried` per slice and account, and all slices ever invalidated."""
    window = Window.partitionBy(GROUP_COLUMN, "leg", "account").orderBy(SLICE_COLUMN)
    carried = total(
        F.sum("net").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    is_stale = (col("carried") < col("least")) | (col("carried") >= col("beyond"))
    stale_slices = collect_set(when(is_stale, col(SLICE_COLUMN)))

    summaries = _reports(hot_rows, legs)
    invalidated = set()
    for round_number in count(1):
        carries = checkpoint(summaries.withColumn("carried", carried))
        # Safe to collect: there are at most a few hot keys and slices per shuffle partition.
        key_stats = (
            carries.groupBy(GROUP_COLUMN).agg(stale_slices, F.count("*")).collect()
        )
        estimates = broadcast_if_few_rows(
            carries, sum(row_count for *_, row_count in key_stats)
        )
        if not (
            stale_by_key := [sorted(slices) for _, slices, _ in key_stats if slices]
        ):
            return estimates, sorted(invalidated)

        # Back off speculation exponentially to bound wasted work when estimates keep failing.
        slice_limit = None if round_number.bit_count() == 1 else 1
        scheduled = [
            slice_id for slices in stale_by_key for slice_id in slices[:slice_limit]
        ]
        if round_number == ROUNDS_BEFORE_STORING + 1:
            hot_rows = _stored_by_slice(hot_rows)
        is_scheduled = col(SLICE_COLUMN).isin(scheduled)
        recomputed = evaluate_slices(
            _with_carries(hot_rows.filter(is_scheduled), estimates, legs)
        )
        summaries = (
            carries.filter(~is_scheduled)
            .drop("carried")
            .union(_reports(recomputed, legs))
        )
        invalidated.update(scheduled)


def _with_carries(rows: DataFrame, carries: DataFrame, legs: list[str]) -> DataFrame:
    """Add the slice's carry-in to each leg's opening balance and record it as `carried`."""
    columns = rows.columns
    for leg in legs:
        leg_carries = carries.filter(col("leg") == leg).select(
            GROUP_COLUMN, SLICE_COLUMN, "account", "carried"
        )
        keyed = rows.withColumn("account", col(leg)["account"])
        carried = zero_if_null("carried").cast(
            rows.schema[leg].dataType["opening"].dataType
        )
        opening = col(leg)["opening"] + carried
        updated_leg = (
            col(leg).withField("opening", opening).withField("carried", carried)
        )
        rows = (
            lookup(keyed, leg_carries, [GROUP_COLUMN, SLICE_COLUMN, "account"])
            .withColumn(leg, updated_leg)
            .select(columns)
        )
    return rows


def _reports(decided: DataFrame, legs: list[str]) -> DataFrame:
    """Return the `net` change and valid carry-in range `[least, beyond)` per slice and account."""

    def summarize_leg(name: str) -> Column:
        leg, covered = col(name), col("covered")
        balance_if_applied = col(f"{name}_after") + when(covered, 0).otherwise(
            leg["change"]
        )
        required_carry = total(leg["carried"] - balance_if_applied)
        return struct(
            lit(name).alias("leg"),
            leg["account"].alias("account"),
            total(when(covered, leg["change"])).alias("net"),
            when(leg["needs_cover"] & covered, required_carry).alias("least"),
            when(leg["needs_cover"] & (balance_if_applied < 0), required_carry).alias(
                "beyond"
            ),
        )

    entries = decided.select(
        GROUP_COLUMN, SLICE_COLUMN, inline(array(*map(summarize_leg, legs)))
    )
    return entries.groupBy(GROUP_COLUMN, SLICE_COLUMN, "leg", "account").agg(
        F.sum("net").alias("net"),
        F.max("least").alias("least"),
        F.min("beyond").alias("beyond"),
    )
