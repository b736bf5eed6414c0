"""Accept or reject sorted batches of movements within a task, using exact integer arithmetic.

Running sums give each account's optimistic balance, assuming no row is rejected. The actual balance
differs by the sum of rejected changes so far, which is constant within a block with no rejections.
Each account's minimum running sum in a block therefore shows whether the whole block is covered,
and only blocks containing a rejection are scanned row by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_ROWS = 64


class Bookkeeper:
    """Checks funds in batches sorted by `group_cols`, carrying balances across batch boundaries."""

    def __init__(self, group_cols: list[str], legs: list[str]) -> None:
        self._lane, self._legs = group_cols, legs

    def decide(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each non-empty batch with a `covered` flag and the balance after each leg."""
        current_key, balances = None, {}
        for batch in filter(len, batches):
            first_key, last_key = (
                batch.select(self._lane).take([0, len(batch) - 1]).to_pylist()
            )
            group_ids, accounts, account_keys = self._number_accounts(batch)
            openings = self._amounts(batch, "opening")
            changes = self._amounts(batch, "change")
            initial = np.empty(len(account_keys), object)
            initial[accounts] = openings
            if first_key == current_key:
                for account in np.unique(accounts[group_ids == 0]).tolist():
                    initial[account] = balances.get(
                        account_keys[account], initial[account]
                    )
            # Fall back to Python integers if a sum could overflow int64.
            fits_int64 = (
                np.abs(initial.astype(float)).max()
                + np.abs(changes.astype(float)).sum()
                < 2**62
            )
            dtype = np.int64 if fits_int64 else object
            initial = initial.astype(dtype)
            changes = changes.astype(dtype)

            needs_cover = np.column_stack(
                [batch[leg].field("needs_cover") for leg in self._legs]
            )
            optimistic = initial[accounts] + running_sums(accounts, changes)
            covered = compute_covered_mask(
                group_ids, accounts, changes, optimistic, needs_cover
            )
            actual = initial[accounts] + running_sums(
                accounts, changes * covered[:, None]
            )

            if last_key != current_key:
                current_key, balances = last_key, {}
            closing = (
                values[group_ids == group_ids[-1]].ravel().tolist()
                for values in (accounts, actual)
            )
            balances |= {
                account_keys[account]: balance
                for account, balance in dict(zip(*closing)).items()
            }
            batch = batch.append_column("covered", pa.array(covered))
            for leg, values in zip(self._legs, actual.T):
                arrow_type = batch[leg].field("opening").type
                batch = batch.append_column(
                    f"{leg}_after", _from_unscaled(values, arrow_type)
                )
            yield batch

    def _number_accounts(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, list]:
        """Return each row's group id, each leg's account id, and each account's (leg, name) key."""
        keys = [
            pc.dictionary_encode(batch[name], "encode").indices for name in self._lane
        ]
        group_ids = np.cumsum(
            np.diff(np.column_stack(keys), axis=0, prepend=0).any(axis=1)
        )
        accounts, account_keys = [], []
        for leg in self._legs:
            encoded = batch[leg].field("account").dictionary_encode()
            packed_keys = group_ids << 32 | encoded.indices.to_numpy()
            unique_keys, inverse = np.unique(packed_keys, return_inverse=True)
            accounts.append(inverse + len(account_keys))
            names = encoded.dictionary.to_numpy(zero_copy_only=False)[
                unique_keys & 0xFFFFFFFF
            ]
            account_keys += zip([leg] * len(names), names)
        return group_ids, np.column_stack(accounts), account_keys

    def _amounts(self, batch: pa.RecordBatch, field: str) -> np.ndarray:
        return np.column_stack(
            [_to_unscaled(batch[leg].field(field)) for leg in self._legs]
        )


def running_sums(accounts: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """Return the per-account cumulative sum of changes for each row and leg."""
    order = np.argsort(accounts, axis=None, kind="stable")
    sums = np.cumsum(changes.ravel()[order])
    sizes = np.bincount(accounts.ravel())
    offsets = np.cumsum(sizes) - sizes
    result = np.empty_like(sums)
    result[order] = sums - np.repeat(
        sums[offsets] - changes.ravel()[order[offsets]], sizes
    )
    return result.reshape(changes.shape)


def compute_covered_mask(
    group_ids: np.ndarray,
    accounts: np.ndarray,
    changes: np.ndarray,
    optimistic: np.ndarray,
    needs_cover: np.ndarray,
) -> np.ndarray:
    """Return a mask of accepted rows. All inputs except `group_ids` have one column per leg."""
    covered = np.ones(len(group_ids), bool)
    may_overdraw = np.isin(
        group_ids, group_ids[(needs_cover & (optimistic < 0)).any(axis=1)]
    )
    rows, legs = np.nonzero(needs_cover & may_overdraw[:, None])
    debit_accounts = accounts[rows, legs]
    balances = optimistic[rows, legs]
    blocks = rows // BLOCK_ROWS + group_ids[rows]

    by_balance = np.argsort(balances, kind="stable")
    _, first_idx = np.unique(
        (blocks << 32 | debit_accounts)[by_balance], return_index=True
    )
    min_idx = by_balance[first_idx]
    minima = list(zip(debit_accounts[min_idx].tolist(), balances[min_idx].tolist()))
    block_ids = np.append(np.unique(blocks), len(group_ids) + group_ids[-1])
    min_offsets, debit_offsets = (
        np.searchsorted(ids, block_ids).tolist() for ids in (blocks[min_idx], blocks)
    )

    refused = [0] * (accounts.max() + 1)
    for block in range(len(block_ids) - 1):
        if any(
            minimum < refused[account]
            for account, minimum in minima[min_offsets[block] : min_offsets[block + 1]]
        ):
            span = slice(debit_offsets[block], debit_offsets[block + 1])
            draws = zip(
                rows[span].tolist(),
                debit_accounts[span].tolist(),
                balances[span].tolist(),
            )
            covered[walk_block(draws, accounts, changes, refused)] = False
    return covered


def walk_block(
    draws: Iterator[tuple[int, int, int]],
    accounts: np.ndarray,
    changes: np.ndarray,
    refused: list,
) -> list[int]:
    """Return the rows with insufficient funds, adding their changes to `refused` in place."""
    rejected_rows = []
    for row, debit_account, optimistic in draws:
        if optimistic < refused[debit_account] and row not in rejected_rows[-1:]:
            rejected_rows.append(row)
            for account, change in zip(accounts[row].tolist(), changes[row].tolist()):
                refused[account] += change
    return rejected_rows


def _to_unscaled(amounts: pa.Array) -> np.ndarray:
    """Convert decimals to their unscaled integer values. Integer values are unchanged."""
    if pa.types.is_decimal(amounts.type):
        amounts = amounts.view(pa.decimal128(38, 0))
    try:
        return amounts.cast(pa.int64()).to_numpy()
    except pa.ArrowInvalid:
        return np.array([int(amount) for amount in amounts.to_pylist()], object)


def _from_unscaled(amounts: np.ndarray, kind: pa.DataType) -> pa.Array:
    unscaled_type = pa.decimal128(38, 0)
    unscaled = (
        pa.array(amounts.tolist(), unscaled_type)
        if amounts.dtype == object
        else pa.array(amounts)
    )
    return (
        unscaled.cast(unscaled_type).view(kind)
        if pa.types.is_decimal(kind)
        else unscaled.cast(kind)
    )
