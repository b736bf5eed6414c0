"""Hash-partition portfolios into bounded-size blocks whose count scales with the data."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, when, xxhash64

from tickerloom.operators.common.keyed import broadcast_if_few_rows
from tickerloom.session import checkpoint

BLOCK = "block"
BLOCK_ROWS = 200_000


class BlockLayout(NamedTuple):
    """Layout of `whole` blocks for unsplit portfolios, then `shared` blocks for `large` ones."""

    whole: int
    shared: int
    large: DataFrame

    @classmethod
    def sized_for(cls, rows: DataFrame) -> BlockLayout:
        """Build a layout with about `BLOCK_ROWS` rows per block, or fewer to use all cores."""
        sizes = checkpoint(rows.groupBy("portfolio_id").count())
        size = col("count")
        is_large = size > BLOCK_ROWS // 4
        small_rows, large_rows, large_count = sizes.agg(
            F.sum(when(~is_large, size)),
            F.sum(when(is_large, size)),
            count_if(is_large),
        ).first()
        large = sizes.filter(is_large).select(
            "portfolio_id", lit(True).alias("is_large")
        )
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        return cls(
            max(parallelism, math.ceil((small_rows or 0) / BLOCK_ROWS)),
            math.ceil((large_rows or 0) / BLOCK_ROWS),
            broadcast_if_few_rows(large, large_count),
        )

    def assign(self, rows: DataFrame, split_key: str) -> DataFrame:
        """Add the `BLOCK` column, splitting large portfolios by the hash of `split_key`."""
        whole_block = pmod(xxhash64("portfolio_id"), self.whole)
        if not self.shared:
            return rows.withColumn(BLOCK, whole_block)
        shared_block = self.whole + pmod(xxhash64(split_key), self.shared)
        block = when(col("is_large"), shared_block).otherwise(whole_block)
        flagged = rows.join(self.large, "portfolio_id", "left")
        return flagged.select(*rows.columns, block.alias(BLOCK))
