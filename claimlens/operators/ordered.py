"""Order-dependent operators that stay parallel on very large ordered partitions.

A window over a whole file puts the whole file into one task. These operators split each
ordered partition into blocks of consecutive rows, work inside the blocks in parallel,
carry what crosses a block boundary through a small per-block table (one row per block),
and join that back. The result equals the plain window's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per block: large enough that the per-block table stays small, small enough that a
# block fits comfortably in one task.
DEFAULT_BLOCK_ROWS = 1_000_000


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where null equals null (sheet names may be null), keeping the
    left key columns once."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def fill_down(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    values: dict[str, Column],
    inclusive: bool = True,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add each ``values`` column filled downward: the nearest non-null value at or above
    the row (strictly above when ``inclusive`` is off) within its partition, in
    ``order_col`` order. ``order_col`` must be an integer position."""
    names = list(values)
    blk = F.floor(F.col(order_col) / F.lit(block_rows)).cast("bigint")
    base = df.withColumn("_blk", blk).withColumns({f"_v_{n}": v for n, v in values.items()})
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*partition_cols, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, end)
    local = base.withColumns({f"_l_{n}": F.last(f"_v_{n}", ignorenulls=True).over(w) for n in names})
    summary = base.groupBy(*partition_cols, "_blk").agg(
        *[F.max_by(f"_v_{n}", F.when(F.col(f"_v_{n}").isNotNull(), F.col(order_col))).alias(f"_b_{n}") for n in names]
    )
    wb = Window.partitionBy(*partition_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *partition_cols, "_blk", *[F.last(f"_b_{n}", ignorenulls=True).over(wb).alias(f"_c_{n}") for n in names]
    )
    joined = join_null_safe(local, carry, [*partition_cols, "_blk"])
    out = joined.withColumns({n: F.coalesce(F.col(f"_l_{n}"), F.col(f"_c_{n}")) for n in names})
    return out.drop("_blk", *[f"_{p}_{n}" for p in "vlc" for n in names])


def positions(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    name: str = "position",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its partition in
    ``order_col`` order (ties broken arbitrarily), without one task per partition:
    row numbers within blocks plus the row counts of earlier blocks."""
    blk = F.floor(F.col(order_col) / F.lit(block_rows)).cast("bigint")
    base = df.withColumn("_blk", blk)
    w = Window.partitionBy(*partition_cols, "_blk").orderBy(order_col)
    local = base.withColumn("_rn", F.row_number().over(w))
    counts = base.groupBy(*partition_cols, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(*partition_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*partition_cols, "_blk", F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_off"))
    joined = join_null_safe(local, offsets, [*partition_cols, "_blk"])
    return joined.withColumn(name, (F.col("_off") + F.col("_rn")).cast("bigint")).drop("_blk", "_rn", "_off")
