"""Column selection and stacking of canonical tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from claimlens.operators.validate import conform


def select_columns(
    df: DataFrame,
    keep: Sequence[str | int] | None = None,
    drop: Sequence[str | int] | None = None,
    rename: Mapping[str | int, str] | None = None,
) -> DataFrame:
    """Keep, drop or rename columns by name or by 0-based position (positions refer to
    ``df``'s columns before any change)."""
    names = list(df.columns)

    def name_of(c: str | int) -> str:
        return names[c] if isinstance(c, int) else c

    out = df
    if keep is not None:
        out = out.select(*[name_of(c) for c in keep])
    if drop:
        out = out.drop(*[name_of(c) for c in drop])
    if rename:
        out = out.withColumnsRenamed({name_of(k): v for k, v in rename.items()})
    return out


def merge_feeds(tables: Iterable[DataFrame]) -> DataFrame:
    """Stack canonical feed tables (union all by name, missing columns as nulls) and
    conform the result to the canonical schema for revalidation."""
    parts = [conform(t) for t in tables]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
