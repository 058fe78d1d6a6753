"""Generic relational helpers: projection, table shape and previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_columns(
    df: DataFrame,
    select: Sequence[str | Column] | None = None,
    assign: Mapping[str, Column] | None = None,
    drop: Sequence[str] | None = None,
) -> DataFrame:
    """Select and reorder columns, then add or overwrite ``assign`` columns, then drop ``drop``.

    Overwritten columns keep their position; new columns are appended.  All three steps
    are projections, so Catalyst prunes whatever is unused from the scan.
    """
    out = df.select(*select) if select else df
    if assign:
        out = out.withColumns(dict(assign))
    if drop:
        out = out.drop(*drop)
    return out


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """One row: table_name, row_count (every row, copies included) and column_count."""
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
    )


def preview_rows(df: DataFrame, n: int = 5, order: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows in a stable order (a per-partition top-k, not a full sort)."""
    return (df.orderBy(*order) if order else df).limit(n)
