"""Fill missing values in ordered series of any length.

A window over a whole series would run in a single task. Instead, each series is split into blocks
that are processed independently. The series-wide window sees only one summary row per block, with
its length and its first and last non-null values, so gaps of any length are still filled exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, zeroifnull

from metermill.operators.frames import filter_not_null
from metermill.operators.ordering import SortKeys


def fill_missing(
    rows: DataFrame,
    *,
    series: Sequence[str],
    block: str,
    order: SortKeys,
    linear: Sequence[str] = (),
    carried: Sequence[str] = (),
    copies: str | None = None,
    axis: str | None = None,
) -> DataFrame:
    """Fill nulls from the nearest preceding and following non-null values in their series.

    Leading and trailing nulls take the nearest non-null value. A column that is entirely null
    within a series stays null.

    Args:
        rows: The DataFrame to fill. Rows with a null series key or block are dropped.
        series: The columns that identify a series.
        block: A column that increases with ``order`` and splits a series into task-sized blocks,
            such as the date.
        order: The sort keys within a block.
        linear: Columns to fill by linear interpolation.
        carried: Columns to forward-fill.
        copies: A column with the number of identical consecutive rows that each row represents.
            The row is filled as the first of them would be.
        axis: A numeric column, such as elapsed time, along which to interpolate. By default
            rows are evenly spaced.
    """
    block_keys = [*series, block]
    block_window = Window.partitionBy(*block_keys)
    series_window = Window.partitionBy(*series)
    rows_before = _preceding_frame(block_window.orderBy(*order))
    rows_after = _preceding_frame(block_window.orderBy(desc("_place")))
    blocks_before = _preceding_frame(series_window.orderBy(block))
    blocks_after = _preceding_frame(series_window.orderBy(desc(block)))

    # Each row spans _start to _end, relative to its block's _offset within the series.
    run_length = col(copies) if copies else lit(1)
    position = col("_place")
    start, end = (
        (col(axis), col(axis)) if axis else (position, position + run_length - 1)
    )
    positioned = (
        filter_not_null(rows, block_keys)
        .withColumn("_place", zeroifnull(F.sum(run_length).over(rows_before)))
        .withColumns({"_start": start, "_end": end})
    )

    block_aggregates = [(lit(0) if axis else F.sum(run_length)).alias("_length")]
    in_block_cols = {}
    cross_block_cols = {}
    filled_cols = {}
    for i, name in enumerate([*linear, *carried]):
        value_sql = f"`{name}`"
        rank_sql, start_sql, end_sql = (
            f"if({value_sql} IS NULL, NULL, {position_col})"
            for position_col in ("_place", "_start", "_end")
        )
        block_aggregates += [
            expr(f"min({start_sql}) AS _first{i}_at"),
            expr(f"min_by({value_sql}, {rank_sql}) AS _first{i}"),
            expr(f"max({end_sql}) AS _last{i}_at"),
            expr(f"max_by({value_sql}, {rank_sql}) AS _last{i}"),
        ]
        in_block_cols |= _last_known_columns(
            f"_previous{i}", value_sql, end_sql, rows_before
        )
        in_block_cols |= _last_known_columns(
            f"_next{i}", value_sql, start_sql, rows_after
        )
        cross_block_cols |= _last_known_columns(
            f"_earlier{i}", f"_last{i}", f"_offset + _last{i}_at", blocks_before
        )
        cross_block_cols |= _last_known_columns(
            f"_later{i}", f"_first{i}", f"_offset + _first{i}_at", blocks_after
        )
        filled_cols[name] = _fill_expr(value_sql, i, on_line=name in linear)

    block_boundaries = (
        positioned.groupBy(*block_keys)
        .agg(*block_aggregates)
        .withColumn("_offset", zeroifnull(F.sum("_length").over(blocks_before)))
        .withColumns(cross_block_cols)
        .select(*block_keys, "_offset", *cross_block_cols)
    )
    return (
        positioned.withColumns(in_block_cols)
        .join(block_boundaries, block_keys, "left")
        .select(*(filled_cols.get(name, name) for name in rows.columns))
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _last_known_columns(
    name: str, value_sql: str, position_sql: str, window: WindowSpec
) -> dict[str, Column]:
    """Return columns for the last non-null value in ``window`` and its position."""
    return {
        name: expr(f"last({value_sql}, true)").over(window),
        f"{name}_at": expr(f"last({position_sql}, true)").over(window),
    }


def _fill_expr(value_sql: str, index: int, *, on_line: bool) -> Column:
    prev_value = f"coalesce(_previous{index}, _earlier{index})"
    next_value = f"coalesce(_next{index}, _later{index})"
    candidates = [value_sql, prev_value, next_value]
    if on_line:
        prev_position = f"coalesce(_previous{index}_at, _earlier{index}_at - _offset)"
        next_position = f"coalesce(_next{index}_at, _later{index}_at - _offset)"
        fraction = (
            f"try_divide(_start - {prev_position}, {next_position} - {prev_position})"
        )
        candidates.insert(
            1, f"{prev_value} + ({next_value} - {prev_value}) * {fraction}"
        )
    return expr(f"coalesce({', '.join(candidates)}) AS {value_sql}")
