"""Build dense time series from sparse changes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    changes: DataFrame,
    keys: Sequence[str],
    step_col: str,
    last_step: Column | int,
    totals: Mapping[str, str],
    balances: Sequence[str] = (),
) -> DataFrame:
    """Compute running totals with one row per key and time step, from the key's first change through `last_step`.

    `changes` must have at most one row per key and step, which bounds each window partition by the number of
    time steps. `totals` maps each measure to the name of its running total. For steps without a change, the
    measures and `balances` are zero-filled and all other columns are forward-filled.

    Totals are computed on the sparse rows, which are then exploded to fill the gaps, so the dense result is
    never shuffled or sorted.
    """
    end_step = F.lit(last_step)
    key_window = Window.partitionBy(*keys).orderBy(step_col)
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    intervals = changes.filter(F.col(step_col) <= end_step).select(
        "*",
        *(
            F.sum(measure).over(cumulative_window).alias(total)
            for measure, total in totals.items()
        ),
        F.coalesce(F.lead(step_col).over(key_window) - 1, end_step).alias("_until"),
    )
    dense = intervals.select(
        "*", F.explode(F.sequence(step_col, "_until")).alias("_step")
    )
    zero_filled_cols = {
        name: F.expr(f"IF(_step = `{step_col}`, `{name}`, 0)")
        for name in (*totals, *balances)
    }
    return dense.withColumns({**zero_filled_cols, step_col: F.col("_step")}).drop(
        "_step", "_until"
    )
