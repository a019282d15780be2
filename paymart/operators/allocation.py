"""Allocation of counts with an unknown row or column to the known cells of a small contingency table."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

_TOLERANCE = 1e-12
_ROUNDING = 8 * np.finfo(float).eps

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def allocate_unknown(
    counts: DataFrame,
    table: str,
    row: str,
    column: str,
    count_col: str,
    max_steps: int = 200,
) -> DataFrame:
    """Return the cells with a known row and column, adding an `estimated` count that includes allocated unknowns.

    `counts` has one positive count per `table`, `row` and `column`, where null means unknown. A count with an unknown
    key is allocated to the cells that match its known key, in proportion to their estimates, and is dropped if none
    match. Each table is solved in a single task, so rows and columns must have low, fixed cardinality. The job fails
    if a table has not converged after `max_steps` iterations.
    """

    def allocate(group: pa.Table) -> pa.Table:
        keys = list(zip(group[row].to_pylist(), group[column].to_pylist(), strict=True))
        is_known = [None not in key for key in keys]
        cells = [key for key in keys if None not in key]
        match_mask = np.array(
            [
                [r in (None, cell[0]) and c in (None, cell[1]) for cell in cells]
                for r, c in keys
            ]
        )
        has_match = match_mask.any(axis=1)
        observed_counts = group[count_col].to_numpy()[has_match].astype(float)
        estimates = (
            _solve_fixed_point(match_mask[has_match], observed_counts, max_steps)
            if cells
            else []
        )
        return group.filter(is_known).append_column(
            "estimated", pa.array(estimates, pa.float64())
        )

    schema = ", ".join(f"{name} {dtype}" for name, dtype in counts.dtypes)
    return counts.groupBy(table).applyInArrow(allocate, f"{schema}, estimated double")


def _solve_fixed_point(
    match_mask: np.ndarray, counts: np.ndarray, max_steps: int
) -> np.ndarray:
    """Find the fixed point of allocating each count to its matching cells in proportion to their estimates.

    Iterating the allocation is the EM algorithm (Dempster, Laird and Rubin, 1977), which converges slowly when most
    counts are unknown. The fixed point maximises a concave likelihood, so each EM step is followed by a Newton step.
    """

    def compute_shares(estimates: np.ndarray) -> np.ndarray:
        weights = match_mask * estimates
        return weights / weights.sum(axis=1, keepdims=True)

    estimates = counts @ compute_shares(np.ones(match_mask.shape[1]))
    for _ in range(max_steps):
        shares = compute_shares(estimates)
        residual = counts @ shares - estimates
        # When known counts are tiny relative to unknown ones, further Newton steps only amplify rounding error.
        if (np.abs(residual) <= _ROUNDING * estimates).all():
            return estimates
        step = np.linalg.lstsq(shares.T @ (counts[:, None] * shares), residual)[0]
        step *= 0.9 / max(0.9, -step.min())
        while (
            np.abs(step).max() > _TOLERANCE
            and counts @ np.log1p(shares @ step) < estimates @ step
        ):
            step /= 2
        estimates = counts @ compute_shares(estimates * (1 + step))
        if np.abs(step).max() <= _TOLERANCE:
            return estimates
    raise ArithmeticError(f"the allocation has not converged in {max_steps} steps")
