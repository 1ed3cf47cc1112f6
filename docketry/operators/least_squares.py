"""Conjugate gradient solver for weighted least squares over named unknowns, e.g. one per judge."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr, zeroifnull

from docketry.sources.scratch import materialize

# Each iteration broadcasts one value per unknown and collects one back to the driver.
MAX_UNKNOWNS = 1_000_000


class NotConvergedError(ArithmeticError):
    """Raised when the solver reaches its iteration limit before the residual is within tolerance."""


def solve_pairwise(
    equations: DataFrame, tolerance: float = 1e-11, max_steps: int = 1_000
) -> DataFrame:
    """Return the least-squares `value` of each `unknown` in `left + factor * right = target`.

    `left` and `right` name two different unknowns; `right` is null in a single-variable equation.
    Each squared error is weighted by `weight`, and the equations must determine every unknown.

    The solver is matrix-free: the equations stay distributed and each iteration is one pass over
    them. It returns only once the recomputed residual is within `tolerance` for every unknown.
    """
    equations = equations.withColumns(
        {
            "right": coalesce("right", "left"),
            "factor": zeroifnull("factor").cast("double"),
        }
    )
    unknowns = (
        equations.selectExpr(
            "stack(2, left, 1D, right, factor) AS (unknown, part)", "*"
        )
        .groupBy("unknown")
        .agg(
            expr("sum(weight * part * part) AS diagonal"),
            expr("sum(weight * part * target) AS goal"),
        )
        .limit(MAX_UNKNOWNS + 1)
        .toArrow()
        .sort_by("unknown")
    )
    if len(unknowns) > MAX_UNKNOWNS:
        raise ValueError(f"there are more than {MAX_UNKNOWNS} unknowns")
    spark = equations.sparkSession
    names = unknowns.select(["unknown"])
    index_lookup = broadcast(
        spark.createDataFrame(names.append_column("i", [np.arange(len(names))]))
    )
    indexed_equations = materialize(
        equations.join(index_lookup.toDF("left", "i"), "left")
        .join(index_lookup.toDF("right", "j"), "right")
        .selectExpr("i", "j", "factor", "double(weight)")
        .hint("rebalance")
    )

    diagonal = unknowns["diagonal"].to_numpy()
    rhs = unknowns["goal"].to_numpy()
    solution = direction = np.zeros(len(rhs))
    residual, rho = rhs, 1.0

    def has_converged(residual: np.ndarray) -> bool:
        scale = np.abs(rhs).max(initial=0) + diagonal * np.abs(solution)
        return (np.abs(residual) <= tolerance * scale).all()

    for _ in range(max_steps):
        if has_converged(residual) and has_converged(
            residual := rhs - _normal_matvec(indexed_equations, solution)
        ):
            return spark.createDataFrame(names.append_column("value", [solution]))
        prev_rho = rho
        rho = residual @ (residual / diagonal)
        direction = residual / diagonal + rho / prev_rho * direction
        matvec = _normal_matvec(indexed_equations, direction)
        step_size = rho / (direction @ matvec)
        solution, residual = (
            solution + step_size * direction,
            residual - step_size * matvec,
        )
    raise NotConvergedError(
        f"the residual is {np.abs(residual).max():g} after {max_steps} steps"
    )


def _normal_matvec(indexed_equations: DataFrame, vector: np.ndarray) -> np.ndarray:
    """Multiply the matrix of the normal equations by a vector."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(vector))
        for batch in batches:
            left, right, factor, weight = (
                column.to_numpy() for column in batch.columns
            )
            weighted_fit = weight * (vector[left] + factor * vector[right])
            np.add.at(sums, left, weighted_fit)
            np.add.at(sums, right, factor * weighted_fit)
        yield pa.record_batch({"i": np.flatnonzero(sums), "term": sums[sums != 0]})

    totals = (
        indexed_equations.mapInArrow(compute_partial_sums, "i long, term double")
        .groupBy("i")
        .sum("term")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(vector))
