"""Solve an absorbing Markov chain with any number of states from its sparse transition counts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.workers import ship_library

MAX_DENSE_STATES = 512
CELLS_PER_TASK = 1 << 20
_TOLERANCE = 1e-13
_SOLUTION_SCHEMA = "state string, wins double, visits double"


def solve_absorbing_chain(transitions: DataFrame) -> DataFrame:
    """Return each starting ``state``'s success probability (``wins``) and expected ``visits`` to itself.

    ``transitions`` holds the ``count`` of transitions from each ``state`` to each ``next_state``. A null ``next_state``
    marks absorption, and ``won`` counts the successful absorptions. States are assigned to blocks round-robin. Each
    task receives all distinct transitions and iteratively solves its own block, which avoids building the full
    state-by-state matrix.
    """
    ship_library(transitions.sparkSession)
    num_transitions, num_states = transitions.agg(
        F.count("*"), F.count_distinct("state")
    ).first()
    num_blocks = max(1, min(num_states, num_transitions * num_states // CELLS_PER_TASK))

    def solve_block(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        totals = table.group_by("state").aggregate([("count", "sum"), ("won", "sum")])
        totals = totals.sort_by([("count_sum", "descending"), ("state", "ascending")])
        out_counts = totals["count_sum"].to_numpy()
        transient = table.filter(pc.is_valid(table["next_state"]))
        source, target = (
            pc.index_in(transient[name], totals["state"]).to_numpy()
            for name in ("state", "next_state")
        )
        idx = np.arange(key[0].as_py(), len(out_counts), num_blocks)
        rewards = np.zeros((len(out_counts), len(idx) + 1))
        rewards[idx, np.arange(len(idx))], rewards[:, -1] = (
            1,
            totals["won_sum"].to_numpy() / out_counts,
        )
        result = _solve_expected_rewards(
            source, target, transient["count"].to_numpy() / out_counts[source], rewards
        )
        return pa.table(
            {
                "state": totals["state"].take(idx),
                "wins": result[idx, -1],
                "visits": result[idx].diagonal(),
            }
        )

    replicated = transitions.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    return (
        replicated.repartition(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(solve_block, _SOLUTION_SCHEMA)
    )


def _solve_expected_rewards(
    source: np.ndarray, target: np.ndarray, probs: np.ndarray, rewards: np.ndarray
) -> np.ndarray:
    """Solve ``x = Q x + rewards`` directly for the most frequently visited states and iteratively for the rest."""
    num_dense = min(len(rewards), MAX_DENSE_STATES)
    is_dense = (source < num_dense) & (target < num_dense)
    dense = np.eye(num_dense)
    dense[source[is_dense], target[is_dense]] -= probs[is_dense]
    dense = np.linalg.inv(dense)
    propagate = _make_sparse_multiplier(
        source[~is_dense], target[~is_dense], probs[~is_dense]
    )
    total, residual = np.zeros_like(rewards), rewards
    while residual.max(initial=0) > _TOLERANCE:
        if residual[:num_dense].any():
            residual[:num_dense] = dense @ residual[:num_dense]
        total += residual
        residual = propagate(residual)
    return total


def _make_sparse_multiplier(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    order = np.argsort(rows)
    nonempty_rows, row_offsets = np.unique(rows[order], return_index=True)

    def multiply(matrix: np.ndarray) -> np.ndarray:
        product = np.zeros_like(matrix)
        product[nonempty_rows] = np.add.reduceat(
            values[order, None] * matrix[columns[order]], row_offsets
        )
        return product

    return multiply
