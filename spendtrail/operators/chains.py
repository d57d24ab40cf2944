"""Conversion (absorption) probabilities for each state of an empirical Markov chain.

A state's probability is the weighted mean of its successors' probabilities, giving a sparse linear system with one
equation per state. Block Jacobi iteration solves it regardless of size. States are partitioned into blocks of bounded
size. In each sweep, a task solves one block and emits updated payoffs to the blocks that have transitions into it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    floor,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from spendtrail.operators.combine import (
    join_dimension,
    get_shuffle_partitions,
    union_by_name,
)
from spendtrail.operators.running import add_running_totals
from spendtrail.scratch import checkpoint

# Solving a block of this size takes about 64 MB of arrays per task.
EDGES_PER_BLOCK = 1_000_000
_STEPS_PER_SWEEP = 5_000
_SWEEPS_PER_EXTRAPOLATION = 6
# Blocks are hash-partitioned, so extra partitions reduce collisions.
_TASKS_PER_BLOCK = 2


def conversion_probabilities(
    transitions: DataFrame,
    by: Sequence[str] = (),
    min_blocks: int = 4,
    edges_per_block: int = EDGES_PER_BLOCK,
    tolerance: float = 1e-11,
    max_sweeps: int = 2_000,
) -> DataFrame:
    """Solve one chain per ``by`` group and return the conversion probability (``chance``) of each ``state``.

    ``transitions`` must match the output schema of ``journey_transitions``. It is read several times, so it should be
    checkpointed. Raises ``RuntimeError`` if the solver does not converge within ``max_sweeps``.
    """
    block_keys = [*by, "block"]
    state_keys = [*by, "block", "state"]
    edges_per_block = min(edges_per_block, transitions.count() // min_blocks + 1)
    edges = _partition_into_blocks(transitions, by, edges_per_block)
    is_terminal = isnull("next_state")
    converting_steps = col("converting_steps").cast("double")
    # Assign each edge to its destination block, which has the probability needed to compute its payoff.
    routed_edges = edges.where(~is_terminal).withColumns(
        {"home": col("block"), "block": col("next_block")}
    )
    states = edges.groupBy(*state_keys).agg(
        F.sum("steps").alias("visits"),
        F.sum(when(is_terminal, converting_steps)).alias("payoff"),
        # Cross-block transition counts from converting journeys are a good initial estimate of those edges' payoff.
        F.sum(when(col("block") != col("next_block"), converting_steps)).alias("guess"),
    )
    equations = checkpoint(
        union_by_name(
            states, routed_edges.select(*state_keys, "home", "next_state", "steps")
        )
    )
    estimates = equations.where(isnotnull("guess")).select(
        *state_keys, col("guess").alias("payoff")
    )
    schema = estimates.withColumns(
        {name: col("payoff") for name in ("chance", "change")}
    ).schema.toNullable()
    # Fill nulls so that integer columns do not reach pandas as floats, which lose precision for large IDs.
    non_null_ids = {
        "next_state": coalesce("next_state", "state"),
        "home": coalesce("home", "block"),
    }
    num_partitions = min(
        equations.select(*block_keys).distinct().count() * _TASKS_PER_BLOCK + 1,
        get_shuffle_partitions(edges),
    )

    recent_sweeps: list[DataFrame] = []
    for sweep in range(max_sweeps):
        terms = (
            union_by_name(equations.drop("guess"), estimates)
            .withColumns(non_null_ids)
            .repartition(num_partitions, *block_keys)
        )
        sweep_result = checkpoint(
            terms.groupBy(*block_keys).applyInPandas(
                _make_block_solver(by, tolerance / 100), schema
            )
        )
        if sweep and sweep_result.where(F.abs("change") > tolerance).isEmpty():
            return sweep_result.where(isnotnull("change")).select(
                *by, "state", "chance"
            )
        estimates = sweep_result.drop("change")
        # Skip the first sweep: its initial payoffs are not derived from probabilities, so it is not a true iterate.
        recent_sweeps += [sweep_result] * bool(sweep)
        if len(recent_sweeps) == _SWEEPS_PER_EXTRAPOLATION:
            estimates = _extrapolate(recent_sweeps, state_keys)
            recent_sweeps = []
    raise RuntimeError(f"Conversion chances did not converge in {max_sweeps} sweeps.")


def _partition_into_blocks(
    transitions: DataFrame, by: Sequence[str], edges_per_block: int
) -> DataFrame:
    """Add the source ``block`` and destination ``next_block`` to each transition.

    States are assigned to blocks in order of exit rate. This co-locates the states that a bot cycles through
    repeatedly, so those cycles are solved within one block and need no extra sweeps.
    """
    exit_rate = F.sum(when(isnull("next_state"), col("steps"))) / F.sum("steps")
    destinations = transitions.where(isnotnull("next_state")).select(
        *by, col("next_state").alias("state")
    )
    weight = 1 + count_if(isnull("steps"))
    states = (
        union_by_name(transitions, destinations)
        .groupBy(*by, "state")
        .agg(exit_rate.alias("end_rate"), weight.alias("weight"))
    )
    # States plus incoming edges approximate the total edge count, since nearly every state has a terminal edge.
    blocks = add_running_totals(
        states, ["end_rate", "state"], {"through": col("weight")}, by
    ).select(
        *by,
        "state",
        floor((col("through") - col("weight")) / edges_per_block).alias("block"),
    )
    blocks = checkpoint(blocks)
    next_blocks = blocks.toDF(*by, "next_state", "next_block")
    return join_dimension(
        join_dimension(transitions, blocks, *by, "state"),
        next_blocks,
        *by,
        "next_state",
    )


def _make_block_solver(
    by: Sequence[str], tolerance: float
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the per-block solver. Closures are serialized by value, so executors do not need this package installed."""

    def solve_block(terms: pd.DataFrame) -> pd.DataFrame:
        group_values = {name: terms[name].iloc[0] for name in by}
        is_local = terms["home"] == terms["block"]
        local_terms = terms[is_local]
        incoming_edges = terms[~is_local]
        source_idx, states = pd.factorize(local_terms["state"])
        target_idx = states.get_indexer(local_terms["next_state"])
        steps = local_terms["steps"].fillna(0).to_numpy(float)
        state_inputs = (
            local_terms.reindex(columns=["visits", "payoff", "chance"])
            .astype(float)
            .fillna(0)
        )
        visits, payoff, initial_probs = (
            np.bincount(source_idx, values) for _, values in state_inputs.items()
        )
        probs = initial_probs
        for _ in range(_STEPS_PER_SWEEP):
            previous_probs = probs
            probs = (
                payoff + np.bincount(source_idx, steps * probs[target_idx])
            ) / visits
            if np.abs(probs - previous_probs).max() <= tolerance:
                break
        solution = {
            "block": terms["block"].iloc[0],
            "state": states,
            "chance": probs,
            "change": probs - initial_probs,
        }
        edge_payoffs = (
            incoming_edges["steps"]
            * probs[states.get_indexer(incoming_edges["next_state"])]
        )
        payoff_updates = (
            edge_payoffs.groupby(
                [incoming_edges["home"].rename("block"), incoming_edges["state"]]
            )
            .sum()
            .rename("payoff")
        )
        return pd.concat([pd.DataFrame(solution), payoff_updates.reset_index()]).assign(
            **group_values
        )

    return solve_block


def _extrapolate(sweeps: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Accelerate convergence with reduced rank extrapolation, weighting sweeps to minimize their combined residual.

    This removes the slowly decaying error caused by a few very long journeys.
    """
    sweep_indices = range(len(sweeps))
    history = union_by_name(
        *(df.withColumn("sweep", lit(index)) for index, df in enumerate(sweeps))
    )
    ordered_residuals = sort_array(collect_list(struct("sweep", "change")))[
        "change"
    ].alias("change")
    state_residuals = (
        history.where(isnotnull("change")).groupBy(*keys).agg(ordered_residuals)
    )
    residual = col("change")
    dot_products = state_residuals.agg(
        *(
            F.sum(residual[i] * residual[j])
            for i in sweep_indices
            for j in sweep_indices
        )
    ).first()
    gram = np.reshape(dot_products, (len(sweeps), len(sweeps)))
    scale = 1 / np.sqrt(np.diag(gram))
    weights = scale * np.linalg.solve(
        gram * np.outer(scale, scale) + 1e-14 * np.eye(len(sweeps)), scale
    )
    sweep_weight = lit((weights / weights.sum()).tolist())[col("sweep")]
    # No aggregation is needed here because the next sweep sums the rows for each state.
    return history.select(
        *keys,
        *((sweep_weight * col(name)).alias(name) for name in ("payoff", "chance")),
    )
