"""Weighted source mixing by balanced sampling, using the cube method of Deville and Tillé (2004)."""

from __future__ import annotations

import itertools
import math
from collections import deque
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    floor,
    inline,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from spendtrail.llm.frames import (
    limit_arrow_batch_size,
    materialize,
    row_key,
    replicate_by_key,
    word_count,
)
from spendtrail.operators.combine import join_dimension, repeat_rows, union_by_name
from spendtrail.operators.running import add_running_totals

# A mapping from source name to weight, or a sequence of weights assigned to sources round-robin.
Weights = Mapping[str | None, float] | Sequence[float]

# Sampling balances word and document counts, so the flight phase leaves at most this many documents undecided.
_NUM_CONSTRAINTS = 2
_ROUNDING_TOLERANCE = 1e-9


def plan_mix(
    docs: DataFrame,
    weights: Weights = (5, 2, 1),
    max_repeats: int = 3,
    seed: int = 0,
    block_rows: int = 4096,
    total_words: int | None = None,
) -> DataFrame:
    """Compute how many copies of each row to include in a mix of ``total_words``, which defaults to the corpus size.

    The word budget is split across sources by ``weights``. With a mapping, unlisted sources are excluded. With a
    sequence, weights are assigned round-robin to the sources in code point order, nulls last. Each target is capped at
    ``max_repeats`` times the source size and the excess is redistributed by weight. If every source is capped, the mix
    falls short of the budget. Copy counts within a source differ by at most one, and its word and document counts both
    meet their targets to within about one document. If an oversized document prevents this, the word count takes
    priority. The sample depends on ``seed`` and ``block_rows`` but not on the partitioning.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (word count), ``source_size``, ``target``,
    ``copies`` and ``taken`` (size times copies). Null or blank text has size 0, and sources with no words are not
    sampled. Null and duplicate ids are handled like any others, long texts are never truncated, and extra columns are
    ignored. Empty input returns no rows.
    """
    copies, row_count = col("copies"), col("rows")
    base_copies = floor(copies / row_count)
    remainder = copies % row_count
    allocations = [(base_copies + 1, remainder), (base_copies, row_count - remainder)]
    plan = _balanced_sample(
        docs, weights, max_repeats, seed, block_rows, total_words
    ).select(
        "key.doc_id",
        *("source", "size", "source_size", "target"),
        inline(
            array(
                *(
                    struct(per_row.alias("copies"), count.alias("rows"))
                    for per_row, count in allocations
                )
            )
        ),
    )
    return repeat_rows(plan.where(row_count > 0), "rows").withColumn(
        "taken", col("size") * copies
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights = (5, 2, 1),
    max_repeats: int = 3,
    seed: int = 0,
    block_rows: int = 4096,
    total_words: int | None = None,
) -> DataFrame:
    """Build the mix by replicating each row as often as ``plan_mix`` specifies, preserving all columns and ids."""
    copy_counts = _balanced_sample(
        docs, weights, max_repeats, seed, block_rows, total_words
    )
    return replicate_by_key(docs, row_key("text", "source"), copy_counts)


def source_targets(
    sources: DataFrame,
    weights: Weights,
    max_repeats: int,
    total_words: int | None = None,
) -> DataFrame:
    """Add a ``target`` word count per ``source``, given its ``source_size``. There may be too many to collect."""
    if max_repeats < 1 or (total_words or 0) < 0:
        raise ValueError(
            "max_repeats must be at least 1, and total_words not negative."
        )
    weighted = materialize(_with_weights(sources, weights), "source_weights")
    budget = F.sum("source_size") if total_words is None else lit(total_words)
    cap = col("source_size") * max_repeats
    words_per_weight = 0.0
    while True:
        is_capped = cap <= col("weight") * words_per_weight
        remaining = budget - F.sum(when(is_capped, cap).otherwise(0))
        next_estimate = weighted.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            target = least(cap.cast("double"), col("weight") * words_per_weight)
            return weighted.select(*sources.columns, target.alias("target"))
        words_per_weight = next_estimate


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 < weight < math.inf for weight in values):
        raise ValueError("weights must be positive and finite.")
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), value)
            for name, value in zip(weights, values, strict=True)
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = add_running_totals(sources, [asc_nulls_last("source")], {"rank": lit(1)})
    return ranked.withColumn(
        "weight", lit(values)[((col("rank") - 1) % len(values)).cast("int")]
    )


def _balanced_sample(
    docs: DataFrame,
    weights: Weights,
    max_repeats: int,
    seed: int,
    block_rows: int,
    total_words: int | None,
) -> DataFrame:
    """Return one row per distinct document with its input row count (``rows``) and total sampled ``copies``.

    Each source is split into blocks that run the flight phase independently. Undecided documents are regrouped into
    new blocks until the source has a single block, which also runs the landing phase.
    """
    if block_rows <= 2 * _NUM_CONSTRAINTS:
        raise ValueError(f"block_rows must be above {2 * _NUM_CONSTRAINTS}.")
    sizes = limit_arrow_batch_size(docs).select(
        row_key("text", "source"), "source", word_count("text").alias("size")
    )
    units = materialize(
        sizes.groupBy(*sizes.columns).agg(F.count("*").alias("rows")), "document_sizes"
    )
    sources = units.groupBy("source").agg(
        F.sum(col("size") * col("rows")).alias("source_size"),
        F.count("*").alias("undecided"),
    )
    sources = source_targets(sources, weights, max_repeats, total_words)
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    pending = join_dimension(units, sources, "source", nulls_match=True).withColumn(
        "copies", col("rows") * rate
    )

    decided = []
    is_decided = col("copies") == floor("copies")
    max_undecided = sources.agg(F.max("undecided")).first()[0] or 1
    while max_undecided:
        blocks = pending.withColumns(
            {
                "blocks": ceil(col("undecided") / block_rows),
                "draw": xxhash64(lit([seed, len(decided)]), "key"),
            }
        ).withColumn("block", pmod("draw", "blocks"))
        sampled = materialize(
            blocks.groupBy("source", "block").applyInArrow(
                _sample_block, blocks.schema
            ),
            "balanced",
        )
        decided.append(sampled.where(is_decided))
        pending = sampled.where(~is_decided).withColumn(
            "undecided", _NUM_CONSTRAINTS * col("blocks")
        )
        max_undecided = (
            _NUM_CONSTRAINTS * math.ceil(max_undecided / block_rows)
            if max_undecided > block_rows
            else 0
        )
    return union_by_name(*decided).select(
        *units.columns, "source_size", "target", col("copies").cast("long")
    )


def _sample_block(block: pa.Table) -> pa.Table:
    block = block.sort_by([("size", "descending"), ("draw", "ascending")])
    sizes, (base_copies, fractions) = block["size"].to_pylist(), np.divmod(
        block["copies"].to_numpy(), 1
    )
    rng = np.random.default_rng(block["draw"][0].as_py() % (1 << 64))
    probs = run_flight_phase(fractions.tolist(), sizes, rng)
    if block["blocks"][0].as_py() == 1:
        probs = run_landing_phase(probs, sizes)
    return block.set_column(
        block.column_names.index("copies"), "copies", pa.array(base_copies + probs)
    )


def run_flight_phase(
    probs: Sequence[float], sizes: Sequence[int], rng: np.random.Generator
) -> list[float]:
    """Randomly round inclusion probabilities to 0 or 1 until at most two remain undecided.

    Preserves their expected values, their sum and their size-weighted sum. Any three documents have a direction that
    changes neither sum, and a maximal step along it, randomly forward or backward, decides at least one. With ``sizes``
    in descending order, each step uses the two largest undecided documents and the smallest, so those left at the end
    are mid-sized. An oversized document, which two others could barely offset, is balanced against all others at once.
    """
    probs = [_snap_probability(prob) for prob in probs]

    def filter_undecided(units: Iterable[int]) -> list[int]:
        return [unit for unit in units if 0 < probs[unit] < 1]

    pending = deque(filter_undecided(range(len(probs))))
    while len(pending) > _NUM_CONSTRAINTS:
        if sizes[pending[0]] > 2 * sizes[pending[1]] > 0:
            _flight_step(
                probs,
                pending,
                *_plan_oversized_step(
                    np.take(probs, pending), np.take(sizes, pending), rng.random()
                ),
            )
            pending = deque(filter_undecided(pending))
            continue
        units = first, second, last = (
            pending.popleft(),
            pending.popleft(),
            pending.pop(),
        )
        direction = (
            sizes[second] - sizes[last],
            sizes[last] - sizes[first],
            sizes[first] - sizes[second],
        )
        _flight_step(
            probs, units, direction if any(direction) else (1, -1, 0), rng.random()
        )
        pending.extendleft(filter_undecided([second, first]))
        pending.extend(filter_undecided([last]))
    return probs


def run_landing_phase(probs: Sequence[float], sizes: Sequence[int]) -> list[float]:
    """Round the probabilities left by the flight phase, minimizing word count error, then document count error."""
    undecided = [unit for unit, prob in enumerate(probs) if 0 < prob < 1]

    def compute_errors(rounded: dict[int, float]) -> tuple[float, float]:
        errors = {unit: value - probs[unit] for unit, value in rounded.items()}
        return abs(sum(error * sizes[unit] for unit, error in errors.items())), abs(
            sum(errors.values())
        )

    candidates = itertools.product((0.0, 1.0), repeat=len(undecided))
    best = min(
        (dict(zip(undecided, candidate, strict=True)) for candidate in candidates),
        key=compute_errors,
    )
    return [best.get(unit, prob) for unit, prob in enumerate(probs)]


def _flight_step(
    probs: list[float], units: Iterable[int], direction: Iterable[float], draw: float
) -> None:
    """Move ``probs`` in place along ``direction`` until one is 0 or 1. The step is unbiased for a uniform ``draw``."""
    deltas = [
        (unit, delta) for unit, delta in zip(units, direction, strict=True) if delta
    ]
    max_forward = min(((delta > 0) - probs[unit]) / delta for unit, delta in deltas)
    max_backward = min((probs[unit] - (delta < 0)) / delta for unit, delta in deltas)
    step_size = (
        max_forward
        if draw * (max_forward + max_backward) < max_backward
        else -max_backward
    )
    for unit, delta in deltas:
        probs[unit] = _snap_probability(probs[unit] + step_size * delta)


def _plan_oversized_step(
    probs: np.ndarray, sizes: np.ndarray, draw: float
) -> tuple[list[float], float]:
    """Return the direction and random draw for a flight step whose first document is oversized.

    The direction raises that document's probability with the least change to the others. If they cannot preserve both
    sums, the document count constraint is relaxed in favour of the word count. If their words can only offset including
    the document, or only excluding it, the draw is overridden to step that way.
    """
    first_prob = probs[0]
    other_probs = probs[1:]
    constraints = np.stack([sizes, np.ones(len(sizes))])
    weighted_constraints = other_probs * (1 - other_probs) * constraints[:, 1:]
    offset = (
        np.linalg.lstsq(weighted_constraints @ constraints[:, 1:].T, constraints[:, 0])[
            0
        ]
        @ weighted_constraints
    )
    endpoints = other_probs + np.outer([first_prob, first_prob - 1], offset)
    if (
        endpoints.min() < 0
        or endpoints.max() > 1
        or not np.allclose(constraints[:, 1:] @ offset, constraints[:, 0])
    ):
        offset = (
            weighted_constraints[0] * sizes[0] / (weighted_constraints[0] @ sizes[1:])
        )
    can_include = sizes[0] <= probs @ sizes
    can_exclude = sizes[0] <= (1 - probs) @ sizes
    return [1.0, *(-offset).tolist()], (
        draw if can_include == can_exclude else float(can_exclude)
    )


def _snap_probability(prob: float) -> float:
    return (
        0.0
        if prob < _ROUNDING_TOLERANCE
        else 1.0 if prob > 1 - _ROUNDING_TOLERANCE else prob
    )
