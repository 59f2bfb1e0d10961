"""Hitting probabilities for a Markov chain built from observed transitions.

Uses the state reduction algorithm of Grassmann, Taksar and Heyman (1985): states are eliminated
and their incoming transitions redirected until only the target and the terminal state remain. The
method is exact and subtraction-free, so long paths need no extra iterations and lose no precision.

Each iteration partitions the states into blocks by ascending degree and eliminates every state
with no neighbour in an earlier block. Eliminated states in different blocks are never adjacent,
so each block can be solved independently in a single task.
"""

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.operators.joins import lookup_join, anti_join
from kickstand.runtime import materialize, create_small_df

_MOVES = "state string, next_state string, weight double"


def hitting_probabilities(
    transitions: DataFrame, target: str, block_size: int = 500
) -> DataFrame:
    """Return ``visits`` and the ``probability`` of reaching the target for each ``state``.

    ``transitions`` holds transition counts (``moves``) from completed paths, by ``state`` and
    ``next_state``. A null next state ends a path, and the target is absorbing. States that cannot
    reach the target get exactly 0. ``block_size`` controls task size and does not affect results.
    """
    transitions = materialize(transitions, "moves")
    chain = transitions.where(F.col("state") != target).selectExpr(
        "state", "next_state", "double(moves) AS weight"
    )
    exits_by_pass = []
    while num_states := chain.select("state").distinct().count():
        exits_by_pass.append(
            materialize(_exits(chain, math.ceil(num_states / block_size)), "exits")
        )
        chain = materialize(_eliminate_states(chain, exits_by_pass[-1]), "chain")

    solved = [
        create_small_df(
            transitions.sparkSession,
            [(target, 1.0)],
            "state string, probability double",
        )
    ]
    probability = F.sum(F.col("weight") * F.col("probability")).alias("probability")
    for exits in reversed(exits_by_pass):
        next_probs = reduce(DataFrame.union, solved).withColumnRenamed(
            "state", "next_state"
        )
        probs = (
            lookup_join(exits, next_probs, ("next_state",), "inner")
            .groupBy("state")
            .agg(probability)
        )
        solved.append(materialize(probs, "chances"))
    visits = transitions.groupBy("state").agg(F.sum("moves").alias("visits"))
    return visits.join(reduce(DataFrame.union, solved), "state", "left").fillna(
        0.0, ["probability"]
    )


def _exits(chain: DataFrame, blocks: int) -> DataFrame:
    """Return exit probabilities from the states eliminated in this pass to the remaining ones."""
    edges = chain.selectExpr(
        "stack(2, state, next_state, next_state, state) AS (state, neighbour)"
    )
    degrees = (
        edges.groupBy("state").count().join(chain.select("state").distinct(), "state")
    )
    ranked = degrees.repartitionByRange(
        blocks, "count", F.xxhash64("state", F.lit(blocks))
    )
    state_blocks = materialize(
        ranked.select("state", F.spark_partition_id().alias("block")), "blocks"
    )
    min_neighbour_blocks = (
        lookup_join(
            edges, state_blocks.toDF("neighbour", "their_block"), ("neighbour",), "left"
        )
        .groupBy("state")
        .agg(F.min("their_block").alias("nearest"))
    )
    to_eliminate = state_blocks.join(min_neighbour_blocks, "state").where(
        "nearest IS NULL OR nearest >= block"
    )
    return (
        chain.join(to_eliminate, "state")
        .groupBy("block")
        .applyInArrow(_make_block_solver(), _MOVES)
    )


def _eliminate_states(chain: DataFrame, exits: DataFrame) -> DataFrame:
    remaining = anti_join(chain, exits, ("state",))
    redirects = exits.toDF("next_state", "exit", "share")
    return (
        lookup_join(remaining, redirects, ("next_state",), "left")
        .groupBy("state", F.expr("if(share IS NULL, next_state, exit) AS next_state"))
        .agg(F.expr("sum(weight * coalesce(share, 1)) AS weight"))
    )


def _make_block_solver() -> Callable[[pa.Table], pa.Table]:
    """Build the block solver. Closures are pickled by value, so executors need not install it."""

    def solve(transitions: pa.Table) -> pa.Table:
        block_states = transitions["state"].unique()
        all_states = pa.chunked_array(
            [block_states, *transitions["next_state"].chunks]
        ).unique()
        indices = tuple(
            pc.index_in(transitions[name], all_states).to_numpy()
            for name in ("state", "next_state")
        )
        weights = np.zeros((len(block_states), len(all_states)))
        np.add.at(weights, indices, transitions["weight"].to_numpy())

        for state, outgoing in enumerate(weights):
            outgoing[state] = 0
            outgoing /= outgoing.sum() or 1
            predecessors = np.flatnonzero(weights[:, state])
            weights[predecessors] += np.outer(weights[predecessors, state], outgoing)
            weights[predecessors, state] = 0
        rows, columns = np.nonzero(weights)
        exits = [
            block_states.take(rows),
            all_states.take(columns),
            weights[rows, columns],
        ]
        return pa.table(exits, ["state", "next_state", "weight"])

    return solve
