"""Flatten reply trees into conversations using only built-in Spark functions.

Each leaf defines one root-to-leaf path. Paths are traversed upwards by pointer jumping: each
self-join doubles the known segment length, so a path of a thousand replies takes ten joins. These
joins carry only ids and sums, never text. Only the selected paths are then expanded, reusing the
same segments. Texts are read last, and a single shuffle both joins them to their paths and
co-locates them by conversation.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.llm.numbering import with_row_number
from kickstand.operators.heavy_keys import find_hot_keys, is_hot_key
from kickstand.operators.joins import lookup_join
from kickstand.runtime import materialize

# A transformation, such as a chat template, that processes each branch's turns independently.
BranchTransform = Callable[[DataFrame], DataFrame]

_MESSAGE_KEY = ("conv_id", "message_id")
_BRANCH_COLUMNS = ("branch", "leaf_id", "branch_score")
_ROOT_NOT_REACHED = "above IS NOT NULL"
_ROOT_REACHED = "above IS NULL"
_LAST_TURN = (1 << 63) - 1

# Up to this rank limit, Spark keeps only each task's top rows before the shuffle.
_MAX_RANK_PUSHDOWN_LIMIT = 1000


def select_top_paths(edges: DataFrame, top_k: int | None = 1) -> DataFrame:
    """Return the messages on the ``top_k`` paths of each ``conv_id``, or on all paths if None.

    ``edges`` has ``conv_id``, ``message_id``, ``parent_id`` and ``score``. The result has
    ``conv_id``, ``branch`` (zero-based rank), ``leaf_id``, ``branch_score`` (mean message score),
    ``turn`` (zero-based) and ``message_id``. Score ties are broken by longest path, then by lowest
    leaf id.

    A message with a null or missing parent is a root. Messages with a null id, or whose parent
    chain leads into a cycle, are excluded. Duplicate ids resolve to the highest-scoring row. Null
    and NaN scores count as 0, and a null ``conv_id`` is treated as a regular tree. Empty input
    gives empty output, and other columns are ignored.
    """
    levels = _build_ancestor_levels(materialize(_build_base_level(edges), "stretches"))
    paths = reduce(DataFrame.union, levels).where(_ROOT_REACHED).where("is_leaf")
    return _expand_paths(_rank_paths(paths, top_k), levels)


def select_top_branches(
    messages: DataFrame,
    top_k: int | None = 1,
    then: BranchTransform = lambda turns: turns,
) -> DataFrame:
    """Return the rows of ``select_top_paths`` with ``role`` and ``text`` instead of ``message_id``.

    ``then`` is applied to the already partitioned turns, so it avoids an extra shuffle.
    """
    row = F.struct(_score(), "parent_id", F.struct("role", "text").alias("said"))
    rows = messages.where("message_id IS NOT NULL").select(
        *_MESSAGE_KEY, row.alias("row")
    )
    return _with_texts(
        select_top_paths(messages, top_k), rows, F.array(F.max("row")["said"]), then
    )


def build_linear_branches(
    turns: DataFrame, then: BranchTransform = lambda turns: turns
) -> DataFrame:
    """Return the equivalent of ``select_top_branches`` for linear conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Each turn replies to the preceding
    one, and a null turn sorts last. All rows are kept: rows with the same turn, including
    duplicates, share a position in the branch.
    """
    message_id = F.coalesce(F.col("turn").cast("long"), F.lit(_LAST_TURN)).alias(
        "message_id"
    )
    rows = turns.select("conv_id", message_id, F.struct("role", "text").alias("row"))
    previous_id = F.lag("message_id").over(
        Window.partitionBy("conv_id").orderBy("message_id")
    )
    edges = rows.withColumns({"parent_id": previous_id, "score": F.lit(0.0)})
    positions = select_top_paths(edges.where("NOT parent_id <=> message_id"))
    return _with_texts(positions, rows, F.collect_list("row"), then)


def _score() -> Column:
    return F.nanvl(
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
    ).alias("score")


def _build_base_level(edges: DataFrame) -> DataFrame:
    """Build one path segment per id. Missing parents get a zero-turn one, so joins always match."""
    child = F.struct("message_id", F.struct(_score(), "parent_id").alias("link"))
    parent = F.struct(F.col("parent_id").alias("message_id"), F.lit(None).alias("link"))
    return (
        edges.where("message_id IS NOT NULL")
        .select("conv_id", F.inline(F.array(child, parent)))
        .where("message_id IS NOT NULL")
        .groupBy(*_MESSAGE_KEY)
        .agg(
            F.max("link").alias("link"),
            F.bool_and(F.isnotnull("link")).alias("is_leaf"),
        )
        .selectExpr(
            *(*_MESSAGE_KEY, "is_leaf"),
            "link.parent_id AS above",
            "IF(link IS NULL, 0L, 1L) AS turns",
            "coalesce(link.score, 0) AS total",
        )
    )


def _build_ancestor_levels(level: DataFrame) -> list[DataFrame]:
    """Build the pointer-jumping levels, doubling the segment length at each one.

    Level k holds the ``turns`` and ``total`` score of up to 2^k messages, from each message
    upwards. ``above`` is the next ancestor, or null once the root is reached. Completed paths are
    excluded from later levels.
    """
    levels, prev_pending = [level], None
    # In a tree, every iteration completes some path. If none completes, the rest lead into cycles.
    while (n_pending := level.where(_ROOT_NOT_REACHED).count()) not in (
        0,
        prev_pending,
    ):
        segments = reduce(
            DataFrame.union, (prev.where(_ROOT_REACHED) for prev in levels[:-1]), level
        )
        ancestors = segments.where("NOT is_leaf").drop("is_leaf")
        ancestors = ancestors.toDF(
            "conv_id", "above", "next_above", "more_turns", "more_total"
        )
        extended = lookup_join(
            level.where(_ROOT_NOT_REACHED), ancestors, ("conv_id", "above"), "inner"
        )
        extended = extended.selectExpr(
            *(*_MESSAGE_KEY, "is_leaf"),
            "next_above AS above",
            "turns + more_turns AS turns",
            "total + more_total AS total",
        )
        level = materialize(extended, "stretches")
        prev_pending = n_pending
        levels.append(level)
    return levels


def _rank_paths(paths: DataFrame, top_k: int | None) -> DataFrame:
    leaves = paths.selectExpr(
        "conv_id", "message_id AS leaf_id", "total / turns AS branch_score", "turns"
    )
    order_by = [F.desc("branch_score"), F.desc("turns"), F.asc("leaf_id")]
    if top_k is None or top_k > _MAX_RANK_PUSHDOWN_LIMIT:
        ranked = with_row_number(leaves, "conv_id", order_by, "branch")
        return ranked if top_k is None else ranked.where(F.col("branch") < top_k)
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order_by))
    top_paths = leaves.withColumn("branch", rank).where(F.col("branch") <= top_k)
    return top_paths.withColumn("branch", F.col("branch").cast("long") - 1)


def _expand_paths(paths: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Expand paths from their leaves by adding each known turn's 2^k-th ancestor, k descending."""
    turns = paths.selectExpr(
        "conv_id", *_BRANCH_COLUMNS, "turns - 1 AS turn", "leaf_id AS message_id"
    )
    turns = materialize(turns, "turns")
    for k in reversed(range(len(levels) - 1)):
        jumps = levels[k].where(_ROOT_NOT_REACHED).select(*_MESSAGE_KEY, "above")
        ancestors = lookup_join(
            turns.where(F.col("turn") >= 1 << k), jumps, _MESSAGE_KEY, "inner"
        )
        ancestors = ancestors.selectExpr(
            "conv_id", *_BRANCH_COLUMNS, f"turn - {1 << k} AS turn", "above"
        )
        turns = turns.union(materialize(ancestors, "turns"))
    return turns


def _with_texts(
    positions: DataFrame, rows: DataFrame, content_agg: Column, then: BranchTransform
) -> DataFrame:
    """Join each path position to the roles and texts that ``content_agg`` collects for its message.

    Each tree is matched with its positions in a single task. The few hot trees that would skew that
    task are joined on the message key instead.
    """
    conv_ids = rows.select("conv_id").union(positions.select("conv_id"))
    hot_keys = [key for key in find_hot_keys(conv_ids, ("conv_id",)) if key.is_crowded]
    is_hot = is_hot_key(("conv_id",), hot_keys)
    position_cols = (*_BRANCH_COLUMNS, "turn")

    cold_positions = positions.where(~is_hot).select(
        *_MESSAGE_KEY, F.struct(*position_cols).alias("place")
    )
    joined_dfs = [
        rows.where(~is_hot)
        .unionByName(cold_positions, allowMissingColumns=True)
        .repartition("conv_id")
        .groupBy(*_MESSAGE_KEY)
        .agg(content_agg.alias("said"), F.collect_list("place").alias("places"))
        .select("conv_id", F.inline("places"), "said")
    ]
    if hot_keys:
        hot_texts = (
            rows.where(is_hot).groupBy(*_MESSAGE_KEY).agg(content_agg.alias("said"))
        )
        joined_dfs.append(
            lookup_join(positions.where(is_hot), hot_texts, _MESSAGE_KEY, "inner")
        )
    turns = (
        df.select("conv_id", *position_cols, F.inline("said")) for df in joined_dfs
    )
    return reduce(DataFrame.union, map(then, turns))
