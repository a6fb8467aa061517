"""Select conversations from reply trees.

Root-to-leaf paths are found by pointer jumping: each self-join doubles the length of every partial
path, so a thread of n messages takes about log2(n) iterations. A partial path tracks only its length
and score. The selected paths are then reconstructed from the materialized jump tables, which avoids
quadratic cost on deep threads. Texts are not used until the final join.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    nullif,
    struct,
)

from deskmetrics.operators.joins import lookup
from deskmetrics.sources.sinks import materialize, collect_aggregates

_JUMP_TARGET_KEYS = ("conv_id", "reached")


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert a flat log (``conv_id``, ``turn``, ``role``, ``text``) into linear reply trees.

    Every row, including duplicates, becomes a message that replies to the previous one. Rows are
    ordered by turn, then role, then text, with nulls last. Other columns are ignored.
    """
    order = [asc_nulls_last(name) for name in ("turn", "role", "text")]
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))
    return turns.select(
        "conv_id", row_number.alias("message_id"), "role", "text"
    ).withColumns(
        {"parent_id": nullif(col("message_id") - 1, lit(0)), "score": lit(0.0)}
    )


def select_best_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the messages on each tree's top ``branches`` root-to-leaf paths, or all paths if None.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. The result has ``conv_id``, a one-based ``branch``, ``branch_score``,
    the message's zero-based ``turn``, ``role`` and ``text``. Paths are ranked by highest mean score,
    then greatest length, then lowest leaf id.

    A null score counts as 0. A message whose parent is null or missing is a root. Messages in a
    cycle and their descendants are excluded, as are those with a null ``conv_id`` or ``message_id``.
    Rows are deduplicated on these ids, keeping the highest score. Empty input produces an empty
    result.
    """
    score = coalesce(col("score").cast("double"), lit(0.0)).alias("score")
    messages = materialize(
        messages.dropna(subset=["conv_id", "message_id"])
        .groupBy("conv_id", "message_id")
        .agg(F.max(struct(score, "parent_id", "role", "text")).alias("best"))
        .select("conv_id", "message_id", "best.*")
    )
    root_paths, jump_tables = _walk_to_roots(messages)
    parent_ids = messages.select(
        "conv_id", col("parent_id").alias("message_id")
    ).distinct()
    rank_window = Window.partitionBy("conv_id").orderBy(
        desc("branch_score"), desc("length"), "message_id"
    )
    leaves = (
        root_paths.join(parent_ids, ["conv_id", "message_id"], "left_anti")
        .withColumn("branch_score", col("score") / col("length"))
        .withColumn("branch", F.row_number().over(rank_window))
    )
    if branches is not None:
        leaves = leaves.filter(col("branch") <= branches)

    path_columns = ("conv_id", "branch", "branch_score")
    leaves = materialize(
        leaves.select(*path_columns, "message_id", (col("length") - 1).alias("turn"))
    )
    # Each level doubles a path's known messages. A path starts at the longest jump within its depth.
    path_nodes, turn = leaves.limit(0), col("turn")
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        ancestor = struct(
            col("reached").alias("message_id"), (turn - 2**level).alias("turn")
        )
        path_nodes = (
            path_nodes.union(
                leaves.filter(turn.between(2**level, 2 ** (level + 1) - 1))
            )
            .join(jump_table, ["conv_id", "message_id"], "left")
            .select(
                *path_columns, inline(array(struct("message_id", "turn"), ancestor))
            )
            .filter(turn >= 0)
        )
    path_nodes = path_nodes.union(leaves.filter(turn == 0))
    return path_nodes.join(messages, ["conv_id", "message_id"]).select(
        *path_columns, "turn", "role", "text"
    )


def _walk_to_roots(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the ``length`` and ``score`` of each message's path from its root, and the jump tables.

    Jump table k maps each message to its ancestor 2**k levels up (``reached``), if it has one.
    """
    paths = messages.select(
        "conv_id",
        "message_id",
        col("parent_id").alias("reached"),
        lit(1).cast("bigint").alias("length"),
        "score",
    )
    completed_paths = [paths.filter("reached IS NULL")]
    jump_tables = []
    while True:
        active_paths = paths.filter("reached IS NOT NULL")
        jump_tables.append(active_paths.select("conv_id", "message_id", "reached"))
        ancestor_paths = reduce(DataFrame.union, completed_paths, active_paths).select(
            "conv_id",
            col("message_id").alias("reached"),
            struct(*active_paths.columns[2:]).alias("onward"),
        )
        paths = materialize(
            lookup(active_paths, ancestor_paths, _JUMP_TARGET_KEYS).select(
                "conv_id",
                "message_id",
                "onward.reached",
                *(
                    (col(name) + coalesce(f"onward.{name}", lit(0))).alias(name)
                    for name in ("length", "score")
                ),
            )
        )
        completed_paths.append(paths.filter("reached IS NULL"))
        counts = collect_aggregates(paths, walks=count("*"), going=count("reached"))
        # Each iteration completes the shortest acyclic path, so if none completes, the rest are cyclic.
        if counts["going"] in (0, counts["walks"]):
            return reduce(DataFrame.union, completed_paths), jump_tables
