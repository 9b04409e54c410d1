"""Find the descendants of seed rows, at any depth, in a table where each row has one parent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.operators.frames import union_all
from forumlake.operators.joins import join_hot_keys
from forumlake.sources.scratch import stage


def find_descendants(nodes: DataFrame) -> DataFrame:
    """Return seeds and their descendants: ``id``, ``depth`` below the nearest seed, its ``seed``.

    ``nodes`` has a unique ``id``, a nullable ``parent_id``, and a ``seed`` that is non-null on
    seed rows.

    Uses pointer jumping: each row points to an ancestor and, on each iteration, adopts that
    ancestor's pointer until it reaches a seed or its chain ends. Depth d takes about log2(d)
    iterations, and resolved rows are not rewritten. Resolved depths are contiguous, so once an
    iteration resolves nothing, the remaining rows, including cycles, can never reach a seed.
    """
    is_resolved = F.col("seed").isNotNull()
    initial_depth = F.when(is_resolved, 0).otherwise(1)
    candidates_df = nodes.where(is_resolved | F.col("parent_id").isNotNull())
    columns = ["id", "ancestor", "depth", "seed"]
    pointers_df = stage(
        candidates_df.select("id", "parent_id", initial_depth, "seed").toDF(*columns)
    )
    resolved_dfs = [pointers_df.where(is_resolved)]
    while pointers_df.agg(F.bool_or(is_resolved) & F.bool_or(~is_resolved)).first()[0]:
        unresolved_df = pointers_df.where(~is_resolved)
        ancestors_df = union_all([*resolved_dfs, unresolved_df]).toDF(
            "ancestor", "next", "further", "seed"
        )
        joined_df = join_hot_keys(
            unresolved_df.drop("seed"), ancestors_df, ["ancestor"], "inner"
        )
        depth = F.col("depth") + F.col("further")
        pointers_df = stage(
            joined_df.select("id", "next", depth, "seed").toDF(*columns)
        )
        resolved_dfs.append(pointers_df.where(is_resolved))
    return union_all(resolved_dfs).drop("ancestor")
