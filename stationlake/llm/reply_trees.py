"""Selection of the highest-scoring root-to-leaf paths in reply trees.

A message has a `tree_id`, a `message_id` within that tree, the `parent_id` it replies to, a `role`,
a `text` and a `score`. Paths are built and ranked from the links alone, and text is joined last.
Tree sizes can be heavily skewed, so only trees known to be small are aggregated into a single row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    explode,
    inline,
    least,
    lit,
    nanvl,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from stationlake.joins import lookup, rows_matching, anti_join
from stationlake.llm.corpus import text_or_empty
from stationlake.llm.spans import let
from stationlake.sources.scratch import materialize

_PATH_COLUMNS = ("tree_id", "leaf_id", "rank", "score")


def _content_columns() -> list[Column]:
    """Return the `role` and `text` columns, with nulls replaced by empty strings."""
    role = coalesce(col("role").cast("string"), lit(""))
    return [role.alias("role"), text_or_empty().alias("text")]


def _chain_link_columns(position: Column) -> list[Column]:
    """Return the link columns for the message at a 1-based `position` in its conversation."""
    return [
        col("conv_id").alias("tree_id"),
        position.alias("message_id"),
        when(position > 1, position - 1).alias("parent_id"),
        lit(None).cast("double").alias("score"),
    ]


def to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert flat conversations (`conv_id`, `turn`, `role`, `text`) to single-branch trees.

    Each row becomes a reply to the previous one. Null turns sort last, and ties are broken by role
    and text. Each conversation is numbered in one task, which is acceptable because, unlike a
    tree, it ends up as a single row anyway.
    """
    # Project first: sorting by an expression of the text would shuffle a second copy of it.
    content_df = turns.select("conv_id", "turn", *_content_columns())
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    numbered_df = content_df.withColumn("at", row_number().over(turn_window))
    return numbered_df.select(*_chain_link_columns(col("at")), "role", "text")


def build_chain_links(turns: DataFrame) -> DataFrame:
    """Build the links of `to_reply_chains` from conversation lengths, without reading any text."""
    lengths_df = turns.groupBy("conv_id").agg(count("*").cast("int").alias("length"))
    numbered_df = lengths_df.withColumn("at", explode(sequence(lit(1), "length")))
    return numbered_df.select(*_chain_link_columns(col("at")))


def _node_key(message_id: Column) -> Column:
    return when(
        message_id.isNotNull(), struct("tree_id", message_id.alias("message_id"))
    )


def _link_struct(messages: DataFrame) -> Column:
    """Return a struct of score and parent ID. Deduplication keeps the greatest one per message."""
    return struct(
        nanvl(col("score").cast("double"), lit(None)).alias("score"),
        col("parent_id")
        .cast(messages.schema["message_id"].dataType)
        .alias("parent_id"),
    )


def _build_nodes(links: DataFrame) -> DataFrame:
    """Return one row per `node` (tree and message ID) with `parent`, `score` and `rows` count."""
    return (
        links.filter(col("message_id").isNotNull())
        .groupBy("tree_id", "message_id")
        .agg(F.max(_link_struct(links)).alias("link"), count("*").alias("rows"))
        .select(
            _node_key(col("message_id")).alias("node"),
            _node_key(col("link.parent_id")).alias("parent"),
            "link.score",
            "rows",
        )
    )


def _is_jump(stride: int) -> Column:
    return col("distance") == stride - 1


def _is_unfinished() -> Column:
    return col("parent").isNotNull() & ~col("looped")


def _follow_jumps(steps_df: DataFrame, jumps_df: DataFrame, stride: int) -> DataFrame:
    """Extend each unfinished step by the `stride`-message jump that starts at its `parent`."""
    jumps_df = jumps_df.select(col("origin").alias("parent"), struct("*").alias("jump"))
    unfinished_df = steps_df.filter(_is_unfinished())
    return lookup(
        unfinished_df, jumps_df, "parent", "inner", spread_by="origin"
    ).select(
        "origin",
        "from_leaf",
        (col("distance") + stride).alias("distance"),
        "jump.node",
        "jump.parent",
        "jump.score",
        least("lowest", "jump.lowest").alias("lowest"),
        (col("jump.looped") | (col("lowest") == col("jump.lowest"))).alias("looped"),
    )


def _double_jumps(frontier_df: DataFrame, stride: int) -> DataFrame:
    """Run one round of pointer jumping, dropping finished origins from the next self-join."""
    jumps_df = frontier_df.filter(_is_jump(stride))
    active_df = rows_matching(
        frontier_df, jumps_df.filter(_is_unfinished()), ["origin"]
    )
    # Reuse a jump that has hit a cycle for all longer jumps from the same origin.
    cycles_df = jumps_df.filter("looped").withColumns(
        {"from_leaf": lit(False), "distance": lit(2 * stride - 1).cast("long")}
    )
    return (
        active_df.filter("from_leaf")
        .union(_follow_jumps(active_df, jumps_df, stride))
        .union(cycles_df)
    )


def _build_leaf_paths(nodes_df: DataFrame) -> DataFrame:
    """Return every `node` on each `leaf`'s path to the root, with its `distance` and `score`.

    Uses pointer jumping. A step links an `origin` to its ancestor at some distance. Each self-join
    doubles the distance covered, so depth d takes log d joins. Leaves keep all their steps; other
    messages keep only the longest, called the jump. Two adjacent steps with the same `lowest` ID
    have visited a message twice, which indicates a cycle and stops the traversal. Each join reads
    only the previous round's frontier, so a few deep branches do not cause shallow ones to be
    reprocessed.
    """
    parents_df = nodes_df.select(
        col("parent").alias("node"), lit(True).alias("answered")
    ).distinct()
    steps_df = nodes_df.join(parents_df, "node", "left").select(
        col("node").alias("origin"),
        col("answered").isNull().alias("from_leaf"),
        lit(0).cast("long").alias("distance"),
        "node",
        "parent",
        "score",
        col("node.message_id").alias("lowest"),
        lit(False).alias("looped"),
    )
    frontier_df = materialize(steps_df, "reply-steps")
    stride = 1
    step_dfs = [frontier_df]
    while not frontier_df.filter(_is_jump(stride) & _is_unfinished()).isEmpty():
        frontier_df = materialize(_double_jumps(frontier_df, stride), "reply-steps")
        step_dfs.append(frontier_df.filter(col("distance") >= stride))
        stride *= 2
    steps_df = reduce(lambda acc, df: acc.union(df), step_dfs)
    return steps_df.filter("from_leaf").withColumnRenamed("origin", "leaf")


def _select_best_path_steps(paths_df: DataFrame, per_tree: int) -> DataFrame:
    """Return each `node` and `distance` on a tree's top `per_tree` paths, with the path columns."""
    rank_window = Window.partitionBy("leaf.tree_id").orderBy(
        desc_nulls_last("score"), desc("length"), "leaf.message_id"
    )
    return (
        paths_df.groupBy("leaf")
        .agg(
            avg("score").alias("score"),
            count("*").alias("length"),
            bool_or("looped").alias("looped"),
        )
        .filter(~col("looped"))
        .withColumn("score", F.round("score", 9))
        .select("leaf", "score", row_number().over(rank_window).alias("rank"))
        .filter(col("rank") <= per_tree)
        .join(paths_df.select("leaf", "node", "distance"), "leaf")
        .withColumns(
            {"tree_id": col("leaf.tree_id"), "leaf_id": col("leaf.message_id")}
        )
        .select(*_PATH_COLUMNS, "node", "distance")
    )


def _collect_from_root(*cols: Column | str) -> Column:
    """Aggregate the `distance` and `cols` of a path's steps into an array in root-to-leaf order."""
    return sort_array(collect_list(struct("distance", *cols)), asc=False)


def _collect_turns_by_tree(steps_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Attach turns to paths by grouping texts per tree in one shuffle. For small trees only."""
    versions = sort_array(collect_list(struct("message_id", "link", "turn")), asc=False)
    trees_df = texts_df.groupBy("tree_id").agg(versions.alias("versions"))
    paths_df = (
        steps_df.groupBy(*_PATH_COLUMNS)
        .agg(_collect_from_root("node.message_id")["message_id"].alias("turns"))
        .groupBy("tree_id")
        .agg(collect_list(struct(*_PATH_COLUMNS, "turns")).alias("paths"))
    )

    def resolve_turns(message_ids: Column) -> Column:
        def lookup_turn(message_id: Column) -> Column:
            return col("versions")[array_position(message_ids, message_id) - 1]["turn"]

        return transform(
            "paths",
            lambda path: path.withField("turns", transform(path["turns"], lookup_turn)),
        )

    # An inner join would push a null filter down into `texts_df`, which would prevent reuse of an
    # upstream shuffle shared with the large trees.
    joined_df = trees_df.join(paths_df, "tree_id", "left")
    return joined_df.select(inline(let(col("versions.message_id"), resolve_turns)))


def _collect_turns_by_message(steps_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Attach turns to paths by joining on the message key, spreading any tree across all tasks."""
    turns_df = texts_df.groupBy(_node_key(col("message_id")).alias("node")).agg(
        F.max(struct("link", "turn"))["turn"].alias("turn")
    )
    return (
        steps_df.join(turns_df, "node")
        .groupBy(*_PATH_COLUMNS)
        .agg(_collect_from_root("turn")["turn"].alias("turns"))
    )


def select_best_paths(
    messages: DataFrame,
    per_tree: int = 1,
    links: DataFrame | None = None,
    small_tree: int = 256,
) -> DataFrame:
    """Return each tree's top `per_tree` paths: `tree_id`, `leaf_id`, `rank`, `score` and `turns`.

    A path's score is the mean of its message scores, ignoring null and NaN. Unscored paths rank
    last; ties go to the longer path and then to the lower leaf ID. `turns` has the `role` and
    `text` of each message in root-to-leaf order, with nulls replaced by empty strings.

    A message whose parent is null or missing is a root. Messages with a null `tree_id` form one
    tree, and those with a null `message_id` are ignored. Duplicate IDs keep the highest-scoring
    row. A branch that leads into a cycle has no root and produces no path.

    `links` can supply the same rows without role and text when those are cheaper to compute. Trees
    with up to `small_tree` rows have their texts grouped in one task; this does not affect results.
    """
    nodes_df = materialize(
        _build_nodes(messages if links is None else links), "reply-links"
    )
    steps_df = materialize(
        _select_best_path_steps(_build_leaf_paths(nodes_df), per_tree), "chosen-steps"
    )
    # An equi-join would drop the tree with a null ID, so treat it as a large tree.
    large_trees_df = materialize(
        nodes_df.groupBy("node.tree_id")
        .agg(F.sum("rows").alias("rows"))
        .filter((col("rows") > small_tree) | col("tree_id").isNull()),
        "large-trees",
    )
    texts_df = messages.filter(col("message_id").isNotNull()).select(
        "tree_id",
        "message_id",
        _link_struct(messages).alias("link"),
        struct(*_content_columns()).alias("turn"),
    )
    small_tree_paths_df = _collect_turns_by_tree(
        steps_df, anti_join(texts_df, large_trees_df, ["tree_id"])
    )
    if large_trees_df.isEmpty():
        return small_tree_paths_df
    steps_df, texts_df = (
        rows_matching(df, large_trees_df, ["tree_id"]) for df in (steps_df, texts_df)
    )
    return small_tree_paths_df.union(_collect_turns_by_message(steps_df, texts_df))
