"""Reports on the task prerequisite graph and each peer's progress through it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sequence,
    size,
)

from studyhall.lineage import materialize_with_stats
from studyhall.operators import hierarchy
from studyhall.operators.check_facts import awarded_checks, rename_id_to_check_id
from studyhall.operators.joins import for_every, lookup, union_by_name


def task_depth(tasks: DataFrame) -> DataFrame:
    """Count each task's prerequisites. Depth is undefined for tasks in or downstream of a cycle."""
    return hierarchy.depths(_parent_links(tasks)).toDF("task", "prev_count")


def task_prerequisite_closure(tasks: DataFrame) -> DataFrame:
    """Return the transitive closure of task prerequisites, flagging tasks that are part of a cycle."""
    closure = hierarchy.ancestors(_parent_links(tasks))
    cycle_nodes = closure.filter(col("node") == col("ancestor")).select(
        "node", lit(True).alias("on_loop")
    )
    return (
        closure.join(cycle_nodes, "node", "left")
        .fillna(False, "on_loop")
        .withColumnRenamed("node", "task")
    )


def prerequisite_violations(
    checks: DataFrame, tasks: DataFrame, xp: DataFrame
) -> DataFrame:
    """Return attempts where the peer had not completed the task's direct prerequisite by the attempt date."""
    completions = (
        awarded_checks(checks, xp)
        .groupBy("peer", col("task").alias("parent_task"))
        .agg(F.min("date").alias("parent_completed"))
    )
    dependent_checks = rename_id_to_check_id(checks).join(
        tasks.dropna(subset="parent_task"), col("task") == col("title")
    )
    return (
        lookup(dependent_checks, completions, ["peer", "parent_task"])
        .filter(
            col("parent_completed").isNull() | (col("parent_completed") > col("date"))
        )
        .select("check_id", "peer", "task", "parent_task", "parent_completed")
    )


def unlocked_tasks(
    peers: DataFrame, tasks: DataFrame, checks: DataFrame, xp: DataFrame
) -> DataFrame:
    """Return each peer's incomplete tasks whose prerequisite, if any, is completed, with attempt counts."""
    award_flags = xp.select("check_id", lit(True).alias("awarded")).distinct()
    task_status = materialize_with_stats(
        rename_id_to_check_id(checks)
        .join(award_flags, "check_id", "left")
        .groupBy("peer", "task")
        .agg(count("*").alias("attempts"), bool_or("awarded").alias("completed"))
    )
    root_tasks = tasks.filter(col("parent_task").isNull()).select(
        col("title").alias("task")
    )
    unlocked_children = (
        task_status.filter("completed")
        .join(_peer_names(peers), "peer", "left_semi")
        .join(tasks, col("task") == col("parent_task"))
        .select("peer", col("title").alias("task"))
    )
    return (
        union_by_name([for_every(_peer_names(peers), root_tasks), unlocked_children])
        .join(task_status, ["peer", "task"], "left")
        .filter(col("completed").isNull())
        .select("peer", "task", coalesce("attempts", lit(0)).alias("attempts"))
    )


def remaining_prerequisites(
    peers: DataFrame, tasks: DataFrame, checks: DataFrame, xp: DataFrame
) -> DataFrame:
    """Return the remaining task count, remaining XP and next task on each peer's path to each leaf task."""
    path_steps = materialize_with_stats(_paths_to_goals(tasks))
    goal_totals = path_steps.groupBy("goal").agg(
        count("*").alias("tasks"), F.sum("max_xp").alias("xp")
    )
    completed = (
        awarded_checks(checks, xp)
        .select("peer", "task")
        .distinct()
        .join(path_steps, "task")
        .groupBy("peer", "goal")
        .agg(collect_list("distance").alias("passed"), F.sum("max_xp").alias("xp_done"))
    )
    remaining_distances = array_except(
        sequence(lit(0), col("tasks").cast("int") - 1), coalesce("passed", array())
    )
    progress = (
        for_every(_peer_names(peers), goal_totals)
        .join(completed, ["peer", "goal"], "left")
        .withColumns(
            {
                "tasks_left": size(remaining_distances).cast("bigint"),
                "xp_left": col("xp") - coalesce("xp_done", lit(0)),
                "distance": array_max(remaining_distances),
            }
        )
    )
    return progress.join(path_steps, ["goal", "distance"], "left").select(
        "peer", "goal", "tasks_left", "xp_left", col("task").alias("next_task")
    )


def _paths_to_goals(tasks: DataFrame) -> DataFrame:
    """Return goal, task, distance and max_xp for every task on a path from a root to a leaf task (the goal)."""
    edges = _parent_links(tasks)
    self_pairs = edges.select(
        "node", col("node").alias("ancestor"), lit(0).alias("distance")
    )
    path_steps = (
        union_by_name([self_pairs, hierarchy.ancestors(edges)])
        .toDF("goal", "task", "distance")
        .join(edges.select(col("parent").alias("goal")), "goal", "left_anti")
        .join(tasks.withColumnRenamed("title", "task"), "task")
    )
    reachable_goals = path_steps.filter(col("parent_task").isNull()).select("goal")
    return path_steps.join(reachable_goals, "goal", "left_semi").drop("parent_task")


def _parent_links(tasks: DataFrame) -> DataFrame:
    return tasks.select(col("title").alias("node"), col("parent_task").alias("parent"))


def _peer_names(peers: DataFrame) -> DataFrame:
    return peers.select(col("nickname").alias("peer"))
