"""Three reports exposed as SQL table functions, so analysts can join them with other tables in a query."""

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from studyhall.schema import ENTRY, EXIT, LEDGER
from studyhall.session import get_shuffle_partitions
from studyhall.sources.catalog import build_scan_query, register_catalog_views
from studyhall.sources.store import Store
from studyhall.sources.tables import open_tables

USED_TABLES = ("peers", "checks", "xp", LEDGER, "time_tracking")

# With merge_repeats, each pair is pre-aggregated to one row, which avoids a many-to-many join. Otherwise the join is
# salted: a pair with many reverse-direction rows is spread over several tasks, with those rows replicated to each.
_POINTS_PAIR_NET = """
    points_pair_net(merge_repeats BOOLEAN DEFAULT false)
    RETURNS TABLE (peer1_nickname STRING, peer2_nickname STRING, points_amount BIGINT)
    RETURN
        WITH pairs AS (
            SELECT checking_peer, checked_peer, count(*) AS repeats, sum(points_amount) AS points,
                   least(ceil(count(*) / 500), {tasks}) AS shares
            FROM transferred_points
            GROUP BY checking_peer, checked_peer
        ), dealt AS (
            SELECT /*+ REPARTITION({tasks}, checking_peer, checked_peer, share) */
                   own.*, pmod(xxhash64(own.id), back.shares) AS share
            FROM transferred_points AS own LEFT JOIN pairs AS back ON {opposite}
        ), copied AS (
            SELECT checking_peer, checked_peer, points_amount, explode(sequence(0, shares - 1)) AS share
            FROM transferred_points JOIN pairs USING (checking_peer, checked_peer)
        )
        SELECT own.checking_peer, own.checked_peer,
               coalesce(own.points * back.repeats - back.points * own.repeats, own.points)
        FROM pairs AS own LEFT JOIN pairs AS back ON {opposite}
        WHERE merge_repeats
        UNION ALL
        SELECT own.checking_peer, own.checked_peer, own.points_amount - coalesce(back.points_amount, 0)
        FROM dealt AS own LEFT JOIN copied AS back ON {opposite} AND back.share = own.share
        WHERE NOT merge_repeats
"""
_REVERSE_PAIR_CONDITION = (
    "back.checking_peer = own.checked_peer AND back.checked_peer = own.checking_peer"
)

_XP_AWARDS_SQL = """
    xp_awards()
    RETURNS TABLE (peer STRING, task STRING, xp INT)
    RETURN
        SELECT checks.peer, checks.task, award.xp_amount
        FROM checks
        LEFT SEMI JOIN peers ON peers.nickname = checks.peer
        JOIN xp AS award ON award.check_id = checks.id
"""

_PEERS_NO_EXIT_SQL = f"""
    peers_no_exit(on_date DATE)
    RETURNS TABLE (peer_nickname STRING)
    RETURN
        SELECT peer
        FROM time_tracking
        WHERE date = on_date
        GROUP BY peer
        HAVING bool_or(state = {ENTRY}) AND NOT bool_or(state = {EXIT})
"""

_PEER_OVERVIEW_SQL = """
    SELECT nickname AS peer,
           coalesce(net.points, 0) AS net_points,
           coalesce(earned.awards, 0) AS awards,
           coalesce(earned.xp, 0) AS xp,
           stayers.peer_nickname IS NOT NULL AS stayed
    FROM peers
    LEFT JOIN (
        SELECT peer1_nickname, sum(points_amount) AS points
        FROM points_pair_net(merge_repeats => true) GROUP BY peer1_nickname
    ) AS net ON net.peer1_nickname = nickname
    LEFT JOIN (
        SELECT peer, count(*) AS awards, sum(xp) AS xp FROM xp_awards() GROUP BY peer
    ) AS earned ON earned.peer = nickname
    LEFT JOIN peers_no_exit(:day) AS stayers ON stayers.peer_nickname = nickname
"""


def register_table_functions(
    spark: SparkSession, location: str, views: Iterable[str] | None = None
) -> None:
    """Offer ``points_pair_net()``, ``xp_awards()`` and ``peers_no_exit(date)``, and the tables as views.

    Every statement sees the tables as they are then: on a folder of Parquet tables it lists the files anew, and on a
    store it goes through the views in the shared ``catalog``, which follow the commits of all sessions.
    """
    tables = open_tables(spark, location)
    table_dfs = {
        name: tables[name]
        for name in {*USED_TABLES, *(tables if views is None else views)}
    }
    for name, df in table_dfs.items():
        df.createOrReplaceTempView(name)
    for template in (_POINTS_PAIR_NET, _XP_AWARDS_SQL, _PEERS_NO_EXIT_SQL):
        definition = template.format(
            tasks=get_shuffle_partitions(spark), opposite=_REVERSE_PAIR_CONDITION
        )
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")

    # A DataFrame-backed view caches its file listing, whereas a SQL-defined view is resolved on every use.
    database = _register_latest_views(tables) if isinstance(tables, Store) else None
    for name, df in table_dfs.items():
        query = (
            f"SELECT * FROM {database}.{name}"
            if database
            else build_scan_query(df.schema, tables.path(name))
        )
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")


def _register_latest_views(store: Store) -> str:
    """Register the catalog views, retrying after a concurrent commit so stale views don't supersede the writer's."""
    while True:
        layouts = store.layouts()
        database = register_catalog_views(store.spark, store.location, layouts)
        store.refresh()
        if store.layouts() == layouts:
            return database


def run_sql(
    spark: SparkSession, location: str, statement: str, **parameters
) -> DataFrame:
    """Run a SQL statement against the current tables at ``location``, with the table functions registered."""
    register_table_functions(spark, location)
    return spark.sql(statement, args=parameters)


def peer_overview(spark: SparkSession, location: str, day: datetime.date) -> DataFrame:
    """Return each peer's net points, awards and XP, and whether they entered campus without exiting on ``day``."""
    register_table_functions(spark, location, USED_TABLES)
    return spark.sql(_PEER_OVERVIEW_SQL, args={"day": day})
