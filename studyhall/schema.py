"""Schemas and integrity constraints for the ten stored tables, and schemas for the raw feeds that populate them."""

from dataclasses import dataclass

START = "Start"
SUCCESS = "Success"
FAILURE = "Failure"
CHECK_STATES = (START, SUCCESS, FAILURE)

ENTRY, EXIT = 1, 2
BADGE_STATES = (ENTRY, EXIT)

LEDGER = "transferred_points"

# The Spark type for each field kind. A time of day is stored as seconds since midnight.
# Counters arrive as 32-bit integers but are stored as bigint, because events keep incrementing them.
SPARK_TYPES = {
    "text": "string",
    "bigint": "bigint",
    "int": "int",
    "counter": "bigint",
    "date": "date",
    "time": "int",
}


@dataclass(frozen=True)
class Field:
    """A column and its constraints: ``parent`` is the table a foreign key references, ``allowed`` the valid values."""

    name: str
    kind: str
    required: bool = True
    parent: str | None = None
    allowed: tuple | None = None

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES[self.kind]


# The first field of a table is its primary key. Parent tables are listed before their children.
TABLES: dict[str, tuple[Field, ...]] = {
    "peers": (
        Field("nickname", "text"),
        Field("birthday", "date"),
    ),
    "tasks": (
        Field("title", "text"),
        Field("parent_task", "text", required=False, parent="tasks"),
        Field("max_xp", "int"),
    ),
    "checks": (
        Field("id", "bigint"),
        Field("peer", "text", parent="peers"),
        Field("task", "text", parent="tasks"),
        Field("date", "date"),
    ),
    "p2p": (
        Field("id", "bigint"),
        Field("check_id", "bigint", parent="checks"),
        Field("checking_peer", "text", parent="peers"),
        Field("state", "text", allowed=CHECK_STATES),
        Field("time", "time"),
    ),
    "verter": (
        Field("id", "bigint"),
        Field("check_id", "bigint", parent="checks"),
        Field("state", "text", allowed=CHECK_STATES),
        Field("time", "time"),
    ),
    LEDGER: (
        Field("id", "bigint"),
        Field("checking_peer", "text", parent="peers"),
        Field("checked_peer", "text", parent="peers"),
        Field("points_amount", "counter"),
    ),
    "friends": (
        Field("id", "bigint"),
        Field("peer_1", "text", parent="peers"),
        Field("peer_2", "text", parent="peers"),
    ),
    "recommendations": (
        Field("id", "bigint"),
        Field("peer", "text", parent="peers"),
        Field("recommended_peer", "text", parent="peers"),
    ),
    "xp": (
        Field("id", "bigint"),
        Field("check_id", "bigint", parent="checks"),
        Field("xp_amount", "int"),
    ),
    "time_tracking": (
        Field("id", "bigint"),
        Field("peer", "text", parent="peers"),
        Field("date", "date"),
        Field("time", "time"),
        Field("state", "int", allowed=BADGE_STATES),
    ),
}

# Tables grouped so that foreign keys reference only earlier levels, except for the self-reference in tasks.
DEPENDENCY_LEVELS = (("peers", "tasks"), ("checks",), tuple(TABLES)[3:])

# Sort columns for tables that are looked up by something other than the primary key, and rows per Parquet page.
SORT_ORDER = {
    "p2p": ("check_id",),
    "verter": ("check_id",),
    LEDGER: ("checking_peer", "checked_peer"),
}
PAGE_ROWS = 1_024

_ROW_STRUCTS = ", ".join(
    f"{table} struct<{', '.join(f'{field.name}: {field.spark_type}' for field in fields)}>"
    for table, fields in TABLES.items()
)

# Unvalidated input: the write request log, incoming CSV files with one row per line, and typed rows that other
# tools wrote without constraint checks, each in a struct named after its table.
FEEDS = {
    "write_calls": (
        "seq bigint, called_at timestamp_ntz, kind string, peer string, checking_peer string, "
        "task string, state string, time string, xp_id bigint, check_id bigint, xp_amount int"
    ),
    "csv_lines": (
        "line_id bigint, file_name string, table_name string, sep string, line_no int, line_text string"
    ),
    "unchecked_rows": f"row_id bigint, table_name string, {_ROW_STRUCTS}",
}


def fields_of(table: str) -> tuple[Field, ...]:
    """Return the fields of a stored table in CSV column order."""
    if table not in TABLES:
        raise ValueError(
            f"unknown table {table!r}; expected one of {', '.join(TABLES)}"
        )
    return TABLES[table]


def key_of(table: str) -> str:
    """Return the name of a stored table's primary key."""
    return fields_of(table)[0].name


def schema_of(name: str) -> str:
    """Return the declared Spark schema of a stored table or feed as a DDL string."""
    if name in FEEDS:
        return FEEDS[name]
    return ", ".join(f"{field.name} {field.spark_type}" for field in fields_of(name))
