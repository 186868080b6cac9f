"""Generate a small random school dataset rich in edge cases. All data, including malformed lines, is synthetic.

Values are sampled from short lists so that ties, duplicates, conflicts and boundary values occur frequently.
"""

import datetime
import random
from datetime import date

from studyhall.schema import CHECK_STATES, TABLES, Field

NAMES = [
    "ann",
    "Ann",
    "ann ",
    " ann",
    "",
    "NULL",
    "007",
    "#tag",
    'say "hi"',
    "a,b",
    "a;b",
    "two\nlines",
    "cr\rhere",
]
NAMES += [
    "crlf\r\n",
    "back\\",
    "caf\u00e9",
    "cafe\u0301",
    "\uff5a",
    "\U0001f989",
    '"',
    "tab\t",
    "long" * 80,
]

TASKS = [
    ("C1_pebble_counter", None, 100),
    ("C2_lantern_log", "C1_pebble_counter", 105),
    ("C3_ribbon_buffer", "C2_lantern_log", 100),
    ("C10_ten", "C3_ribbon_buffer", 2**31 - 1),
    ("CPP1", "C2_lantern_log", 100),
    ("c9_lower", None, 0),
    ("SQL1_a,b", "C1_pebble_counter", 100),
    ("NET3_Signal Fires", "SQL1_a,b", 100),
    ("ALG10_star_chart", "CPP1", 100),
    ("101", "no digit", 100),
    ("no digit", None, 100),
    ("x\ny1", "101", 100),
    ("LOOP1", "LOOP2", 100),
    ("LOOP2", "LOOP1", 100),
    ("LOOP3_below", "LOOP2", 100),
    ("SELF1", "SELF1", 100),
    ("UNTRIED1", None, 100),
]

DATES = [date(2023, 10, day) for day in (9, 10, 10, 11)] + [
    date(2023, 12, 7),
    date(2023, 12, 8),
    date(2024, 2, 29),
]
DATES += [
    date(2024, 3, 1),
    date(2024, 9, 30),
    date(2024, 10, 1),
    date(2024, 12, 1),
    date(2024, 12, 2),
]
BIRTHDAYS = [
    date(2000, 2, 29),
    date(1970, 1, 1),
    date(1969, 10, 10),
    date(2001, 3, 1),
    date(1999, 12, 8),
]
TIMES = [0, 1, 32_399, 32_400, 43_199, 43_200, 50_000, 86_399]
AMOUNTS = [-5, 0, 79, 80, 83, 84, 100, 101, 2**31 - 1]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice
    active_peers = NAMES[:-2]
    frequent_peers = NAMES[:5]
    titles = [title for title, _, _ in TASKS[:-1]]

    def sample_peer() -> str:
        return choice(choice([active_peers, frequent_peers]))

    def generate_rows(count: int, make_values) -> list[tuple]:
        ids = [*rng.sample(range(-5, 4 * count), count - 2), 2**40, 2**62 + 1]
        return [(id_, *make_values()) for id_ in ids]

    checks = generate_rows(
        150,
        lambda: (sample_peer(), choice(choice([titles, titles[:4]])), choice(DATES)),
    )
    check_ids = [check[0] for check in checks]
    states = [*CHECK_STATES, "Start", "Success", "Success"]
    tables = {
        "peers": [(name, choice(BIRTHDAYS)) for name in NAMES],
        "tasks": TASKS,
        "checks": checks,
        "p2p": generate_rows(
            330,
            lambda: (choice(check_ids), sample_peer(), choice(states), choice(TIMES)),
        ),
        "verter": generate_rows(
            120, lambda: (choice(check_ids), choice(states), choice(TIMES))
        ),
        "transferred_points": generate_rows(
            50, lambda: (sample_peer(), sample_peer(), choice(AMOUNTS))
        ),
        "friends": generate_rows(18, lambda: (choice(active_peers), sample_peer())),
        "recommendations": generate_rows(50, lambda: (sample_peer(), sample_peer())),
        "xp": generate_rows(160, lambda: (choice(check_ids), choice(AMOUNTS))),
        "time_tracking": generate_rows(
            400, lambda: (sample_peer(), choice(DATES), choice(TIMES), choice([1, 2]))
        ),
    }
    feed_generators = {
        "write_calls": _generate_calls,
        "csv_lines": _generate_csv_lines,
        "unchecked_rows": _generate_unchecked_rows,
    }
    return tables | {
        name: generate(rng, tables) for name, generate in feed_generators.items()
    }


def _generate_unchecked_rows(rng: random.Random, tables: dict) -> list[tuple]:
    """Generate mutated copies of existing rows that collide on a small set of new keys and reference each other."""

    def mutate_value(table: str, field: Field, value):
        if rng.random() < 0.05:
            return None
        if rng.random() < (
            0.9
            if field is TABLES[table][0]
            else 0.5 if field.parent else 0.1 if field.allowed else 0
        ):
            return (
                f"new {rng.randrange(30)}"
                if field.kind == "text"
                else 7_000 + rng.randrange(30)
            )
        return value

    rows = [
        (1, "peers", *[None] * len(TABLES)),
        (2, "no table", *(tables[table][0] for table in TABLES)),
    ]
    for row_id in rng.sample(range(3, 9_000), 400):
        table = rng.choice(list(TABLES))
        row = tuple(
            mutate_value(table, *cell)
            for cell in zip(TABLES[table], rng.choice(tables[table]))
        )
        rows.append(
            (row_id, table, *(row if other == table else None for other in TABLES))
        )
    return rows


def _generate_calls(rng: random.Random, tables: dict) -> list[tuple]:
    choice = rng.choice

    def sample_value(valid: list, invalid: list):
        return choice(valid) if rng.random() < 0.95 else choice([None, *invalid])

    next_check_id = max(check[0] for check in tables["checks"]) + 1
    calls, n_started_reviews = [], 0
    for seq in sorted(rng.sample(range(-9, 5_000), 500)):
        called_at = datetime.datetime(2025, 1, rng.randint(1, 31), choice([0, 23]), 30)
        kind = (
            sample_value(
                ["review", "review", "autocheck", "award", "award"], ["Review"]
            )
            or "other"
        )
        if kind == "award":
            check_id = choice(
                [
                    choice(tables["checks"])[0],
                    next_check_id + n_started_reviews - rng.randint(-2, 25),
                ]
            )
            xp_id = choice(
                [
                    choice(tables["xp"])[0],
                    9_000 + rng.randrange(20),
                    10_000 + seq,
                    10_000 + seq,
                ]
            )
            arguments = (None,) * 5 + (
                sample_value([xp_id], []),
                sample_value([check_id], [-77]),
                sample_value(AMOUNTS[:-1], []),
            )
        else:
            state = sample_value([*CHECK_STATES, "Success"], ["start", "Start ", ""])
            n_started_reviews += kind == "review" and state == "Start"
            arguments = (
                sample_value([*NAMES[:2], "", NAMES[-1]], ["ANN"]),
                sample_value(NAMES, ["nobody"]) if kind == "review" else None,
                sample_value(
                    ["C1_pebble_counter", "C2_lantern_log", "UNTRIED1"],
                    ["c1_pebble_counter"],
                ),
                state,
                sample_value(
                    ["00:00:00", "23:59:59", "09:05:07"],
                    ["24:00:00", "9:05:07", "09:05:07\n", " 09:05:07"],
                ),
            ) + (None,) * 3
        calls += [(seq, called_at, kind, *arguments)] * choice([1, 1, 1, 2])
    rng.shuffle(calls)
    return calls


def _generate_csv_lines(rng: random.Random, tables: dict) -> list[tuple]:
    """Generate lines of short CSV files with key conflicts and cross-file references; about half the files are well-formed."""
    files = []
    for table, fields in TABLES.items():
        for file_index in range(8):
            separator, error_rate = rng.choice(",;|\t^."), rng.choice([0, 0, 0.2])
            records = [
                _generate_csv_record(rng, tables, table, fields, separator, error_rate)
                for _ in range(rng.choice([0, 1, 2, 3, 9]))
            ]
            header = rng.choice(
                ["", separator.join(field.name for field in fields), *records[:1]]
            )
            file_name = f"{rng.choice(['a', 'Z', '\uff5a', '\U0001f989'])}/{table}-{file_index}.csv"
            files.append(
                [
                    (file_name, table, separator, n, text)
                    for n, text in enumerate([header, *records], 1)
                ]
            )
    lines = [line for file in files for line in file]
    rng.shuffle(lines)
    return [(3 * n, *line) for n, line in enumerate(lines)]


def _generate_csv_record(
    rng: random.Random,
    tables: dict,
    table: str,
    fields: tuple,
    separator: str,
    error_rate: float,
) -> str:
    choice = rng.choice

    def sample_key(key_table: str, existing_key_rate: float) -> str:
        if rng.random() < existing_key_rate:
            return str(choice(tables[key_table])[0])
        number = rng.randrange(16)
        return (
            f"new {number}"
            if key_table in ("peers", "tasks")
            else choice(["", "+", "00", " "]) + str(7_000 + number)
        )

    def generate_value(field: Field) -> str:
        if field is fields[0] or field.parent:
            return (
                sample_key(field.parent, 0.75)
                if field.parent
                else sample_key(table, 0.05)
            )
        if field.allowed:
            return str(choice(field.allowed))
        return {
            "date": choice(["2024-02-29", "2025-01-01\t "]),
            "time": " 23:59:59",
        }.get(field.kind, "-2147483648")

    def render_field(field: Field) -> str:
        if rng.random() < error_rate:
            return choice(
                [
                    "",
                    "",
                    '""',
                    " ",
                    'a"b',
                    '"open',
                    '"x"y',
                    "3",
                    "1e3",
                    "2147483648",
                    "9" * 19,
                    "2023-02-29",
                ]
                + [
                    "24:00:00",
                    "\u0663",
                    '"7\n"',
                    "start",
                    f"1{separator}2",
                    ' "7"',
                    "0000-01-01",
                    "2024-2-1",
                ]
            )
        if not field.required and rng.random() < 0.2:
            return ""
        text = generate_value(field)
        must_quote = not text or any(
            char in text for char in ('"', "\n", "\r", separator)
        )
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.2
            else text
        )

    return separator.join(map(render_field, fields))
