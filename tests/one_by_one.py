"""Row-by-row Python reference implementation of the write rules, used as a test oracle for the Spark jobs."""

import datetime
import re
from collections import defaultdict

from studyhall.schema import CHECK_STATES, LEDGER, TABLES

_LOAD_ORDER = defaultdict(lambda: 3, peers=0, tasks=1, checks=2)


def parse_time_seconds(text: str | None) -> int | None:
    parts = re.fullmatch(r"([0-9]{2}):([0-9]{2}):([0-9]{2})", text or "")
    if not parts:
        return None
    hour, minute, second = map(int, parts.groups())
    return (
        hour * 3600 + minute * 60 + second
        if hour < 24 and minute < 60 and second < 60
        else None
    )


def split_fields(text: str, separator: str) -> list[str | None] | None:
    """Split a CSV record into fields, or return None if its quoting is malformed."""
    raw_fields, in_quotes = [""], False
    for character in text:
        in_quotes ^= character == '"'
        if character == separator and not in_quotes:
            raw_fields.append("")
        else:
            raw_fields[-1] += character
    fields = []
    for raw in raw_fields:
        if '"' not in raw:
            fields.append(raw or None)
        elif (
            len(raw) > 1
            and raw[0] == raw[-1] == '"'
            and '"' not in raw[1:-1].replace('""', "")
        ):
            fields.append(raw[1:-1].replace('""', '"'))
        else:
            return None
    return fields


def split_records(content: str, separator: str) -> list[tuple[int, str]]:
    """Return the starting line number and text of each data record. The content must end with a line feed."""
    body = content.partition("\n")[2]
    records = []
    line_no = 2
    start = 0
    position = 0
    while position < len(body):
        if body[position] == '"':
            closing_quote = position + 1
            while (closing_quote := body.find('"', closing_quote)) >= 0 and body[
                closing_quote + 1
            ] == '"':
                closing_quote += 2
            if closing_quote >= 0 and body[closing_quote + 1] in (separator, "\n"):
                position = closing_quote + 1
        while body[position] not in (separator, "\n"):
            position += 1
        if body[position] == "\n":
            records.append((line_no, body[start:position]))
            line_no = line_no + body.count("\n", start, position) + 1
            start = position + 1
        position += 1
    return records


def build_file_contents(lines: list[tuple]) -> dict[tuple[str, str, str], str]:
    """Reassemble the files in the ``csv_lines`` feed, keyed by (file name, table, separator)."""
    files = defaultdict(str)
    for _, name, table, separator, _, text in sorted(lines, key=lambda line: line[4]):
        files[name, table, separator] += text + "\n"
    return files


def extract_candidate_rows(unchecked_rows: list[tuple]) -> list[tuple[str, int, tuple]]:
    """Return (table, row id, values) for each feed row that targets a known table, ordered by row id."""
    rows = []
    for row_id, table, *structs in sorted(unchecked_rows, key=lambda row: row[0]):
        if table in TABLES:
            struct = structs[list(TABLES).index(table)] or {}
            rows.append(
                (
                    table,
                    row_id,
                    tuple(struct.get(field.name) for field in TABLES[table]),
                )
            )
    return rows


def erase_inactive_peers(
    tables: dict[str, list[tuple]], cutoff: datetime.date, placeholder: str
) -> tuple[dict, list[tuple]]:
    """Erase peers last active before the cutoff. Return the resulting tables and a report of the affected rows."""
    activity = [(row[1], row[3]) for row in tables["checks"]] + [
        row[1:3] for row in tables["time_tracking"]
    ]
    inactive_peers = (
        {peer for peer, _ in activity}
        - {peer for peer, day in activity if day >= cutoff}
        - {placeholder}
    )
    deleted_check_ids = {row[0] for row in tables["checks"] if row[1] in inactive_peers}
    retained = {table: [] for table in TABLES}
    report = []
    for table, fields in TABLES.items():
        peer_indices = [
            i
            for i, field in enumerate(fields)
            if field.parent == "peers" or field.name == "nickname"
        ]
        for row in tables[table]:
            erased_indices = [i for i in peer_indices if row[i] in inactive_peers]
            if table in ("p2p", "verter", "xp"):
                is_deleted = row[1] in deleted_check_ids
            else:
                is_deleted = len(erased_indices) > (table == LEDGER)
            if is_deleted or erased_indices:
                report.append(
                    (table, str(row[0]), "deleted" if is_deleted else "renamed")
                )
            if not is_deleted:
                retained[table].append(
                    tuple(
                        placeholder if i in erased_indices else value
                        for i, value in enumerate(row)
                    )
                )
    if placeholder not in dict(tables["peers"]):
        retained["peers"].append((placeholder, datetime.date(1970, 1, 1)))
        report.append(("peers", placeholder, "added"))
    return retained, report


def repair(
    tables: dict[str, list[tuple]],
) -> tuple[dict[str, list[tuple]], list[tuple]]:
    """Validate stored and unchecked rows together. Return the valid rows per table and a report of rejected rows."""
    rows = [
        (table, None, row) for table in TABLES for row in tables[table]
    ] + extract_candidate_rows(tables["unchecked_rows"])
    valid = {table: {} for table in TABLES}
    rejected = []
    orphans = []

    def record_rejection(
        table: str, row_id: int | None, row: tuple, reason: str, column: str
    ) -> None:
        rejected.append(
            (table, row_id, None if row[0] is None else str(row[0]), reason, column)
        )

    def find_fk_violations(table: str, row: tuple) -> list[str]:
        return [
            f.name
            for v, f in zip(row, TABLES[table])
            if f.parent and v is not None and v not in valid[f.parent]
        ]

    for table, row_id, row in rows:
        cells = list(zip(row, TABLES[table]))
        errors = [
            ("missing_value", field.name)
            for value, field in cells
            if value is None and field.required
        ]
        errors += [
            ("bad_state", field.name)
            for value, field in cells
            if field.allowed and value not in field.allowed
        ]
        errors += [("duplicate_key", TABLES[table][0].name)] * (row[0] in valid[table])
        if errors:
            record_rejection(table, row_id, row, *errors[0])
        else:
            valid[table][row[0]] = (row_id, row)
    while new_orphans := [
        (table, *entry)
        for table in valid
        for entry in valid[table].values()
        if find_fk_violations(table, entry[1])
    ]:
        orphans += new_orphans
        for table, _, row in new_orphans:
            del valid[table][row[0]]
    for table, row_id, row in orphans:
        record_rejection(
            table, row_id, row, "missing_parent", find_fk_violations(table, row)[0]
        )
    return {
        table: [row for _, row in valid[table].values()] for table in TABLES
    }, rejected


def parse_value(text: str | None, kind: str):
    if text is None or kind == "text":
        return text
    text = text.strip(" \t")
    if kind == "time" and parse_time_seconds(text) is not None:
        return parse_time_seconds(text)
    if kind == "date" and re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return datetime.date.fromisoformat(text)
    bound = 2 ** (63 if kind == "bigint" else 31)
    if (
        kind not in ("time", "date")
        and re.fullmatch("[+-]?[0-9]+", text)
        and -bound <= int(text) < bound
    ):
        return int(text)
    raise ValueError(text)


def parse_record(table: str, text: str, separator: str) -> tuple | str:
    """Parse a CSV record into a typed row, or return an error code if parsing fails."""
    fields = split_fields(text, separator)
    if fields is None or len(fields) != len(TABLES[table]):
        return "malformed"
    try:
        return tuple(
            parse_value(text, field.kind) for text, field in zip(fields, TABLES[table])
        )
    except ValueError:
        return "bad_value"


class ReferenceSchool:
    """In-memory model of the ten tables, each stored as a dict from primary key to row."""

    def __init__(self, tables: dict[str, list[tuple]]):
        self.tables = {name: {row[0]: row for row in tables[name]} for name in TABLES}

    def rows(self, name: str) -> list[tuple]:
        return list(self.tables[name].values())

    def import_records(self, lines: list[tuple]) -> list[tuple]:
        outcomes = []
        for line_id, _, table, separator, line_no, text in sorted(
            lines, key=lambda x: (_LOAD_ORDER[x[2]], x[0])
        ):
            if line_no > 1:
                row = parse_record(table, text, separator)
                error = self._fault(table, row)
                if not error:
                    self.tables[table][row[0]] = row
                outcomes.append((line_id, table, error or "loaded"))
        return outcomes

    def import_raw_files(self, files: dict[tuple[str, str, str], str]) -> list[tuple]:
        records = [
            (*file, *record)
            for file in sorted(files)
            for record in split_records(files[file], file[2])
        ]
        outcomes = sorted(
            self.import_records([(n, *record) for n, record in enumerate(records)])
        )
        return [
            (name, line_no, line_no + text.count("\n"), outcome)
            for (name, _, _, line_no, text), (_, _, outcome) in zip(records, outcomes)
        ]

    def refresh(self, lines: list[tuple], calls: list[tuple]) -> None:
        self.import_files([line for line in lines if line[2] not in ("p2p", "xp")])
        existing_event_count = len(self.tables["p2p"])
        self.import_files([line for line in lines if line[2] == "p2p"])
        for _, check_id, reviewer, state, _ in self.rows("p2p")[existing_event_count:]:
            self.book(reviewer, self.tables["checks"][check_id][1], state)
        self.import_files(
            [line for line in lines if line[2] == "xp"],
            lambda row: self._deserves(*row[1:]),
        )
        self.apply_calls(calls)

    def insert_offers(self, unchecked_rows: list[tuple]) -> list[tuple]:
        """Insert valid candidate rows. Return (row id, table, outcome, reviewer-peer points) for each candidate."""
        load_order = {**_LOAD_ORDER, "p2p": 4, "xp": 5}
        outcomes = []
        for table, row_id, row in sorted(
            extract_candidate_rows(unchecked_rows),
            key=lambda x: load_order.get(x[0], 3),
        ):
            error = self._fault(table, row, own_file=row[:1])
            points = None
            if (
                table == "xp"
                and error != "missing_value"
                and row[1] in self.tables["checks"]
            ):
                error = self._broken_award_rule(*row[1:]) or error
            if not error:
                self.tables[table][row[0]] = row
            if not error and table == "p2p":
                pair = (row[2], self.tables["checks"][row[1]][1])
                self.book(*pair, row[3])
                points = sum(
                    entry[3] for entry in self.rows(LEDGER) if entry[1:3] == pair
                )
            outcomes.append((row_id, table, error or "inserted", points))
        return outcomes

    def call_outcomes(self, calls: list[tuple]) -> list[tuple]:
        ids_by_seq = {seq: ids for seq, _, *ids in self.apply_calls(calls)}
        return [
            (seq, kind, seq in ids_by_seq, *ids_by_seq.get(seq, (None, None)))
            for seq, _, kind, *_ in set(calls)
        ]

    def import_files(
        self, lines: list[tuple], is_valid=lambda row: True
    ) -> list[tuple]:
        files = {(name, table): [] for _, name, table, *_ in lines}
        for _, name, table, separator, line_no, text in sorted(
            lines, key=lambda line: line[4]
        ):
            if line_no > 1:
                files[name, table].append(
                    (line_no, parse_record(table, text, separator))
                )

        report = []
        for name, table in sorted(
            files, key=lambda file: (_LOAD_ORDER[file[1]], file[0])
        ):
            records, seen_keys, first_bad_line = files[name, table], set(), None
            parsed_rows = {row[0]: row for _, row in records if isinstance(row, tuple)}
            for line_no, row in records:
                if (
                    self._fault(table, row, own_file=parsed_rows)
                    or row[0] in seen_keys
                    or not is_valid(row)
                ):
                    first_bad_line = line_no
                    break
                seen_keys.add(row[0])
            if first_bad_line is None:
                self.tables[table] |= parsed_rows
            report.append(
                (name, table, len(records), first_bad_line is None, first_bad_line)
            )
        return report

    def apply_calls(self, calls: list[tuple]) -> list[tuple]:
        """Apply deduplicated calls in sequence order. Return (seq, kind, check id, row id) for each accepted call."""
        accepted = []
        for seq, called_at, kind, peer, reviewer, task, state, time, *award in sorted(
            set(calls), key=lambda c: c[0]
        ):
            result = None
            if kind == "award":
                result = self._award(*award)
            elif (
                peer in self.tables["peers"]
                and task in self.tables["tasks"]
                and state in CHECK_STATES
            ):
                if (
                    kind == "review"
                    and parse_time_seconds(time) is not None
                    and reviewer in self.tables["peers"]
                ):
                    result = self._review(
                        peer,
                        reviewer,
                        task,
                        state,
                        parse_time_seconds(time),
                        called_at.date(),
                    )
                elif kind == "autocheck" and parse_time_seconds(time) is not None:
                    result = self._autocheck(
                        peer, task, state, parse_time_seconds(time)
                    )
            if result:
                accepted.append((seq, kind, *result))
        return accepted

    def book(self, reviewer: str, peer: str, state: str) -> None:
        existing_rows = [
            row for row in self.rows(LEDGER) if row[1:3] == (reviewer, peer)
        ]
        for id_, _, _, points in existing_rows:
            self.tables[LEDGER][id_] = (
                id_,
                reviewer,
                peer,
                points + (state == "Start"),
            )
        if not existing_rows:
            self._insert(LEDGER, reviewer, peer, 1)

    def _fault(self, table: str, row: tuple | str, own_file=()) -> str | None:
        if isinstance(row, str):
            return row
        cells = list(zip(row, TABLES[table]))
        if any(value is None and field.required for value, field in cells):
            return "missing_value"
        if any(field.allowed and value not in field.allowed for value, field in cells):
            return "bad_state"
        if row[0] in self.tables[table]:
            return "duplicate_key"
        for value, field in cells:
            if (
                field.parent
                and value is not None
                and value not in self.tables[field.parent]
            ):
                if field.parent != table or value not in own_file:
                    return "missing_parent"
        return None

    def _insert(self, table: str, *values) -> int:
        id_ = max(self.tables[table], default=0) + 1
        self.tables[table][id_] = (id_, *values)
        return id_

    def _checks_of(self, peer: str, task: str) -> list[int]:
        return [
            row[0]
            for row in self.tables["checks"].values()
            if row[1] == peer and row[2] == task
        ]

    def _states(self, table: str, check_id: int) -> list[str]:
        return [row[-2] for row in self.tables[table].values() if row[1] == check_id]

    def _review(self, peer, reviewer, task, state, time, day):
        if state == "Start":
            self._insert("checks", peer, task, day)
        check_id = max(self._checks_of(peer, task), default=None)
        if check_id is None:
            return None
        self.book(reviewer, peer, state)
        return check_id, self._insert("p2p", check_id, reviewer, state, time)

    def _autocheck(self, peer, task, state, time):
        passed_ids = [
            check_id
            for check_id in self._checks_of(peer, task)
            if "Success" in self._states("p2p", check_id)
        ]
        return (
            (max(passed_ids), self._insert("verter", max(passed_ids), state, time))
            if passed_ids
            else None
        )

    def _deserves(self, check_id, amount) -> bool:
        return not self._broken_award_rule(check_id, amount)

    def _broken_award_rule(self, check_id, amount) -> str | None:
        verdicts = [
            state for state in self._states("p2p", check_id) if state != "Start"
        ]
        violations = {
            "above_max": amount
            > self.tables["tasks"][self.tables["checks"][check_id][2]][2],
            "several_verdicts": len(verdicts) > 1,
            "review_failed": "Failure" in verdicts,
            "autocheck_failed": "Failure" in self._states("verter", check_id),
        }
        return next(filter(violations.get, violations), None)

    def _award(self, xp_id, check_id, amount):
        if (
            None in (xp_id, amount)
            or xp_id in self.tables["xp"]
            or check_id not in self.tables["checks"]
        ):
            return None
        if not self._deserves(check_id, amount):
            return None
        self.tables["xp"][xp_id] = (xp_id, check_id, amount)
        return check_id, xp_id
