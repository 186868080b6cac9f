"""Field-level and file-level tests for CSV parsing and export. All malformed inputs are synthetic."""

import itertools
import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, transform

from studyhall.functions.csv_text import split_record, cast_field, unquote
from studyhall.plans import jobs
from studyhall.plans.publishing import export_csv
from studyhall.schema import SPARK_TYPES, TABLES
from studyhall.sources import folders
from studyhall.sources.csv_files import read_lines
from studyhall.sources.tables import open_tables
from tests import one_by_one
from tests.helpers import (
    assert_same_rows,
    make_df,
    load_tables,
    collect_rows,
    track_scanned_rows,
    settings,
    write_tables,
)


def enumerate_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def format_csv_row(row: tuple, table: str) -> str:
    def format_field(value, kind: str) -> str:
        if value is None:
            return ""
        if kind == "time":
            return f"{value // 3600:02}:{value // 60 % 60:02}:{value % 60:02}"
        if kind == "text" and (not value or set(value) & set(';"\r\n')):
            return '"' + value.replace('"', '""') + '"'
        return str(value)

    return ";".join(
        format_field(value, field.kind) for value, field in zip(row, TABLES[table])
    )


def test_split_record_matches_reference_for_all_short_inputs(spark):
    cases = [
        (text, sep)
        for sep in ",|\t \\]^-d7\u00a7\U0001f989"
        for text in enumerate_strings(f'a"\n{sep}', 5)
    ]
    cases.append(('"' + 'x""' * 100_000 + '",b', ","))
    fields = transform(split_record(col("text"), col("sep")), unquote)
    for text, separator, actual in (
        make_df(spark, cases, "text string, sep string").select("*", fields).collect()
    ):
        assert actual == one_by_one.split_fields(text, separator), (text, separator)


@pytest.mark.parametrize("kind", ["int", "counter", "bigint", "date", "time"])
def test_cast_field_parses_types_strictly(spark, kind):
    texts = [
        "",
        " ",
        "7",
        "+07",
        "-0",
        "- 1",
        "1.0",
        "1e3",
        "7\n",
        "\t7 ",
        "\u0667",
        "1L",
        "0" * 40 + "5",
        "+",
        "0x1",
    ]
    texts += [
        str(sign * 2**bits + offset)
        for sign in (1, -1)
        for bits in (31, 63)
        for offset in (-1, 0)
    ]
    texts += [
        "2024-02-29",
        "\t2024-02-29 ",
        "2023-02-29",
        "2024-2-9",
        "2024-02-29T",
        "0000-01-01",
        "0001-01-01",
    ]
    texts += [
        "1582-10-10",
        "9999-12-31",
        "2024",
        "00:00:00",
        " 23:59:59\t",
        "24:00:00",
        "1:02:03",
        "01:02:03.5",
    ]

    def parse_or_none(text: str):
        try:
            return one_by_one.parse_value(text, kind)
        except ValueError:
            return None

    value_col = cast_field(col("text"), kind).cast(SPARK_TYPES[kind])
    actual_df = make_df(spark, zip(texts), "text string").select("text", value_col)
    assert dict(collect_rows(actual_df)) == {
        text: parse_or_none(text) for text in texts
    }


def test_read_lines_preserves_line_numbers_and_quoted_newlines_across_splits(
    spark, tmp_path
):
    rng = random.Random(3)
    records = [
        rng.choice([f"{n},plain", f'{n},"two\nlines"', f'"a\n""\n\nb",{n}', ""])
        for n in range(300)
    ] + ["end"]
    (tmp_path / "with space.csv").write_text(
        'unpaired " in the header\n' + "\n".join(records)
    )
    line_numbers = itertools.accumulate(
        (record.count("\n") + 1 for record in records), initial=2
    )

    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "256",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines_df = (
            read_lines(spark, {"peers": str(tmp_path)})
            .filter("line_no > 1")
            .orderBy("line_id")
        )
        assert collect_rows(lines_df.select("line_no", "line_text")) == list(
            zip(line_numbers, records)
        )


def test_unmatched_quotes_do_not_merge_lines(spark, tmp_path):
    lines = [
        "header",
        '1,5" disk',
        "2,sound",
        '3,3" disk',
        '4,"never closed',
        "5,sound",
    ]
    (tmp_path / "stray.csv").write_text("\n".join(lines))
    assert_same_rows(
        read_lines(spark, {"peers": str(tmp_path)}).select("line_no", "line_text"),
        enumerate(lines, 1),
    )


@pytest.mark.parametrize(
    "pieces",
    [['"', '"', ",", "\n", "\n", "a"], ['",', ',"', '"', "\n", "\n", '""', '","']],
)
def test_record_boundaries_match_reference(spark, tmp_path, pieces):
    rng = random.Random(len(pieces))
    contents = {
        f"{name}.csv": "".join(rng.choices(pieces, k=1_500)) + "\n"
        for name in ("a+b", "a b", "%41")
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        actual = (
            read_lines(spark, {"peers": str(tmp_path)})
            .filter("line_no > 1")
            .orderBy("line_id")
            .collect()
        )
    assert [
        (Path(row.file_name).name, row.line_no, row.line_text) for row in actual
    ] == [
        (name, *record)
        for name in sorted(contents)
        for record in one_by_one.split_records(contents[name], ",")
    ]


def test_export_uses_minimal_quoting(spark, odd_dir, tmp_path):
    names = enumerate_strings('a #;"\r\n\\\t\0', 3)
    tables = load_tables(odd_dir) | {
        "peers": [(name, date(987, 1, 2)) for name in names]
    }
    tables["tasks"] = [(name, parent, 1) for name, parent in zip(names, [None, *names])]
    exported_df = jobs.csv_export(
        spark, write_tables(tmp_path / "data", **tables), str(tmp_path / "out")
    )
    assert all(file.endswith(".csv") for file in exported_df.inputFiles()) and len(
        exported_df.inputFiles()
    ) >= len(TABLES)
    assert_same_rows(
        exported_df,
        [
            (table, format_csv_row(row, table))
            for table in TABLES
            for row in tables[table]
        ],
    )


def test_export_with_long_values_is_read_back_in_multiple_splits(spark, tmp_path):
    peers = [
        (f"{n} " + ("x" * 999 + "\n;"[n % 2]) * 30, date(2000, 1, 1))
        for n in range(300)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        exported_df = jobs.csv_export(
            spark,
            write_tables(tmp_path, peers=peers),
            str(tmp_path / "out"),
            names=("peers",),
        )
        with track_scanned_rows(spark) as counts:
            assert_same_rows(
                exported_df, [("peers", format_csv_row(row, "peers")) for row in peers]
            )
    assert len(exported_df.inputFiles()) == 1 and max(counts) >= 150 * 32


def test_export_replaces_previous_export(spark, odd_dir, empty_dir, tmp_path):
    for data_dir in (odd_dir, empty_dir):
        export_dir = export_csv(open_tables(spark, data_dir), "xp", str(tmp_path), "|")
    assert [file.read_text() for file in Path(export_dir).glob("*.csv")] == [
        "id|check_id|xp_amount\n"
    ]
    assert list(tmp_path.glob("_superseded/xp-*/*.csv"))


def test_previous_export_is_preserved_when_move_fails(
    spark, odd_dir, empty_dir, tmp_path, monkeypatch
):
    export_dir = Path(export_csv(open_tables(spark, odd_dir), "xp", str(tmp_path)))
    original_move = folders._move
    files_before = sorted(export_dir.iterdir())

    def move_or_interrupt(session, source: str, target: str) -> None:
        if "_drafts" in source:
            raise KeyboardInterrupt
        original_move(session, source, target)

    monkeypatch.setattr(folders, "_move", move_or_interrupt)
    with pytest.raises(KeyboardInterrupt):
        export_csv(open_tables(spark, empty_dir), "xp", str(tmp_path))
    assert sorted(export_dir.iterdir()) == files_before


@pytest.mark.parametrize("separator", ["", ";;", '"', "\n"])
def test_export_rejects_invalid_separators(spark, empty_dir, tmp_path, separator):
    with pytest.raises(ValueError, match="separator"):
        export_csv(open_tables(spark, empty_dir), "xp", str(tmp_path), separator)
