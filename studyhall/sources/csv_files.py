"""Lossless CSV reading and writing that preserves spaces, quotes, line breaks, empty strings and nulls.

Spark's CSV reader cannot split a file that has quoted line breaks, repairs malformed quoting, and treats the first
record as the header if the real header is blank. Files are therefore read as text, in parallel regardless of size,
and the few multiline records are reassembled afterwards.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    replace,
    sort_array,
    struct,
    substring_index,
    url_decode,
    when,
)

from studyhall.functions.clock import format_time
from studyhall.functions.csv_text import (
    QUOTE,
    classify_line_quotes,
    strip_carriage_return,
)
from studyhall.lineage import (
    materialize,
    materialize_with_metrics,
    materialize_with_stats,
)
from studyhall.operators.joins import repeat_rows, union_by_name
from studyhall.operators.ordering import adjacent_pairs, with_running_values
from studyhall.schema import fields_of
from studyhall.session import limit_listing_parallelism

RECORDS_PER_FILE = 500_000

_SPLIT_COLUMNS = ["table_name", "path", "split"]
_LINE_COLUMNS = ["line_id", "file_name", "table_name", "sep", "line_no", "line_text"]
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def write_csv(
    df: DataFrame, table: str, folder: str, separator: str = ",", header: bool = True
) -> None:
    """Write a table's rows to a new folder of UTF-8 CSV files, quoting values only where necessary."""
    columns = [
        (
            format_time(col(field.name)).alias(field.name)
            if field.kind == "time"
            else field.name
        )
        for field in fields_of(table)
    ]
    # The writer quotes any record that starts with the comment character. Setting it to the quote avoids that.
    df.select(*columns).write.options(
        comment=QUOTE, maxRecordsPerFile=RECORDS_PER_FILE
    ).csv(
        folder,
        sep=_validate_separator(separator),
        header=header,
        escape=QUOTE,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_written_records(
    spark: SparkSession, folders: list[str], separator: str
) -> DataFrame:
    """Read ``write_csv`` output as ``table_name`` and ``record_text``. Each folder must be named after its table.

    The files are read line by line, so a row never holds more than one record.
    """
    folder_name = substring_index(
        substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    files = RawFiles([_scan_text(spark, folders, folder_name, separator)], crlf=False)
    return (
        files.lines()
        .filter("line_no > 1")
        .selectExpr("table_name", "line_text AS record_text")
    )


def open_files(
    spark: SparkSession,
    paths: dict[str, str | list[str]],
    separator: str = ",",
    crlf: bool = True,
) -> "RawFiles":
    """Open the CSV files given as ``{table: files or folder}``, with one scan per table."""
    return RawFiles(
        [
            _scan_text(spark, path, lit(table), separator)
            for table, path in paths.items()
        ],
        crlf,
    )


def read_lines(
    spark: SparkSession,
    paths: dict[str, str | list[str]],
    separator: str = ",",
    crlf: bool = True,
) -> DataFrame:
    """Read the raw records of the CSV files given as ``{table: files or folder}``."""
    return open_files(spark, paths, separator, crlf).lines()


def read_partitioned_lines(
    spark: SparkSession, folder: str, crlf: bool = False
) -> DataFrame:
    """Like ``read_lines``, but for files partitioned as ``table_name=<table>/sep=<separator>``."""
    with limit_listing_parallelism(spark):
        scan = spark.read.schema("value string, table_name string, sep string").text(
            folder, lineSep="\n"
        )
    return (
        RawFiles([scan], crlf).lines()
        if scan.inputFiles()
        else read_lines(spark, {"": folder})
    )


class RawFiles:
    """Raw CSV records from text scans with ``table_name`` and ``sep`` columns. ``size`` is the total line count.

    A line feed ends a record unless it is inside a quoted field. A quote opens a field only at the start of the field,
    and only if the next unescaped quote ends that field, so an unmatched quote corrupts only its own line. Line 1 is
    always a separate row. With ``crlf``, a record's trailing carriage return is treated as part of the line ending.
    """

    def __init__(self, scans: list[DataFrame], crlf: bool):
        spark = scans[0].sparkSession
        # Lines are identified by position within a split, so splits must not vary with the number of active executors.
        if spark.conf.get(_MIN_PARTITIONS_CONF, None) is None:
            spark.conf.set(_MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
        self._scans = [_with_line_positions(scan) for scan in scans]
        self._text = (
            strip_carriage_return(col("line_text")) if crlf else col("line_text")
        )

        # In a single pass, count the lines per split and find those that could open or close a multiline field.
        line_summary, metrics = materialize_with_metrics(
            union_by_name(self._scans)
            .withColumn("roles", classify_line_quotes(self._text, col("sep")))
            .groupBy(
                *_SPLIT_COLUMNS,
                "roles",
                when(col("roles").isNotNull(), col("counter")).alias("own"),
            )
            .agg(F.min("counter").alias("counter"), count("*").alias("lines")),
            lines=F.sum("lines"),
            splits=count_if(isnull("roles")),
            marks=count("roles"),
            openers=count_if("roles.opens"),
            hinges=expr("count_if(roles.closes AND (roles.opens OR roles.reopens))"),
        )
        self.size = metrics["lines"] or 0
        self._splits = _compute_split_offsets(line_summary, metrics["splits"])
        self._members = None
        if metrics["openers"]:
            quote_lines = _numbered(
                line_summary.dropna(subset="roles"), self._splits
            ).filter("line_no > 1")
            self._members = _members(
                _find_multiline_spans(
                    quote_lines, metrics["marks"], may_chain=metrics["hinges"] > 0
                )
            )

    def lines(self, scan_index: int | None = None) -> DataFrame:
        """Return the records of one scan, or of all scans, with the schema of the ``csv_lines`` feed.

        ``line_no`` is the line on which a record starts, and ``line_id`` is ordered by table, file name and line
        number.
        """
        lines = _numbered(
            (
                union_by_name(self._scans)
                if scan_index is None
                else self._scans[scan_index]
            ),
            self._splits,
        ).select(*_LINE_COLUMNS)
        return (
            lines
            if self._members is None
            else _merge_multiline_records(lines, self._members)
        ).withColumn("line_text", self._text)


def _scan_text(
    spark: SparkSession, path: str | list[str], table_name: Column, separator: str
) -> DataFrame:
    return spark.read.text(path, lineSep="\n").withColumns(
        {"table_name": table_name, "sep": lit(_validate_separator(separator))}
    )


def _validate_separator(separator: str) -> str:
    if len(separator) != 1 or separator in f"{QUOTE}\r\n":
        raise ValueError(
            f"the separator must be one character, and no quote or line break: {separator!r}"
        )
    return separator


def _with_line_positions(scan: DataFrame) -> DataFrame:
    return scan.select(
        "table_name",
        "sep",
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("counter"),
        col("value").alias("line_text"),
    )


def _compute_split_offsets(line_summary: DataFrame, num_splits: int) -> DataFrame:
    """Compute line offsets as a running total of split sizes. This suffices as a split's lines are read in order."""
    sizes = line_summary.groupBy(*_SPLIT_COLUMNS).agg(
        F.min("counter").alias("first"), F.sum("lines").alias("size")
    )
    sizes = sizes.withColumn(
        "file_name", url_decode(replace("path", lit("+"), lit("%2B")))
    )
    return materialize_with_stats(
        with_running_values(
            sizes,
            [],
            ["table_name", "file_name", "split"],
            sums={"through": col("size")},
            size=num_splits,
        )
        .withColumn("before_split", col("through") - col("size"))
        .withColumn(
            "before_file",
            F.min("before_split").over(Window.partitionBy("table_name", "file_name")),
        )
    )


def _numbered(lines: DataFrame, split_offsets: DataFrame) -> DataFrame:
    position = col("counter") - col("first") + 1
    changed_error = raise_error(
        "the files, or the settings that split them, changed while they were being read"
    )
    line_id = when(
        position.between(1, col("size")), col("before_split") + position
    ).otherwise(changed_error)
    numbered = lines.join(split_offsets, _SPLIT_COLUMNS, "left").withColumn(
        "line_id", line_id
    )
    return numbered.withColumn("line_no", col("line_id") - col("before_file"))


def _find_multiline_spans(
    quote_lines: DataFrame, num_quote_lines: int, may_chain: bool
) -> DataFrame:
    """Return the ``start`` and ``end`` line of each multiline field, and its record's first line as ``opening``.

    A multiline field runs from one line flagged by ``classify_line_quotes`` to the next. ``may_chain`` is needed
    only if some line could both close one field and open another.
    """
    candidates = (
        adjacent_pairs(
            quote_lines,
            ["table_name", "file_name"],
            ["line_id", "roles"],
            num_quote_lines,
        )
        .filter("(earlier.roles.opens OR earlier.roles.reopens) AND later.roles.closes")
        .selectExpr(
            "earlier.line_id AS start",
            "later.line_id AS end",
            "earlier.roles.opens",
            "earlier.roles.reopens",
        )
    )
    if may_chain:
        flagged, metrics = materialize_with_metrics(
            _with_continuation_flag(candidates), chained=count_if("continues")
        )
        candidates = flagged
        may_chain = metrics["chained"]
    if not may_chain:
        return candidates.filter("opens").withColumn("opening", col("start"))

    # A line that may close one field and open the next either resets, keeps or flips the in-quotes state. The current
    # state therefore follows from the last reset and the parity of the flips since then.
    is_reset = ~col("continues") | (col("opens") == col("reopens"))
    flip_counts = materialize(
        with_running_values(
            flagged,
            [],
            ["start"],
            sums={"flips": (~is_reset & col("opens")).cast("int")},
        )
    )
    states = with_running_values(
        flip_counts,
        [],
        ["start"],
        latest={"base": when(is_reset, expr("int(opens) + flips"))},
    )
    quoted_spans = materialize(
        states.filter("(base + flips) % 2 = 1").select("start", "end")
    )
    record_start = when(~col("continues"), col("start"))
    return with_running_values(
        materialize(_with_continuation_flag(quoted_spans)),
        [],
        ["start"],
        latest={"opening": record_start},
    )


def _with_continuation_flag(spans: DataFrame) -> DataFrame:
    span_ends = spans.select(col("end").alias("start"), lit(True).alias("continues"))
    return spans.join(span_ends, "start", "left").fillna(False, "continues")


def _members(spans: DataFrame) -> DataFrame:
    """Map each ``line_id`` in a multiline record to the id of the record's first line, ``opening``."""
    line_count = (
        col("end") - col("start") + (col("start") == col("opening")).cast("int")
    )
    span_lines = repeat_rows(spans.select("opening", "start", "end"), line_count)
    return materialize_with_stats(
        span_lines.selectExpr("opening", "end + 1 - position AS line_id")
    )


def _merge_multiline_records(lines: DataFrame, line_to_record: DataFrame) -> DataFrame:
    """Merge each multiline record into one row. Only lines of confirmed multiline records are aggregated."""
    merged = (
        lines.join(line_to_record, "line_id")
        .groupBy("opening")
        .agg(sort_array(collect_list(struct(*lines.columns))).alias("pieces"))
        .select(
            col("pieces")[0]
            .withField("line_text", array_join("pieces.line_text", "\n"))
            .alias("record")
        )
    )
    return lines.join(line_to_record, "line_id", "left_anti").unionByName(
        merged.select("record.*")
    )
