"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from studyhall.definitions import load_reference_sql

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "toxic": pa.int32(), "quality": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
    "pages": pa.schema({"page_id": pa.int64(), "html": pa.string()}),
}

# Column names that collide with those the operators create, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "finding",
        "Fields",
        "row_key",
        "size",
        "count",
        "rows",
        "ranges",
        "offset",
        "fingerprint",
        "label",
        "score",
    ),
    *(
        "copies",
        "item_id",
        "kept",
        "secrets",
        "languages",
        "shard",
        "query",
        "_slice",
        "_spread",
        "a.b",
    ),
    *(
        "anchor",
        "positives",
        "block",
        "matrix",
        "row",
        "item",
        "term",
        "team",
        "rank",
        "N_Words",
        "input_kept",
        "kind",
    ),
)


def make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema. Omitted trailing columns are filled with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def make_corpus_df(spark, rows: Iterable[tuple], name: str = "documents") -> DataFrame:
    """Create a three-partition DataFrame with extra columns whose names collide with the operators' columns."""
    df = spark.createDataFrame(make_arrow_table(name, rows)).repartition(3)
    return df.withColumns(
        {column: lit("mine") for column in CLASHING_COLUMNS if column not in df.columns}
    )


def write_folder(data_dir: Path, **tables: Iterable[tuple]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def run_reference_sql(data_dir: str, job: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.execute(load_reference_sql("llm", job)).fetchall()


def generate_text(
    num_words: int, seed: int, letters: str = "abcdefghilmnoprstuéß"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def make_edge_case_texts() -> list[tuple]:
    """Return (id, text) rows covering nulls, blanks, unusual whitespace, a long text, and duplicate rows and IDs."""
    duplicate_text = generate_text(70, seed=901)
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r"),
        (903, "one"),
        (904, "İstanbul ΣΊΣΥΦΟΣ\x1c\x85 😀 東京\x00"),
        (905, generate_text(60_000, seed=905)),
        (906, duplicate_text),
        (906, duplicate_text),
        (906, generate_text(30, seed=906)),
        (None, generate_text(80, seed=907)),
        (None, duplicate_text),
        (None, None),
        (-(2**63), generate_text(20, seed=908)),
        (2**63 - 1, f"{duplicate_text} and more"),
    ]
