"""Test assertion helpers and single-machine reference implementations of the library's Spark logic."""

import bz2
import csv
import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from latebird.plans.processing_sql import MODEL_ROWS
from latebird.record import CATEGORICAL_COLUMNS, COLUMNS, FEATURES, LABEL
from tests.samples import SCHEMAS


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set Spark session configs for the duration of the block and unset them on exit."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def sql_relation(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Register the tables in `data_dir` as DuckDB views and return the query's relation."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.sql(sql)


def sql_rows(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the tables in `data_dir` and return the rows as dicts."""
    relation = sql_relation(data_dir, sql)
    return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def _sort_rows(rows: Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [
            repr(value)
            for value in row
            if value is not None and not isinstance(value, float)
        ]
        return (
            non_floats,
            [value is None for value in row],
            [value for value in row if isinstance(value, float)],
        )

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        (tuple(row.values() if isinstance(row, dict) else row) for row in rows),
        key=sort_key,
    )


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, counting duplicates and comparing floats within `tolerance`."""

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query."""
    relation = sql_relation(data_dir, sql)
    assert (
        result_df.columns == relation.columns
    ), f"{result_df.columns} instead of {relation.columns}"
    assert_same_rows(result_df, relation.fetchall())


def integer(text: str | None) -> int | None:
    """Parse a string as a 32-bit integer, returning None if it is missing, malformed or out of range."""
    if text is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", text, re.ASCII):
        return None
    return int(text) if -(2**31) <= int(text) < 2**31 else None


def known(text: str | None) -> str | None:
    """Return the string unchanged, or None if it is empty or "NA"."""
    return None if text in ("", "NA") else text


def typed_row(row: dict) -> dict:
    """Return a copy of the row with its flight columns cast to their types."""
    return row | {
        name: (known if name in CATEGORICAL_COLUMNS else integer)(row[name])
        for name in COLUMNS
        if name in row
    }


def parse_delivered_file(
    file_name: str, content: bytes
) -> str | list[tuple[int, str, list[str]]]:
    """Return (line number, text, fields) for each non-empty line, or the file's rejection reason."""
    if not file_name.lower().endswith(("csv", "csv.bz2")):
        return "not_csv"
    if not content:
        return "empty_file"
    try:
        text = (
            bz2.decompress(content) if file_name.lower().endswith("bz2") else content
        ).decode("utf-8-sig")
    except (OSError, ValueError):
        return "unreadable"
    return [
        (i, line, next(csv.reader([line])))
        for i, line in enumerate(re.split("\r?\n", text), 1)
        if line
    ]


def iter_data_lines(data_dir: str) -> Iterator[dict]:
    """Yield each data line of the readable files with its location, extra field count and parsed record."""
    for file in table_rows(data_dir, "flight_files"):
        lines = parse_delivered_file(file["file_name"], file["content"])
        for line_number, line, fields in [] if isinstance(lines, str) else lines[1:]:
            header = [name.lower() for name in lines[0][2]]
            record = {
                name: dict(zip(header, fields)).get(name) or None for name in COLUMNS
            }
            location = {
                "file_name": file["file_name"],
                "number": line_number,
                "line": line,
            }
            yield location | {"surplus": len(fields) - len(header), "record": record}


def group(rows: Iterable, *key_columns: str) -> dict[tuple, list]:
    """Group rows by the given key columns."""
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[name] for name in key_columns), []).append(row)
    return groups


def sql_model_rows(data_dir: str) -> list[dict]:
    """Return the processed flights where all four features are non-null."""
    return sql_rows(data_dir, f"FROM {MODEL_ROWS}")


def build_design_matrix(rows: list, features=FEATURES) -> np.ndarray:
    """Build a design matrix with an intercept column followed by the features."""
    return np.array([[1.0, *(row[name] for name in features)] for row in rows])


def get_labels(rows: list) -> np.ndarray:
    """Return the labels (arrival delays) as a float array."""
    return np.array([row[LABEL] for row in rows], dtype=float)


def fit(rows: list, features=FEATURES) -> np.ndarray:
    """Fit ordinary least squares and return the intercept followed by the coefficients."""
    return np.linalg.lstsq(build_design_matrix(rows, features), get_labels(rows))[0]


def compute_residuals(rows: list, weights: np.ndarray, features=FEATURES) -> np.ndarray:
    """Return the arrival delay minus the linear prediction for each row."""
    return get_labels(rows) - build_design_matrix(rows, features) @ weights


def root_mean_square(values) -> float:
    """Return the root mean square of the values, which is the RMSE when they are residuals."""
    return float(np.sqrt(np.mean(np.square(values))))


def least_squares_rmse(rows: list, features=FEATURES) -> float:
    """Return the training RMSE of an ordinary least squares fit."""
    return root_mean_square(compute_residuals(rows, fit(rows, features), features))
