"""Helpers for collecting Spark and DuckDB results as dicts and comparing them."""

import json
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from changeloom.sources.tables import table_path


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def query_rows(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table().to_pylist()


def read_latest_report(output_dir: Path) -> dict:
    return json.loads(max(output_dir.glob("reports/*.json")).read_text())


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    return f"{value:.9e}" if isinstance(value, float) else value


def _to_multiset(rows: Iterable[dict]) -> Counter:
    return Counter(
        tuple((name, _normalize_value(row[name])) for name in sorted(row))
        for row in rows
    )


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    actual = _to_multiset(actual)
    expected = _to_multiset(expected)
    extra = sorted(actual - expected, key=str)
    missing = sorted(expected - actual, key=str)
    assert not extra and not missing, (
        f"{len(extra)} extra rows, such as {extra[:2]}; "
        f"{len(missing)} missing, such as {missing[:2]}"
    )
