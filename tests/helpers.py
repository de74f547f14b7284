"""Helpers for comparing Spark results with DuckDB and NumPy reference implementations."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from wearcast.sources.tables import small_table


def load(data_dir, table_name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def frame(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def rows(df: DataFrame, *sort_columns: str) -> list[tuple]:
    return [tuple(row) for row in df.orderBy(*(sort_columns or df.columns)).collect()]


def run_sql(sql: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_tables_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Null differs from NaN, and floats use rtol=1e-9."""
    actual = actual.toArrow()
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null() == expected_col.is_null(), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=field.name,
            )
        else:
            assert actual_col == expected_col, field.name


def average_precision(labels, scores) -> float:
    """Return the mean precision over positive examples, using each one's score as an inclusive threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean(
            [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
            or [0]
        )
    )


def create_df(spark, schema: str, records) -> DataFrame:
    """Create a DataFrame from in-memory test records."""
    return small_table(spark, records, schema)
