"""Helpers for building small test tables and comparing results."""

import csv
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staywise.schema import ADDONS, EXTRACT_FIELDS, TABLE_SCHEMAS, WAREHOUSE_COLUMNS
from staywise.sources.releases import Release

# Synthetic subscriber profile; tests override fields as needed.
DEFAULT_PROFILE = {
    "gender": "Male",
    "senior_citizen": 0,
    "partner": "Yes",
    "dependents": "No",
    "tenure": 20,
    "phone_service": "Yes",
    "multiple_lines": "No",
    "internet_service": "DSL",
    **dict.fromkeys(ADDONS, "No"),
    "contract": "One year",
    "paperless_billing": "No",
    "payment_method": "Mailed check",
    "monthly_charges": "50.00",
    "total_charges": "1000.00",
}


def at(hours: float) -> datetime:
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_subscriber(customer_id: str, churn: str | None = "No", **fields) -> dict:
    label = (
        {"churn": churn, "churn_flag": int(churn == "Yes")}
        if churn
        else {"absent_from": ["churn_status"]}
    )
    return {"customer_id": customer_id, **DEFAULT_PROFILE, **label, **fields}


def make_extract_row(
    row_id: int, customer_id: str | None, hours: float = 0, **fields
) -> dict:
    defaults = {
        field: str(make_subscriber("")[column])
        for column, field in EXTRACT_FIELDS.items()
    }
    return {
        "row_id": row_id,
        "delivered_at": at(hours),
        **defaults,
        "customerid": customer_id,
        **fields,
    }


def make_request(
    request_id: int, customer_id: str | None = None, hours: float = 0, **fields
) -> dict:
    return {
        "request_id": request_id,
        "requested_at": at(hours),
        "customer_id": customer_id,
        **DEFAULT_PROFILE,
        **fields,
    }


def update(
    update_id: int,
    customer_id: str | None,
    hours: float,
    kind: str | None,
    churn: str | None = None,
) -> dict:
    return {
        "update_id": update_id,
        "customer_id": customer_id,
        "recorded_at": at(hours),
        "kind": kind,
        "churn": churn,
    }


def append_to_table(source_dir: Path, name: str, rows: Iterable[dict]) -> str:
    """Append one Parquet file to table ``name`` in ``source_dir`` and return the source path."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    decimal_fields = [field.name for field in schema if pa.types.is_decimal(field.type)]
    typed_rows = [
        row
        | {
            field: Decimal(row[field])
            for field in decimal_fields
            if row.get(field) is not None
        }
        for row in rows
    ]
    table_dir = Path(source_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(typed_rows, schema),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )
    return str(source_dir)


def write_warehouse(source_dir: Path, subscribers: list[dict]) -> str:
    """Write the four warehouse tables, omitting each subscriber from the tables listed in its ``absent_from``."""
    for name in WAREHOUSE_COLUMNS:
        append_to_table(
            source_dir,
            name,
            [row for row in subscribers if name not in row.get("absent_from", ())],
        )
    return str(source_dir)


def read_parquet_rows(source: str, name: str) -> list[dict]:
    return pq.read_table(Path(source) / f"{name}.parquet").to_pylist()


def write_deployed_model(target_dir: Path, source: str) -> str:
    for name in ("model_features", "model_trees", "model_metadata"):
        append_to_table(target_dir, name, read_parquet_rows(source, name))
    return str(target_dir)


def delete_last_commit(output_dir: str) -> None:
    """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
    for commits_dir in Path(output_dir).glob("_progress/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str) -> dict:
    rows = collect_rows(df)
    assert len({row[key] for row in rows}) == len(rows), f"{key} repeats"
    return {row[key]: row for row in rows}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def read_csv_rows(release: Release, name: str) -> list[dict]:
    part_files = sorted(Path(release.path(f"{name}.csv")).glob("part-*"))
    return [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


def run_sql(statement: str, source: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(source) / f"{name}.parquet"
            if path.exists():
                conn.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        conn.execute("SET TimeZone = 'UTC'")
        return pa.table(conn.sql(statement))


def assert_matches_sql(df: DataFrame, statement: str, source: str) -> None:
    expected = run_sql(statement, source)
    assert df.columns == expected.column_names
    assert_same_rows(collect_rows(df), expected.to_pylist())


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    def sort_key(row: dict) -> str:
        return str(
            [value for value in row.values() if not isinstance(value, float | list)]
        )

    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert _is_close(left, right, tolerance), f"{left} != {right}"


def _is_close(left, right, tolerance: float) -> bool:
    if type(left) is not type(right):
        return False
    if isinstance(left, dict):
        return left.keys() == right.keys() and all(
            _is_close(left[key], right[key], tolerance) for key in left
        )
    if isinstance(left, list):
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right)
        )
    return (
        math.isclose(left, right, rel_tol=1e-12, abs_tol=tolerance)
        if isinstance(left, float)
        else left == right
    )


def pairwise_auc(labels, scores) -> float:
    """Compute ROC-AUC as the fraction of correctly ranked churned/retained pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    positive_scores = scores[labels == 1]
    negative_scores = np.sort(scores[labels != 1])
    doubled_ranks = negative_scores.searchsorted(
        positive_scores, "left"
    ) + negative_scores.searchsorted(positive_scores, "right")
    return doubled_ranks.mean() / 2 / len(negative_scores)


def fit_reference_logistic_regression(
    features: np.ndarray, labels: np.ndarray, c: float
):
    """Fit a class-balanced, L2-penalised logistic regression, assert a zero gradient, and return its scoring function."""
    design = np.column_stack([features, np.ones(len(features))])
    sample_weights = (
        c
        * len(labels)
        / (2 * np.where(labels == 1, labels.sum(), len(labels) - labels.sum()))
    )
    ridge, coefficients = np.diag([1.0] * features.shape[1] + [0.0]), np.zeros(
        design.shape[1]
    )
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (sample_weights * (probs - labels)) + ridge @ coefficients
        coefficients -= np.linalg.solve(
            design.T * (sample_weights * probs * (1 - probs)) @ design + ridge, gradient
        )
    assert np.abs(gradient).max() < 1e-6
    return lambda rows: 1 / (1 + np.exp(-rows @ coefficients[:-1] - coefficients[-1]))
