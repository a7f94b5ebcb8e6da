"""Helpers for building small test inputs and comparing results."""

from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotawatch.sources.inputs import SCHEMAS
from quotawatch.statements import with_common_relations

JAN, JUN, SEP, OCT, NOV, DEC = (date(2023, month, 1) for month in (1, 6, 9, 10, 11, 12))

# Sector ID, name, code and the minimum shares for Yellow, Green and High Green. The first seven
# are the standard sectors; the last two exist only to cover edge cases.
CONSTRUCTION, MANUFACTURING, RETAIL, TECHNOLOGY, HEALTHCARE, LOGISTICS, FINANCE = range(
    1, 8
)
NARROW, PAVING = 8, 9
SECTORS = [
    (CONSTRUCTION, "Construction", "C", 0.06, 0.10, 0.18),
    (MANUFACTURING, "Manufacturing", "M", 0.05, 0.10, 0.18),
    (RETAIL, "Retail", "R", 0.20, 0.30, 0.40),
    (TECHNOLOGY, "Information Technology", "IT", 0.15, 0.20, 0.30),
    (HEALTHCARE, "Healthcare", "H", 0.10, 0.15, 0.25),
    (LOGISTICS, "Logistics & Transport", "L", 0.08, 0.12, 0.20),
    (FINANCE, "Finance & Insurance", "F", 0.25, 0.35, 0.45),
    (NARROW, "Narrow", "N", 0.09, 0.10, 0.18),
    (PAVING, "Paving", "P", 0.04, 0.07, 0.16),
]

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
_filing_ids = count(1_000_000)


def company(
    company_id, sector_id=CONSTRUCTION, name=None, city="Harbour", size="Small"
):
    return company_id, name or f"Firm {company_id}", city, sector_id, size


def make_filing(company_id, month, total, saudi, filed_at=None, filing_id=None):
    """Build a headcounts row. By default it is filed on time and gets the next sequential ID."""
    filed_at = filed_at or datetime(month.year, month.month, 1) + timedelta(days=33)
    return (
        filing_id or next(_filing_ids),
        company_id,
        month,
        total,
        saudi,
        filed_at,
        None,
    )


def arrow_table(rows, schema):
    fields = [column.split() for column in schema.split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_table(path, name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, SCHEMAS[name]), path)


def write_inputs(data_dir, **tables):
    """Write all input tables. Omitted tables are empty, except sectors, which uses ``SECTORS``."""
    tables.setdefault("sectors", SECTORS)
    for name in SCHEMAS:
        if (rows := tables.get(name, [])) is not None:
            write_table(Path(data_dir) / f"{name}.parquet", name, rows)
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run DuckDB SQL against the input tables in ``data_dir`` and return an Arrow table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(name)
    return connection.sql(sql).to_arrow_table()


def query_relations(data_dir, query):
    """Query the common relations, such as ``snapshots``, and return a pandas DataFrame."""
    return run_sql(data_dir, with_common_relations(query)).to_pandas()


def collect_rows(result, *columns):
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return [
        tuple(row) for row in (result.select(*columns) if columns else result).collect()
    ]


def sorted_rows(result, *columns):
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    return sorted(
        collect_rows(result, *columns),
        key=lambda row: [(v is not None, v) for v in row],
    )


def assert_same_table(actual, expected):
    """Assert that two Arrow tables are equal within floating-point tolerance, ignoring row order."""
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert actual_field.type == expected_field.type or pa.types.is_list(
            actual_field.type
        ), actual_field.name
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (column.name, "ascending")
        for column in actual.schema
        if not pa.types.is_floating(column.type) and not pa.types.is_list(column.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for column in actual.schema:
        expected_values = expected[column.name].to_pylist()
        if pa.types.is_floating(column.type):
            expected_values = [
                v if v is None else pytest.approx(v, rel=1e-9, abs=1e-9)
                for v in expected_values
            ]
        assert actual[column.name].to_pylist() == expected_values, column.name


def executed_plan(result):
    """Execute a DataFrame and return its final physical plan as a string."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def reference_connected_components(nodes, edges):
    """Map each node to the minimum ID in its connected component."""
    labels = {node: node for node in nodes}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
