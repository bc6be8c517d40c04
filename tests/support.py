"""Helpers for building small inputs and comparing results."""

import json
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, spark_partition_id, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapwise.sources.schemas import ENDPOINTS, TABLES
from lapwise.sources.tables import table_path


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=timezone.utc)


def make_records(columns: str, *values: tuple, **defaults) -> list[dict]:
    """Build dicts keyed by the space-separated `columns`, applying `defaults` to each."""
    return [
        {**defaults, **dict(zip(columns.split(), row, strict=True))} for row in values
    ]


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(TABLES[name]))
    unknown = {column for row in rows for column in row} - set(schema.names)
    assert not unknown, f"{name} has no columns {unknown}"
    return pa.Table.from_pylist(rows, schema)


def table(
    spark: SparkSession, name: str, columns: str = "", *values: tuple, **defaults
) -> DataFrame:
    """Build an input table DataFrame with `make_records`. Unspecified columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(name, make_records(columns, *values, **defaults))
    )


def land_rows(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Append `rows` to an input table as a Parquet file that stays hidden until fully written."""
    table_dir = Path(table_path(str(data_dir), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(_to_arrow_table(name, rows), table_dir / ".landing")
    (table_dir / ".landing").rename(table_dir / f"delivery-{file_index}.parquet")


def save(base_dir: Path, files: dict[str, str]) -> None:
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(text, encoding="utf-8")


def land_payloads(landing_dir: Path, endpoint: str, *payloads: tuple) -> None:
    """Write an endpoint's (session or season, page, body) payloads to a JSON Lines landing file."""
    endpoint_dir = landing_dir / endpoint
    endpoint_dir.mkdir(parents=True, exist_ok=True)
    lines = map(
        json.dumps, make_records(f"{ENDPOINTS[endpoint].scope} page body", *payloads)
    )
    (endpoint_dir / f"delivery-{len(list(endpoint_dir.iterdir()))}.json").write_text(
        "\n".join(lines)
    )


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Replace `column` with an expression that fails any task that evaluates it."""
    error = when(spark_partition_id() >= 0, raise_error("lost")).otherwise(col(column))
    return df.repartition(2).withColumn(column, error)


def _to_tuples(arrow_table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (i, round(value, 6)) for i, value in enumerate(row) if type(value) is float
    ]


def collect_sorted(df: DataFrame, columns: str = "*") -> list[tuple]:
    """Collect the space-separated `columns` as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns.split())
    return _to_tuples(selected_df.orderBy(*selected_df.columns).toArrow())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        for left, right in zip(actual_row, expected_row, strict=True):
            if isinstance(left, float) and isinstance(right, float):
                assert math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9), (
                    actual_row,
                    expected_row,
                )
            else:
                assert left == right, (actual_row, expected_row)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the input tables in `data_dir`, treating NaN as null."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(table_path(data_dir, name))
            relation = connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            )
            columns = (
                (
                    f"if(isnan({column}), NULL, {column}) AS {column}"
                    if dtype == "DOUBLE"
                    else column
                )
                for column, dtype in zip(relation.columns, relation.types)
            )
            relation.project(", ".join(columns)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _to_tuples(run_sql(sql, data_dir))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert expected.num_rows, "the input gives the comparison nothing to check"
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(prev[j] + (left_char != right_char), prev[j + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def records_read(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a callable that, after exit, returns how many records the block read from files."""
    jvm_context = spark.sparkContext._jsc.sc()

    def iter_latest_stages():
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return (
            jvm_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )

    prior_stages, counts = iter_latest_stages(), []
    baseline_stage_id = prior_stages.next().stageId() if prior_stages.hasNext() else -1
    yield lambda: sum(counts)
    stages = iter_latest_stages()
    while stages.hasNext() and (stage := stages.next()).stageId() > baseline_stage_id:
        counts.append(stage.inputRecords())
