"""Helpers for building small test tables and comparing results with reference SQL queries."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyframe.plans.output import cast_numeric_types
from tallyframe.sources.folders import Folder
from tallyframe.sources.schemas import SCHEMAS

SQL_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


def make_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Dates, timestamps and decimals may be strings."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    columns = [
        [_value(record[field.name], field.type) for record in records]
        for field in arrow_schema
    ]
    return pa.table(columns, schema=arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def table(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    return make_df(spark, SCHEMAS[table_name], rows)


def write_table(
    data_dir: Path, table_name: str, rows: Iterable[Sequence | Mapping]
) -> None:
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(SCHEMAS[table_name], rows), data_dir / f"{table_name}.parquet"
    )


def read_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def split_into_thirds(rows: Sequence) -> list[Sequence]:
    return [
        rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3] for part in range(3)
    ]


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in order as tuples, or scalars for a single column, with decimals as floats."""
    col_names = columns or df.columns
    collected = [
        tuple(row[name] for name in col_names)
        for row in cast_numeric_types(df).collect()
    ]
    return [row[0] if len(row) == 1 else row for row in collected]


def index_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect the given columns into a dict indexed by `key`, asserting that keys are unique."""
    collected = values(df, key, *columns)
    rows_by_key = {row[0]: row[1] if len(row) == 2 else row[1:] for row in collected}
    assert len(rows_by_key) == len(collected)
    return rows_by_key


def run_sql(
    query: str, data_dir: str | Path
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its schema and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = conn.sql(query)
        spark_types = [
            SQL_TYPES.get(str(sql_type), str(sql_type)) for sql_type in result.types
        ]
        return list(zip(result.columns, spark_types, strict=True)), result.fetchall()


def sql_to_pandas(query: str, data_dir: str | Path) -> pd.DataFrame:
    dtypes, rows = run_sql(query, data_dir)
    return pd.DataFrame(rows, columns=[name for name, _ in dtypes])


def assert_matches_sql(result: DataFrame, query: str, data_dir: str | Path) -> None:
    expected_dtypes, expected_rows = run_sql(query, data_dir)
    assert result.dtypes == expected_dtypes
    assert_same_rows(result.collect(), expected_rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, allowing only for floating-point summation error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def executed_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


@contextmanager
def stage_totals(spark: SparkSession) -> Iterator[Counter]:
    """Sum the `rows_read` and `rows_shuffled` metrics of the stages that run inside the block."""
    sc, metrics = spark.sparkContext, Counter()
    sc.setJobGroup(group_id := uuid4().hex, "measured by a test")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows_read=stage.inputRecords(),
                rows_shuffled=stage.shuffleWriteRecords(),
            )


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def stopped_at_commit(number: int = 1, recorded: bool = False) -> Iterator[None]:
    """Inject a failure at commit `number` (1-based) and assert that the block raises it.

    The failure occurs just after the commit is written if `recorded` is true, else just before.
    """
    original_create_text = Folder.create_text
    call_counter = count(1)

    def failing_create_text(folder: Folder, name: str, text: str) -> None:
        should_fail = next(call_counter) == number
        if recorded or not should_fail:
            original_create_text(folder, name, text)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with patch.object(Folder, "create_text", failing_create_text):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _value(value, data_type: pa.DataType):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    return value


def _sort_key(row: tuple) -> list:
    return [(v is None, round(v, 7) if isinstance(v, float) else v) for v in row]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-10)
    return got == wanted
