"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import math
import os
import time
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tastefit.session import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY
from tastefit.sources.files import SharedPath
from tastefit.sources.tables import SCHEMAS, create_local_dataframe, table_path

SCALE_OUT_CONF = {
    BROADCAST_BYTES_KEY: "0",
    ROWS_PER_TASK_KEY: "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def frame(spark, table, rows):
    """Create a DataFrame with an input table's schema, padding short rows with trailing nulls."""
    n_columns = SCHEMAS[table].count(",") + 1
    padded = [(*row, *[None] * (n_columns - len(row))) for row in rows]
    return create_local_dataframe(spark, padded, SCHEMAS[table])


def backdate(path, days):
    timestamp = time.time() - days * 86_400
    os.utime(path, (timestamp, timestamp))


def append_parquet_file(data_dir, table, rows, days_old=0):
    """Append one Parquet file to a table in ``data_dir``."""
    fields = [field.split() for field in SCHEMAS[table].split(",")]
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in fields])
    table_dir = Path(table_path(str(data_dir), table))
    table_dir.mkdir(parents=True, exist_ok=True)
    records = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    # Write to a hidden file and rename it so that a running stream never reads a partial file.
    pq.write_table(records, table_dir / ".draft")
    backdate(table_dir / ".draft", days_old)
    (table_dir / ".draft").rename(
        table_dir / f"part-{len(os.listdir(table_dir))}.parquet"
    )


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def to_sorted_rows(result):
    """Convert a DataFrame, an Arrow table or a list of rows to a sorted list of tuples."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    rows = (
        [row.values() for row in table.to_pylist()]
        if isinstance(table, pa.Table)
        else table
    )
    return sorted((tuple(map(_strip_timezone, row)) for row in rows), key=_sort_key)


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row):
    return [(v is not None, round(v, 6) if isinstance(v, float) else v) for v in row]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(a, b, tolerance) for a, b in pairs
        ), f"{actual_row} != {expected_row}"


def _values_match(a, b, tolerance):
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def read_wide_table_cells(snapshot, table_prefix):
    """Unpivot all blocks of a stored wide table into ``(user_id, movie_id, rating)`` tuples."""
    return [
        (row.user_id, int(column[column.rindex("[") + 1 : -1]), rating)
        for table in snapshot.schemas
        if table.startswith(table_prefix)
        for row in snapshot[table].collect()
        for column, rating in list(row.asDict().items())[1:]
    ]


def format_schema(df):
    return ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)


def get_physical_plan(df):
    """Return the physical plan as a string. Capturing explain() output would not be thread-safe."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_max_partition_rows(rows):
    """Return the row count of the largest partition, with AQE partition coalescing disabled."""
    with settings(rows.sparkSession, NO_COALESCE_CONF):
        partition_ids = rows.selectExpr("*", "spark_partition_id() AS task").toArrow()[
            "task"
        ]
    return max(Counter(partition_ids.to_pylist()).values())


def write_lines(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


@contextmanager
def stopped_at_commit(folder_name="", committed=False):
    """Inject a failure just before a snapshot commit in ``folder_name``, or after if ``committed``."""
    write_text = SharedPath.write_text

    def write_text_with_failure(marker, text):
        should_fail = folder_name in str(marker)
        if committed or not should_fail:
            write_text(marker, text)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SharedPath, "write_text", write_text_with_failure)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def measure_shuffle_write_bytes(spark, action):
    """Run ``action`` and return the number of shuffle bytes it writes."""

    def get_total_shuffle_write():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_write()
    action()
    return get_total_shuffle_write() - bytes_before


def measure_max_shuffle_read_rows(spark, action):
    """Run ``action`` and return the maximum number of shuffle records read by a single task."""
    context = spark.sparkContext._jsc.sc()
    tag = f"measured-{time.monotonic_ns()}"
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    job_ids = context.statusTracker().getJobIdsForTag(tag)
    jobs = map(spark.sparkContext.statusTracker().getJobInfo, job_ids)
    stage_tasks = (
        context.statusStore().taskList(s, 0, 10_000)
        for job in jobs
        for s in job.stageIds
    )
    task_metrics = (
        tasks.apply(k).taskMetrics()
        for tasks in stage_tasks
        for k in range(tasks.size())
    )
    return max(
        metrics.get().shuffleReadMetrics().recordsRead()
        for metrics in task_metrics
        if metrics.isDefined()
    )
