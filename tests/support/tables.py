"""Build small tables, and compare results regardless of row order."""

from collections import Counter
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from lingomart.queries.dataset import SCHEMAS
from lingomart.schemas import DIMENSION_SCHEMA, FACT_SCHEMA, OPEN_END, STAGING_SCHEMA


class InputTables:
    """A directory of Parquet input tables, readable as Python rows or through DuckDB."""

    def __init__(self, data_dir: Path):
        self.path = str(data_dir)
        self._database = duckdb.connect()
        for table_name in SCHEMAS:
            self._database.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )

    def rows(self, table_name):
        return pq.read_table(f"{self.path}/{table_name}.parquet").to_pylist()

    def sql(self, statement):
        return pa.table(self._database.sql(statement))


def write_tables(data_dir, rows_by_table):
    """Write all input tables as Parquet. Tables missing from ``rows_by_table`` are empty."""
    for table_name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(rows_by_table.get(table_name, []), schema),
            data_dir / f"{table_name}.parquet",
        )
    return InputTables(data_dir)


def make_df(spark, rows, schema):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_staging_df(spark, *rows):
    return make_df(spark, rows, STAGING_SCHEMA)


def make_dimension_df(spark, *rows):
    return make_df(spark, rows, DIMENSION_SCHEMA)


def make_fact_df(spark, *pairs):
    return make_df(
        spark, [dict(zip(FACT_SCHEMA.names, pair)) for pair in pairs], FACT_SCHEMA
    )


def june(day):
    return date(2022, 6, day)


def make_listing(user_id, day, **fields):
    """Build a staging row for the run that loads ``day``."""
    file_stamp = date.fromordinal(day.toordinal() + 1)
    null_row = dict.fromkeys(STAGING_SCHEMA.names)
    return {
        **null_row,
        "file_stamp": file_stamp,
        "user_id": user_id,
        "last_login": day,
        **fields,
    }


def version(version_id, user_id, start, end=OPEN_END, **fields):
    return {
        **dict.fromkeys(DIMENSION_SCHEMA.names),
        "id": version_id,
        "user_id": user_id,
        "is_current": end == OPEN_END,
        "effective_date": start,
        "expiration_date": end,
        **fields,
    }


def to_dicts(result):
    """Convert a DataFrame, an Arrow table or an iterable of dicts to a list of dicts."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def to_sorted_tuples(result, *columns):
    """Return the selected columns of each row as tuples, sorted with nulls first."""
    rows = (tuple(row[name] for name in columns) for row in to_dicts(result))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected):
    actual_counts, expected_counts = (
        Counter(map(_to_hashable, to_dicts(rows))) for rows in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert not (
        extra or missing
    ), f"{len(extra)} surplus, like {extra[:2]}; {len(missing)} missing, like {missing[:2]}"


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _to_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _to_hashable(row):
    return tuple(
        (name, f"{value:.9g}" if isinstance(value, float) else value)
        for name, value in sorted(row.items())
    )
