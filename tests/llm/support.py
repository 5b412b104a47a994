"""DataFrame builders and helpers for the corpus tests."""

import duckdb
import pyarrow as pa
from pyspark.sql.types import StructType

from tests.support.tables import make_df, get_executed_plan


def table(spark, schema, rows):
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    schema = StructType.fromDDL(schema)
    return make_df(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark, rows):
    return table(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows,
    )


def make_vectors_df(spark, rows):
    return table(spark, "vec_id long, embedding array<float>", rows)


def with_conflicting_columns(df, *names):
    """Add string columns whose names collide with those an operator uses."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def run_reference_sql(tables, table_name, sql):
    connection = duckdb.connect()
    connection.read_parquet(f"{tables.path}/{table_name}.parquet").create_view(
        table_name
    )
    return pa.table(connection.sql(sql))


def uses_python_udf(df):
    return any(
        marker in get_executed_plan(df)
        for marker in ("EvalPython", "InPandas", "InArrow")
    )
