"""Data-quality checks that return results as rows with a shared schema, so they can be unioned.

Each result has the columns ``check_name, table_name, column_name, observed, passed``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from farehouse.functions.values import literal, quoted

_CHECK_KEY_COLUMNS = ("check_name", "table_name", "column_name")
CHECK_RESULT_SCHEMA = StructType(
    [StructField(name, StringType()) for name in _CHECK_KEY_COLUMNS]
    + [StructField("observed", LongType()), StructField("passed", BooleanType())]
)

_MAX_FAILURES_SHOWN = 50


class DataQualityError(Exception):
    """Raised by ``raise_on_failure`` when a report contains a failed check."""


def check_table(
    rows: DataFrame,
    table_name: str,
    *,
    required: Sequence[str] = (),
    not_null: Sequence[str] = (),
    unique: Sequence[str] = (),
    not_empty: bool = False,
) -> DataFrame:
    """Run all checks for a table in a single aggregation.

    * ``required_column`` reports 1 if a column with exactly that name exists. It needs no scan.
    * ``not_null`` reports the null count.
    * ``unique_key`` reports the row count minus the distinct count. Null counts as a value, so two nulls fail.
    * ``not_empty`` reports the row count.

    A null or uniqueness check on a missing column reports null and fails; the other checks still run.
    """
    existing_cols = set(rows.columns)

    def build_result_sql(
        check_name: str, column: str, observed_sql: str, pass_condition: str
    ) -> str:
        return (
            f"struct('{check_name}' AS check_name, {literal(table_name)} AS table_name, "
            f"{literal(column)} AS column_name, bigint({observed_sql}) AS observed, "
            f"coalesce(bigint({observed_sql}) {pass_condition}, false) AS passed)"
        )

    def build_count_sql(column: str, template: str) -> str:
        return template.format(quoted(column)) if column in existing_cols else "NULL"

    duplicate_count_template = (
        "count(*) - count(DISTINCT {0}) - int(count(*) > count({0}))"
    )
    result_exprs = [
        *[
            build_result_sql("required_column", c, str(int(c in existing_cols)), "= 1")
            for c in required
        ],
        *[
            build_result_sql(
                "not_null", c, build_count_sql(c, "count(*) - count({0})"), "= 0"
            )
            for c in not_null
        ],
        *[
            build_result_sql(
                "unique_key", c, build_count_sql(c, duplicate_count_template), "= 0"
            )
            for c in unique
        ],
        *([build_result_sql("not_empty", "*", "count(*)", "> 0")] if not_empty else []),
    ]
    if not result_exprs:
        raise ValueError(f"no check is given for {table_name}")
    needs_scan = not_empty or existing_cols.intersection([*not_null, *unique])
    source_df = rows if needs_scan else rows.sparkSession.range(1, numPartitions=1)
    return source_df.selectExpr(f"inline(array({', '.join(result_exprs)}))")


def aggregate_check_results(results_df: DataFrame) -> DataFrame:
    """Aggregate per-partition null, uniqueness and row-count check results into table-level results."""
    totals = results_df.groupBy(*_CHECK_KEY_COLUMNS).agg(
        F.sum("observed").alias("observed")
    )
    return totals.withColumn(
        "passed",
        F.expr("IF(check_name = 'not_empty', observed > 0, observed = 0) IS TRUE"),
    )


def raise_on_failure(report: DataFrame) -> None:
    """Raise ``DataQualityError`` if any check in the report failed."""
    failures = report.filter("NOT passed").take(_MAX_FAILURES_SHOWN)
    if failures:
        raise DataQualityError(
            "; ".join(
                f"{f.check_name} on {f.table_name}.{f.column_name} observed {f.observed}"
                for f in failures
            )
        )
