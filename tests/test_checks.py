import pytest

from farehouse.operators.checks import DataQualityError, check_table, raise_on_failure
from farehouse.plans import audits
from tests.comparison import collect_sorted_rows
from tests.rows import make_df


def collect_check_results(spark, rows: list[tuple], **checks) -> list[tuple]:
    report_df = check_table(
        make_df(spark, rows, "id bigint, amount double"), "t", **checks
    )
    return collect_sorted_rows(report_df.select("column_name", "observed", "passed"))


@pytest.mark.parametrize(
    ("ids", "surplus"),
    [
        ([], 0),
        ([1, 2], 0),
        ([1, None], 0),
        ([None, None], 1),
        ([1, 1, 1, None, None], 3),
    ],
)
def test_unique_check_treats_nulls_as_equal(spark, ids, surplus):
    assert collect_check_results(spark, [(key, 0.0) for key in ids], unique=["id"]) == [
        ("id", surplus, surplus == 0)
    ]


def test_nan_is_not_null(spark):
    rows = [(1, float("nan")), (None, 1.0)]
    assert collect_check_results(spark, rows, not_null=["id", "amount"]) == [
        ("amount", 0, True),
        ("id", 1, False),
    ]


def test_empty_table_fails_only_not_empty_check(spark):
    assert collect_check_results(spark, [], not_null=["id"], not_empty=True) == [
        ("*", 0, False),
        ("id", 0, True),
    ]


def test_required_columns_are_case_sensitive_and_counted_once(spark):
    assert collect_check_results(spark, [(1, 1.0)] * 3, required=["id", "ID"]) == [
        ("ID", 0, False),
        ("id", 1, True),
    ]


def test_check_on_missing_column_fails_without_blocking_other_checks(spark):
    assert collect_check_results(spark, [(1, 1.0)], not_null=["fare", "id"]) == [
        ("fare", None, False),
        ("id", 0, True),
    ]


def test_raises_only_when_a_check_fails(spark):
    df = make_df(spark, [(1,), (1,)], "id bigint")
    raise_on_failure(check_table(df, "t", not_empty=True))
    with pytest.raises(DataQualityError, match="unique_key on t.id observed 1"):
        raise_on_failure(check_table(df, "t", unique=["id"]))


def test_strict_check_writes_report_before_raising(spark, awkward_dir, tmp_path):
    with pytest.raises(DataQualityError):
        audits.check_stored_warehouse(spark, awkward_dir, str(tmp_path), strict=True)
    assert spark.read.parquet(str(tmp_path / "quality_report")).count() == 16
