"""Single-step examples against their SQL statements."""

from __future__ import annotations

import pytest

from tablecraft.plans import building_blocks as B
from tablecraft.plans import building_blocks_sql as S

from .sql_check import assert_same_rows, rows_of_spark

NAMES = [
    "table_scan", "create_typed_table", "insert_select", "drop_table_if_exists", "create_view", "add_column",
    "update_column", "update_from_join", "delete_where", "drop_columns", "project_alias", "project_extend",
    "filter_compare", "filter_null", "filter_in", "filter_between", "filter_like", "filter_boolean", "case_when",
    "cte_chain", "join_inner", "join_composite", "join_left", "join_self_unequal",
    "correlated_count", "group_by_columns", "group_by_expression", "count_rows", "count_non_null", "sum_grouped",
    "max_grouped", "global_aggregate", "ratio_of_sums", "reaggregate", "select_distinct", "row_number",
    "running_sum", "sort_columns", "sort_computed", "top_k_per_group", "union_all", "date_year", "date_month",
    "minutes_between", "cast_date", "cast_decimal", "cast_int", "cast_bigint", "percentage", "modulo",
    "add_subtract", "null_fallback", "string_substring", "string_position", "string_length", "string_replace",
    "string_part_from_right",
]
RENAMED = {"running_sum": "running_sum_block", "top_k_per_group": "top_k_per_group_block"}


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    job = getattr(B, RENAMED.get(name, name))
    assert_same_rows(job(spark, path), path, getattr(S, name.upper() + "_SQL"))


def test_sorts_hold(spark, sf):
    rows = rows_of_spark(B.sort_columns(spark, sf).select("location", "date"))
    assert rows == sorted(rows, key=lambda r: (r[0], -r[1].timestamp()))
    mins = [r[0] for r in B.sort_computed(spark, sf).select("transit_minutes").collect()]
    nn = [m for m in mins if m is not None]
    assert nn == sorted(nn) and mins[: len(mins) - len(nn)] == [None] * (len(mins) - len(nn))


def test_drop_columns_rejects_unknown(spark, sf):
    from tablecraft.sources.tables import drop_columns, read_table

    with pytest.raises(ValueError):
        drop_columns(read_table(spark, sf, "housing_records"), "no_such_column")
