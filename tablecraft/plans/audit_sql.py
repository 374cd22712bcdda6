"""SQL statement of the audit of raw tables (DuckDB dialect), used by the tests."""

from tablecraft.plans.audit import REGISTERS, id_kind
from tablecraft.sources.tables import SCHEMAS


def _column_sql(table: str, column: str, kind_of_value: str) -> str:
    kind = id_kind(column)
    unmatched = "NULL"
    if kind:
        register, ids = REGISTERS[kind]
        unmatched = f"count(*) FILTER ({column} IS NOT NULL AND {column} NOT IN (SELECT {ids} FROM {register}))"
    blank = f"count(*) FILTER (trim({column}) = '')" if kind_of_value == "STRING" else "NULL"
    longest = f"max(length({column}))" if kind_of_value == "STRING" else "NULL"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
        count(DISTINCT {column}) AS distinct_count, {blank} AS blank_count, {longest} AS longest_text, {unmatched} AS unmatched_count
    FROM {table}"""


AUDIT_RAW_TABLES_SQL = " UNION ALL ".join(
    _column_sql(table, *column.split()) for table, columns in SCHEMAS.items() for column in columns.split(", ")
)
