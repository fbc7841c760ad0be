"""DuckDB SQL reference queries for data profiling."""

from schoolmart.plans.star_sql import (
    ENROLLMENT_COLUMNS,
    REGISTRY_COLUMNS,
    STAFF_COLUMNS,
)

_PREVIEW = """
SELECT row_number() OVER (ORDER BY line_no)::INT AS row_no, * FROM {} ORDER BY line_no LIMIT {}
"""

PREVIEW_ENROLLMENT = _PREVIEW.format("enrollment", 10)

PREVIEW_STAFF = _PREVIEW.format("staff", 5)

PREVIEW_REGISTRY = _PREVIEW.format("school_registry", 5)

_COLUMNS = {
    "staff": STAFF_COLUMNS,
    "enrollment": ENROLLMENT_COLUMNS,
    "school_registry": REGISTRY_COLUMNS,
}
_NUMERIC_COLUMNS = {
    "staff": ("annoscolastico", "docentititolarimaschi", "docentititolarifemmine"),
    "enrollment": ("annoscolastico", "annocorso", "alunni"),
}

EXTRACT_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in _COLUMNS
)

PROFILE_COLUMNS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
           '{"int" if column in _NUMERIC_COLUMNS.get(table, ()) else "string"}' AS data_type,
           count(*) AS row_count, count({column}) AS non_null,
           count(DISTINCT {column}) AS distinct_count
    FROM {table}
    """ for table, columns in _COLUMNS.items() for column in columns)

PROFILE_NUMERIC = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(x) AS n,
           avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
           quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
           quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT {column} AS x FROM {table})
    """ for table, columns in _NUMERIC_COLUMNS.items() for column in columns)

DISTINCT_VALUES = """
SELECT 'codicescuola' AS column_name, codicescuola AS column_value FROM enrollment
UNION SELECT 'ordinescuola', ordinescuola FROM staff
UNION SELECT 'tipoposto', tipoposto FROM staff
UNION SELECT 'provincia', provincia FROM staff
"""

DISTINCT_KEY_COUNTS = """
SELECT 'enrollment' AS table_name, 'codicescuola' AS column_name,
       count(DISTINCT codicescuola) AS distinct_count
FROM enrollment
UNION ALL SELECT 'school_registry', 'codicescuola', count(DISTINCT codicescuola)
FROM school_registry
UNION ALL SELECT 'staff', 'provincia', count(DISTINCT provincia) FROM staff
"""

VALUE_COUNTS = """
SELECT column_name, column_value, count(*) AS row_count,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value) AS rank_no
FROM (SELECT 'codicescuola' AS column_name, codicescuola AS column_value FROM enrollment
      UNION ALL SELECT 'provincia', provincia FROM staff)
WHERE column_value IS NOT NULL
GROUP BY column_name, column_value
"""
