"""DuckDB SQL reference queries for the school registry."""

from schoolmart.plans.star_sql import (
    DEDUPLICATED_REGISTRY,
    IS_REGISTERED,
    REGISTRY_COLUMNS,
    macro_area_sql,
    loss_severity_sql,
)

REGION_TO_AREA = (
    f"SELECT line_no, regione, {macro_area_sql('regione')} AS area FROM school_registry"
)

KEY_COVERAGE = """
WITH enrolled AS (SELECT DISTINCT codicescuola FROM enrollment WHERE codicescuola IS NOT NULL),
listed AS (SELECT DISTINCT codicescuola FROM school_registry WHERE codicescuola IS NOT NULL),
sizes AS (
    SELECT (SELECT count(*) FROM enrolled) AS e, (SELECT count(*) FROM listed) AS r,
           (SELECT count(*) FROM (FROM enrolled EXCEPT FROM listed)) AS m
)
SELECT 'before' AS stage, e AS enrollment_codes, r AS registry_codes, e - m AS common_codes,
       m AS missing_codes, m = 0 AS passed
FROM sizes
UNION ALL SELECT 'after', e, r + m, e, 0, true FROM sizes
"""

MISSING_KEYS = f"""
SELECT codicescuola, count(*) AS row_count, coalesce(sum(alunni), 0)::BIGINT AS students,
       max(annoscolastico) AS last_year
FROM enrollment WHERE codicescuola IS NOT NULL AND NOT {IS_REGISTERED} GROUP BY codicescuola
"""

ORPHAN_ROWS = f"SELECT * FROM enrollment WHERE NOT {IS_REGISTERED}"

MATCHED_ROWS = f"SELECT * FROM enrollment WHERE {IS_REGISTERED}"

ORPHAN_IMPACT = f"""
SELECT coalesce(sum(alunni), 0)::BIGINT AS total_students,
       coalesce(sum(alunni) FILTER (registered), 0)::BIGINT AS matched_students,
       total_students - matched_students AS orphaned_students,
       100 * matched_students / nullif(total_students, 0) AS pct_matched,
       100 * orphaned_students / nullif(total_students, 0) AS pct_orphaned,
       {loss_severity_sql("pct_orphaned")} AS severity, severity <> 'low' AS placeholders_advised
FROM (SELECT alunni, {IS_REGISTERED} AS registered FROM enrollment)
"""

PROVINCE_REGION_LOOKUP = """
SELECT DISTINCT provincia, regione, line_no IS NOT NULL AS in_registry
FROM (SELECT DISTINCT provincia FROM staff WHERE provincia IS NOT NULL)
LEFT JOIN school_registry USING (provincia)
"""

REGISTRY_DUPLICATE_CODES = f"""
SELECT codicescuola, copies, versions, line_no AS kept_line_no, denominazionescuola, provincia,
       regione
FROM (SELECT codicescuola, count(*) AS copies,
             count(DISTINCT [{", ".join(REGISTRY_COLUMNS)}]) AS versions
      FROM school_registry GROUP BY codicescuola HAVING count(*) > 1)
JOIN ({DEDUPLICATED_REGISTRY}) USING (codicescuola)
"""

_COMPARISONS = " UNION ALL ".join(f"""
    SELECT update_id, codicescuola, '{column}' AS column_name,
           lag({column}) OVER history AS old_value, {column} AS new_value
    FROM versions
    WINDOW history AS (PARTITION BY codicescuola ORDER BY issued_at NULLS FIRST, update_id)
    QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
    """ for column in REGISTRY_COLUMNS[1:])

REGISTRY_CHANGES = f"""
WITH versions AS (
    SELECT DISTINCT * FROM registry_updates WHERE codicescuola IS NOT NULL
    UNION ALL BY NAME ({DEDUPLICATED_REGISTRY})
)
{_COMPARISONS}
"""
