"""DuckDB SQL reference queries for the final state of each streaming job."""

from schoolmart.plans.star_sql import (
    ENROLLMENT_FACT_PROJECTION,
    ENROLLMENT_REJECT_REASON,
    DEDUPLICATED_REGISTRY,
    IS_REGISTERED,
    REGISTRY_COLUMNS,
    STAR,
    loss_severity_sql,
)

_DISTINCT_RECORDS = "(SELECT DISTINCT * FROM enrollment_feed)"

STREAM_ENROLLMENT_LOAD = f"""
{STAR} SELECT record_id, {ENROLLMENT_FACT_PROJECTION}, {ENROLLMENT_REJECT_REASON} AS reject_reason FROM {_DISTINCT_RECORDS}
"""

STREAM_PROVINCE_TOTALS = f"""
SELECT annoscolastico, if(line_no IS NULL, 'NON DISPONIBILE', provincia) AS provincia, ordinescuola,
       count(*) AS records, coalesce(sum(alunni), 0)::BIGINT AS students
FROM {_DISTINCT_RECORDS} LEFT JOIN ({DEDUPLICATED_REGISTRY}) USING (codicescuola)
WHERE annoscolastico IS NOT NULL AND codicescuola IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_DAILY_ORPHAN_IMPACT = f"""
SELECT sent_at::DATE AS sent_day, count(*) AS records,
       coalesce(sum(alunni), 0)::BIGINT AS total_students,
       coalesce(sum(alunni) FILTER (NOT registered), 0)::BIGINT AS orphaned_students,
       100 * orphaned_students / nullif(total_students, 0) AS pct_orphaned,
       {loss_severity_sql("pct_orphaned")} AS severity
FROM (SELECT *, {IS_REGISTERED} AS registered FROM {_DISTINCT_RECORDS}) GROUP BY 1
"""

STREAM_REGISTRY_UPSERT = f"""
SELECT {", ".join(REGISTRY_COLUMNS)}, update_id
FROM (FROM registry_updates WHERE codicescuola IS NOT NULL
     UNION ALL BY NAME ({DEDUPLICATED_REGISTRY}))
QUALIFY row_number() OVER (PARTITION BY codicescuola
                           ORDER BY issued_at DESC NULLS LAST, update_id DESC) = 1
"""
