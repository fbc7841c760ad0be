"""DuckDB SQL reference queries for the individual loads."""

from schoolmart.plans.star_sql import (
    ENROLLMENT_FACT_PROJECTION,
    SCHOOL_PROJECTION,
    ENROLLMENT_REJECT_REASON,
    REGISTRY_TOO_LONG,
    SCHOOL_COLUMNS,
    SCHOOL_ORDER,
    STAR,
)

BUILD_DIM_TIME = f"{STAR} SELECT * FROM dim_tempo"

BUILD_DIM_PROVINCE = f"{STAR} SELECT * FROM dim_province"

BUILD_DIM_SCHOOL = f"{STAR} SELECT * FROM dim_scuole"

LOAD_FACT_STAFF = f"""
{STAR} SELECT * REPLACE (perc_femmine::DOUBLE AS perc_femmine) FROM fact_personale
"""

LOAD_FACT_ENROLLMENT = f"{STAR} SELECT * FROM fact_alunni"

LOAD_FACT_EU_PROJECTS = f"{STAR} SELECT * FROM fact_progetti_eu"

# Cost line IDs are assigned in arbitrary order, so this query omits them.
ROUTED_COST_LINES = (
    f"{STAR} SELECT * EXCLUDE (loaded) FROM checked_cost_lines WHERE loaded"
)

LOAD_REJECTS = f"""
{STAR}, checked AS (
    SELECT 'staff' AS source_table, line_no, reject_reason FROM checked_staff
    UNION ALL SELECT 'enrollment', line_no, reject_reason FROM checked_enrollment
    UNION ALL SELECT 'eu_projects', line_no, reject_reason FROM checked_projects
    UNION ALL
    SELECT 'school_registry', line_no,
           CASE WHEN codicescuola IS NULL THEN 'missing_value'
                WHEN line_no > min(line_no) OVER (PARTITION BY codicescuola) THEN 'duplicate_key'
                WHEN {REGISTRY_TOO_LONG} THEN 'too_long' END
    FROM school_registry
)
SELECT * FROM checked WHERE reject_reason IS NOT NULL
"""

_DIMENSION_KEYS = {
    "dim_tempo": "anno_scolastico",
    "dim_province": "provincia",
    "dim_scuole": "codice_scuola",
}
_COST_LINES = "(FROM eu_cost_lines WHERE tipo_fondo = '{}')"

FOREIGN_KEY_CHECK = STAR + " UNION ALL ".join(
    f"""
    SELECT '{fact}' AS fact_table, '{dimension}' AS dim_table, count(*) AS rows_checked,
           count(*) - count(k) AS null_keys, count(k) FILTER (parent IS NULL) AS violating_rows,
           count(DISTINCT k) FILTER (parent IS NULL) AS violating_keys
    FROM (SELECT {column} AS k FROM {source})
    LEFT JOIN (SELECT {_DIMENSION_KEYS[dimension]} AS parent FROM {dimension}) ON k = parent
    """
    for fact, source, column, dimension in (
        ("fact_personale", "staff", "annoscolastico", "dim_tempo"),
        ("fact_personale", "staff", "provincia", "dim_province"),
        ("fact_alunni", "enrollment", "annoscolastico", "dim_tempo"),
        ("fact_alunni", "enrollment", "codicescuola", "dim_scuole"),
        (
            "fact_progetti_eu",
            "eu_projects",
            "codice_istituto_attualizzato",
            "dim_scuole",
        ),
        (
            "fact_importi_fesr",
            _COST_LINES.format("FESR"),
            "codice_istituto",
            "dim_scuole",
        ),
        (
            "fact_importi_fse",
            _COST_LINES.format("FSE"),
            "codice_istituto",
            "dim_scuole",
        ),
    )
)

_NEW_SCHOOLS = f"""
    SELECT (SELECT count(*) FROM dim_scuole) + row_number() OVER ({SCHOOL_ORDER}) AS id_scuola, *
    FROM delivered ANTI JOIN dim_scuole USING (codice_scuola)
"""

DIM_SCHOOL_INSERT_IF_ABSENT = f"""
{STAR}, delivered AS (
    SELECT {SCHOOL_PROJECTION}, 'SI' AS scuola_attiva_2025
    FROM registry_updates WHERE codicescuola IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY codicescuola ORDER BY update_id) = 1
            AND NOT {REGISTRY_TOO_LONG}
)
SELECT *, false AS inserted FROM dim_scuole UNION ALL SELECT *, true FROM ({_NEW_SCHOOLS})
"""

_HAS_CHANGES = " OR ".join(
    f"d.{name} IS DISTINCT FROM s.{name}" for name in SCHOOL_COLUMNS
)

DIM_SCHOOL_UPSERT = f"""
{STAR}, delivered AS (
    SELECT {SCHOOL_PROJECTION}, 'SI' AS scuola_attiva_2025
    FROM registry_updates WHERE codicescuola IS NOT NULL AND NOT {REGISTRY_TOO_LONG}
    QUALIFY row_number() OVER (PARTITION BY codicescuola ORDER BY issued_at DESC,
         update_id DESC) = 1
)
SELECT *, 'unchanged' AS outcome FROM dim_scuole ANTI JOIN delivered USING (codice_scuola)
UNION ALL
SELECT s.id_scuola, d.*, CASE WHEN s.scuola_attiva_2025 = 'NO' THEN 'resolved'
                              WHEN {_HAS_CHANGES} THEN 'updated' ELSE 'unchanged' END
FROM dim_scuole AS s JOIN delivered AS d ON d.codice_scuola = s.codice_scuola
UNION ALL SELECT *, 'inserted' FROM ({_NEW_SCHOOLS})
"""

ACCEPTED_RETURNS = f"""
returns AS (
    SELECT DISTINCT record_id, {ENROLLMENT_FACT_PROJECTION}
    FROM enrollment_feed WHERE {ENROLLMENT_REJECT_REASON} IS NULL
)
"""

FACT_ENROLLMENT_APPEND = f"""
{STAR}, {ACCEPTED_RETURNS}
SELECT record_id,
       (SELECT count(*) FROM fact_alunni) + row_number() OVER (ORDER BY record_id) AS id_alunni,
       * EXCLUDE (record_id)
FROM returns
"""

FACT_ENROLLMENT_REPLACE_YEARS = f"""
{STAR}, {ACCEPTED_RETURNS}
SELECT anno_scolastico, codice_scuola, count(*) AS row_count,
       sum(numero_alunni)::BIGINT AS students,
       from_delivery
FROM (SELECT *, true AS from_delivery FROM returns
      UNION ALL BY NAME
      SELECT *, false AS from_delivery FROM fact_alunni ANTI JOIN returns USING (anno_scolastico))
GROUP BY ALL
"""
