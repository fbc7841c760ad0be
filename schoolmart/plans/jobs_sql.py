"""DuckDB SQL for the expected results of the full jobs."""

from schoolmart.plans.loads_sql import ACCEPTED_RETURNS, DIM_SCHOOL_UPSERT
from schoolmart.plans.star_sql import STAR, STAR_FROM_CSV, sum_euros_sql
from schoolmart.plans.views_sql import VIEW_DEFINITIONS, VIEWS

EXPORT_CLEANED_STAFF = f"""
{STAR_FROM_CSV}
SELECT *, docentititolarimaschi::BIGINT + docentititolarifemmine AS totale_docenti,
       100 * docentititolarifemmine::BIGINT / nullif(totale_docenti, 0) AS pct_female
FROM staff_rows
"""

STAFF_ANALYSIS_JOB = f"""
{STAR_FROM_CSV}, summaries AS (
    SELECT summary, group_value, coalesce(sum(docentititolarimaschi), 0)::BIGINT AS men,
           coalesce(sum(docentititolarifemmine), 0)::BIGINT AS women, men + women AS total,
           100 * women / nullif(total, 0) AS pct_female
    FROM (SELECT 'gender_by_order' AS summary, ordinescuola AS group_value, * FROM staff_rows
          UNION ALL SELECT 'age_dist', fasciaeta, * FROM staff_rows
          UNION ALL SELECT 'geo_dist', provincia, * FROM staff_rows)
    WHERE group_value IS NOT NULL GROUP BY summary, group_value
)
SELECT *, if(summary = 'age_dist', 100 * total / nullif(sum(total) OVER (PARTITION BY summary), 0),
       NULL)
              AS pct_of_total
FROM summaries
"""

REGISTRY_REPAIR_JOB = f"""
{STAR_FROM_CSV}
SELECT *, 'SI' AS scuola_attiva_2025 FROM registry_rows UNION ALL BY NAME FROM placeholders
"""

WAREHOUSE_LOAD_JOB = f"""
{STAR_FROM_CSV}
SELECT 'dim_tempo' AS table_name, count(*) AS rows_loaded, 0::BIGINT AS rows_rejected,
       NULL::BIGINT AS people
FROM dim_tempo
UNION ALL
SELECT 'dim_province', count(*), (SELECT count(DISTINCT provincia) FROM staff_rows) - count(*), NULL
FROM dim_province
UNION ALL
SELECT 'dim_scuole', count(*), (SELECT count(*) FROM school_candidates) - count(*), NULL
FROM dim_scuole
UNION ALL
SELECT 'fact_personale', count(*), (SELECT count(*) FROM staff_rows) - count(*),
       coalesce(sum(totale_docenti), 0)::BIGINT
FROM fact_personale
UNION ALL
SELECT 'fact_alunni', count(*), (SELECT count(*) FROM enrollment_rows) - count(*),
       coalesce(sum(numero_alunni), 0)::BIGINT
FROM fact_alunni
"""

WAREHOUSE_LOAD_RESTART = f"""
{STAR_FROM_CSV}
SELECT 'fact_personale' AS table_name, anno_scolastico, count(*) AS row_count,
       count(*) AS distinct_ids, sum(totale_docenti)::BIGINT AS people
FROM fact_personale GROUP BY anno_scolastico
UNION ALL
SELECT 'fact_alunni', anno_scolastico, count(*), count(*), sum(numero_alunni)::BIGINT
FROM fact_alunni GROUP BY anno_scolastico
UNION ALL SELECT 'dim_tempo', NULL, count(*), count(*), NULL FROM dim_tempo
UNION ALL SELECT 'dim_province', NULL, count(*), count(*), NULL FROM dim_province
UNION ALL SELECT 'dim_scuole', NULL, count(*), count(*), NULL FROM dim_scuole
"""

_VIEW_MEASURES = {
    "view_docenti_per_provincia": "totale_docenti",
    "view_alunni_per_scuola": "totale_alunni",
    "view_fondi_eu_per_area": "numero_progetti",
    "view_ratio_studenti_docenti": "totale_studenti",
}

_POPULATED_COUNTS = f"""
{STAR}, filled AS (
    SELECT 'dim_tempo' AS object_name, count(*) AS n FROM dim_tempo
    UNION ALL SELECT 'dim_province', count(*) FROM dim_province
    UNION ALL SELECT 'dim_scuole', count(*) FROM dim_scuole
    UNION ALL SELECT 'fact_personale', count(*) FROM fact_personale
    UNION ALL SELECT 'fact_alunni', count(*) FROM fact_alunni
    UNION ALL SELECT 'fact_progetti_eu', count(*) FROM fact_progetti_eu
    UNION ALL
    SELECT 'fact_importi_fesr', count(*) FROM checked_cost_lines
    WHERE loaded AND tipo_fondo = 'FESR'
    UNION ALL
    SELECT 'fact_importi_fse', count(*) FROM checked_cost_lines WHERE loaded AND tipo_fondo = 'FSE'
)
"""

WAREHOUSE_INTEGRITY_AUDIT = f"""
{_POPULATED_COUNTS}
SELECT object_name AS table_name, n AS row_count, 0::BIGINT AS repeated_ids,
       0::BIGINT AS repeated_keys,
       0::BIGINT AS missing_values, 0::BIGINT AS too_long, 0::BIGINT AS unknown_keys
FROM filled
"""

WAREHOUSE_RESET_JOB = f"""
{_POPULATED_COUNTS}
SELECT object_name, 'table' AS kind, n AS rows_before, 0::BIGINT AS rows_after FROM filled
UNION ALL SELECT unnest({list(_VIEW_MEASURES)}), 'view', NULL, 0
"""

EU_FUNDS_LOAD_JOB = f"""
{STAR}, outcomes AS (
    SELECT table_name, loaded, importo_autorizzato FROM checked_cost_lines
    UNION ALL
    SELECT 'fact_progetti_eu', reject_reason IS NULL, importo_autorizzato FROM checked_projects
)
SELECT table_name, count(*) FILTER (loaded) AS rows_loaded,
       count(*) FILTER (NOT loaded) AS rows_rejected,
       {sum_euros_sql("if(loaded, importo_autorizzato, NULL)")} AS authorised_loaded,
       {sum_euros_sql("if(NOT loaded, importo_autorizzato, NULL)")} AS authorised_rejected
FROM (VALUES ('fact_progetti_eu'), ('fact_importi_fesr'), ('fact_importi_fse'), ('unrouted'))
     AS targets (table_name)
LEFT JOIN outcomes USING (table_name) GROUP BY table_name
"""

_PEOPLE_PER_YEAR = f"""
{STAR_FROM_CSV}
SELECT anno_scolastico,
       (SELECT coalesce(sum(alunni), 0) FROM enrollment_rows
        WHERE annoscolastico = t.anno_scolastico)::BIGINT AS raw_students,
       (SELECT coalesce(sum(numero_alunni), 0) FROM fact_alunni AS f
        WHERE f.anno_scolastico = t.anno_scolastico)::BIGINT AS loaded_students,
       (SELECT coalesce(sum(numero_alunni), 0)
        FROM fact_alunni AS f JOIN placeholders ON codicescuola = codice_scuola
        WHERE f.anno_scolastico = t.anno_scolastico)::BIGINT AS placeholder_students,
       (SELECT coalesce(sum(docentititolarimaschi), 0) + coalesce(sum(docentititolarifemmine), 0)
        FROM staff_rows WHERE annoscolastico = t.anno_scolastico)::BIGINT AS raw_teachers,
       (SELECT coalesce(sum(totale_docenti), 0) FROM fact_personale AS f
        WHERE f.anno_scolastico = t.anno_scolastico)::BIGINT AS loaded_teachers
FROM dim_tempo AS t
"""

END_TO_END_JOB = f"""
SELECT *, if(loaded_teachers > 0, loaded_students / loaded_teachers, NULL) AS students_per_teacher
FROM ({_PEOPLE_PER_YEAR})
"""

CLUSTERED_WRITE = f"""
{STAR}
SELECT table_name, folder_year, count(*) AS row_count, 0::BIGINT AS out_of_order
FROM (SELECT 'fact_personale' AS table_name, anno_scolastico AS folder_year FROM fact_personale
      UNION ALL SELECT 'fact_alunni', anno_scolastico FROM fact_alunni
      UNION ALL SELECT 'fact_progetti_eu', anno_avviso FROM fact_progetti_eu
      UNION ALL SELECT 'dim_scuole', NULL FROM dim_scuole)
GROUP BY table_name, folder_year
"""

PUBLISH_VIEWS = VIEWS + " UNION ALL ".join(f"""
    SELECT '{view}' AS view_name, count(*) AS row_count, sum({measure})::BIGINT AS total FROM {view}
    """ for view, measure in _VIEW_MEASURES.items())

DATABASE_EXPORT = f"""
{STAR}
SELECT 'fact_alunni' AS table_name, count(*) AS row_count, count(DISTINCT codice_scuola) AS schools,
       sum(numero_alunni)::BIGINT AS students
FROM fact_alunni
UNION ALL SELECT 'dim_scuole', count(*), count(DISTINCT codice_scuola), NULL FROM dim_scuole
"""

# Each year partition has one file as long as the fact table is below the compaction target size.
FACT_COMPACTION_JOB = f"""
{STAR}, {ACCEPTED_RETURNS}
SELECT anno_scolastico, count(*) AS row_count, count(DISTINCT id_alunni) AS distinct_ids,
       min(id_alunni) AS min_id, max(id_alunni) AS max_id, sum(numero_alunni)::BIGINT AS students,
       0::BIGINT AS out_of_order, 1::BIGINT AS file_count
FROM (FROM fact_alunni
      UNION ALL BY NAME
      SELECT (SELECT count(*) FROM fact_alunni) + row_number() OVER (ORDER BY record_id)
                 AS id_alunni, *
      FROM returns)
GROUP BY anno_scolastico
"""


def _published_counts_sql(
    stage: str, years_cte: str, schools_cte: str, enrollment_cte: str
) -> str:
    """Build SQL summarising the 12 catalog objects, with three tables read from the given CTEs."""
    tables = [
        "dim_tempo",
        "dim_province",
        "dim_scuole",
        "fact_personale",
        "fact_progetti_eu",
    ]
    tables += ["fact_importi_fesr", "fact_importi_fse"]
    measures = {
        **dict.fromkeys(tables, "NULL"),
        "fact_alunni": "numero_alunni",
        **_VIEW_MEASURES,
    }
    selects = []
    for name, measure in measures.items():
        unknown_province_sum = (
            f"coalesce(sum({measure}) FILTER (provincia = 'NON DISPONIBILE'), 0)"
        )
        selects.append(f"""
            SELECT '{stage}' AS stage, '{name}' AS object_name, count(*) AS row_count,
                   sum({measure})::BIGINT AS total,
                   {unknown_province_sum if measure in ("totale_alunni", "totale_studenti") else "NULL"}::BIGINT
                       AS unplaced_students
            FROM {name}
        """)
    return f"""
    FROM (WITH dim_tempo AS (FROM {years_cte}), dim_scuole AS (FROM {schools_cte}),
               fact_alunni AS (FROM {enrollment_cte}), {VIEW_DEFINITIONS}
          {" UNION ALL ".join(selects)})
    """


WAREHOUSE_CATALOG_JOB = f"""
{STAR}, {ACCEPTED_RETURNS},
first_years AS (FROM dim_tempo), first_schools AS (FROM dim_scuole),
first_rows AS (FROM fact_alunni),
fact_importi_fesr AS (FROM checked_cost_lines WHERE loaded AND tipo_fondo = 'FESR'),
fact_importi_fse AS (FROM checked_cost_lines WHERE loaded AND tipo_fondo = 'FSE'),
all_years AS (
    SELECT anno_scolastico FROM dim_tempo
    UNION SELECT annoscolastico FROM enrollment_feed WHERE annoscolastico IS NOT NULL
), appended AS (
    FROM fact_alunni UNION ALL BY NAME FROM returns
), replaced AS (
    FROM returns UNION ALL BY NAME FROM fact_alunni ANTI JOIN returns USING (anno_scolastico)
), upserted AS ({DIM_SCHOOL_UPSERT})
{_published_counts_sql("loaded", "first_years", "first_schools", "first_rows")}
UNION ALL {_published_counts_sql("appended", "all_years", "first_schools", "appended")}
UNION ALL {_published_counts_sql("replaced", "all_years", "first_schools", "replaced")}
UNION ALL {_published_counts_sql("upserted", "all_years", "upserted", "replaced")}
"""
