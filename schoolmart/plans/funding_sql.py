"""DuckDB SQL equivalents of the funding queries."""

from schoolmart.plans.star_sql import DEDUPLICATED_REGISTRY, sum_euros_sql

EU_FUNDING_FUNNEL = f"""
SELECT tipo_fondo, anno_avviso, codice_avviso, stato_candidatura,
       count(DISTINCT codice_candidatura) AS applications,
       {sum_euros_sql("importo_autorizzato")} AS authorised, {sum_euros_sql("importo_erogato")} AS disbursed,
       {sum_euros_sql("importo_certificato")} AS certified, {sum_euros_sql("importo_rendicontato_ue")} AS reported,
       if(authorised > 0, 100 * disbursed / authorised, NULL) AS disbursed_pct,
       if(authorised > 0, 100 * certified / authorised, NULL) AS certified_pct,
       if(authorised > 0, 100 * reported / authorised, NULL) AS reported_pct
FROM eu_projects GROUP BY 1, 2, 3, 4
"""

EU_COST_ITEM_ABSORPTION = f"""
SELECT tipo_fondo, descrizione_area_territoriale, codice_voce_costo,
       count(DISTINCT codice_candidatura) AS applications,
       {sum_euros_sql("importo_autorizzato")} AS authorised,
       {sum_euros_sql("coalesce(importo_rimodulato, importo_autorizzato)")} AS budget,
       {sum_euros_sql("importo_certificato")} AS certified,
       if(budget > 0, 100 * certified / budget, NULL) AS certified_pct
FROM eu_cost_lines GROUP BY 1, 2, 3
"""

EU_COST_RECONCILIATION = f"""
SELECT codice_candidatura, coalesce(p.n, 0) AS project_rows, coalesce(c.n, 0) AS cost_rows,
       p.amount AS project_amount, c.amount AS cost_amount,
       (p.amount - c.amount)::DECIMAL(25, 2) AS difference,
       CASE WHEN p.n IS NULL THEN 'no_project' WHEN c.n IS NULL THEN 'no_cost_lines'
            WHEN p.amount = c.amount THEN 'balanced' ELSE 'mismatch' END AS outcome
FROM (SELECT codice_candidatura, count(*) AS n, {sum_euros_sql("importo_autorizzato")} AS amount
      FROM eu_projects GROUP BY 1) AS p
FULL JOIN (SELECT codice_candidatura, count(*) AS n, {sum_euros_sql("importo_autorizzato")} AS amount
           FROM eu_cost_lines GROUP BY 1) AS c USING (codice_candidatura)
WHERE codice_candidatura IS NOT NULL
"""

EU_FUND_CONCENTRATION = f"""
SELECT *, row_number() OVER ranking AS rank_no,
       (sum(authorised) OVER ranking)::DECIMAL(25, 2) AS cumulative_authorised,
       100 * cumulative_authorised / sum(authorised) OVER (PARTITION BY tipo_fondo)
            AS cumulative_pct
FROM (SELECT tipo_fondo, codice_istituto_attualizzato AS institute_code,
             {sum_euros_sql("importo_autorizzato")} AS authorised
      FROM eu_projects
      WHERE tipo_fondo IS NOT NULL AND institute_code IS NOT NULL AND importo_autorizzato > 0
      GROUP BY 1, 2)
WINDOW ranking AS (PARTITION BY tipo_fondo ORDER BY authorised DESC, institute_code)
"""

INSTITUTE_FUNDS_PER_STUDENT = f"""
WITH enrolled AS (
    SELECT coalesce(codiceistitutoriferimento, codicescuola) AS institute_code,
           count(DISTINCT codicescuola) AS codes, sum(alunni) AS pupils
    FROM enrollment LEFT JOIN ({DEDUPLICATED_REGISTRY}) USING (codicescuola)
    WHERE annoscolastico = (SELECT max(annoscolastico) FROM enrollment) GROUP BY 1
), funded AS (
    SELECT codice_istituto_attualizzato AS institute_code, count(*) AS n,
           sum(importo_autorizzato) AS amount
    FROM eu_projects GROUP BY 1
)
SELECT institute_code, coalesce(codes, 0) AS schools, coalesce(pupils, 0)::BIGINT AS students,
       coalesce(n, 0) AS project_rows, coalesce(amount, 0)::DECIMAL(25, 2) AS authorised,
       if(students > 0, authorised / students, NULL) AS authorised_per_student
FROM enrolled FULL JOIN funded USING (institute_code) WHERE institute_code IS NOT NULL
"""

INSTITUTE_SUCCESSORS = """
WITH RECURSIVE links AS (
    SELECT codice_istituto_originario AS institute_code, codice_istituto_attualizzato AS next_code
    FROM eu_projects WHERE codice_istituto_originario <> codice_istituto_attualizzato
    QUALIFY row_number() OVER (PARTITION BY codice_istituto_originario
                               ORDER BY anno_avviso DESC NULLS LAST, line_no DESC) = 1
), walks AS (
    SELECT institute_code, next_code AS reached, [institute_code] AS visited FROM links
    UNION ALL
    SELECT w.institute_code, l.next_code, list_append(w.visited, w.reached)
    FROM walks AS w JOIN links AS l ON l.institute_code = w.reached
    WHERE NOT list_contains(w.visited, w.reached)
)
SELECT institute_code, next_code, reached AS final_code, len(visited)::INT AS hops,
       reached IS NULL AS loops
FROM links
LEFT JOIN (FROM walks WHERE reached NOT IN (SELECT institute_code FROM links))
     USING (institute_code)
"""

INSTITUTE_MERGER_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT codice_istituto_originario AS a, codice_istituto_attualizzato AS b FROM eu_projects
    UNION SELECT codice_istituto_attualizzato, codice_istituto_originario FROM eu_projects
), reachable AS (
    SELECT a AS institute_code, a AS other FROM links WHERE a IS NOT NULL
    UNION SELECT institute_code, b FROM reachable JOIN links ON a = other WHERE b IS NOT NULL
), members AS (
    SELECT institute_code, min(other) AS group_code FROM reachable GROUP BY 1
), funding AS (
    SELECT group_code, {sum_euros_sql("importo_autorizzato")} AS group_authorised
    FROM eu_projects
    JOIN members ON institute_code = coalesce(codice_istituto_attualizzato,
         codice_istituto_originario)
    GROUP BY 1
)
SELECT institute_code, group_code, count(*) OVER (PARTITION BY group_code) AS group_size,
       group_authorised
FROM members JOIN funding USING (group_code)
"""
