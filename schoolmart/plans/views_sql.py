"""DuckDB SQL reference queries for the views and dashboard tables."""

from schoolmart.plans.star_sql import (
    STAR,
    macro_area_sql,
    sum_euros_sql,
    rounded_quotient_sql,
)

VIEW_DEFINITIONS = f"""
view_docenti_per_provincia AS (
    SELECT provincia, regione, area_geografica, anno_scolastico,
           sum(totale_docenti)::BIGINT AS totale_docenti,
           sum(docenti_femmine)::BIGINT AS totale_femmine,
           sum(docenti_maschi)::BIGINT AS totale_maschi,
           {rounded_quotient_sql("sum(perc_femmine)", "count(*)")}::DOUBLE AS media_perc_femmine
    FROM fact_personale JOIN dim_province USING (provincia) GROUP BY 1, 2, 3, 4
), view_alunni_per_scuola AS (
    SELECT codice_scuola, denominazione_scuola, provincia, regione, area_geografica,
           tipologia_grado,
           anno_scolastico, sum(numero_alunni)::BIGINT AS totale_alunni
    FROM fact_alunni JOIN dim_scuole USING (codice_scuola) GROUP BY ALL
), view_fondi_eu_per_area AS (
    SELECT tipo_fondo, descrizione_area_territoriale, anno_avviso,
           count(DISTINCT codice_progetto) AS numero_progetti,
           count(DISTINCT codice_istituto_attualizzato) AS numero_scuole,
           sum(importo_autorizzato)::DECIMAL(25, 2) AS totale_autorizzato,
           sum(importo_erogato)::DECIMAL(25, 2) AS totale_erogato,
           sum(importo_certificato)::DECIMAL(25, 2) AS totale_certificato,
           {rounded_quotient_sql("sum(perc_erogato)", "count(perc_erogato)")} AS media_perc_erogato,
           {rounded_quotient_sql("sum(perc_certificato)", "count(perc_certificato)")}
                AS media_perc_certificato
    FROM fact_progetti_eu GROUP BY 1, 2, 3
), view_ratio_studenti_docenti AS (
    SELECT s.*, totale_docenti,
           if(totale_docenti > 0, {rounded_quotient_sql("totale_studenti", "totale_docenti")}, NULL)::DOUBLE
               AS ratio_studenti_docenti
    FROM (SELECT provincia, regione, area_geografica, anno_scolastico,
                 sum(totale_alunni)::BIGINT AS totale_studenti
          FROM view_alunni_per_scuola GROUP BY ALL) AS s
    LEFT JOIN view_docenti_per_provincia USING (provincia, anno_scolastico)
)
"""

VIEWS = f"{STAR}, {VIEW_DEFINITIONS}"

TEACHERS_BY_PROVINCE = f"{VIEWS} SELECT * FROM view_docenti_per_provincia"

STUDENTS_BY_SCHOOL = f"{VIEWS} SELECT * FROM view_alunni_per_scuola"

EU_FUNDS_BY_AREA = f"{VIEWS} SELECT * FROM view_fondi_eu_per_area"

STUDENT_TEACHER_RATIO = f"{VIEWS} SELECT * FROM view_ratio_studenti_docenti"

TOP_AREAS_BY_TEACHERS = f"""
{STAR}
SELECT row_number() OVER (ORDER BY sum(totale_docenti) DESC, area_geografica)::INT AS rank_no,
       area_geografica, sum(totale_docenti)::BIGINT AS totale_docenti
FROM fact_personale JOIN dim_province USING (provincia)
GROUP BY area_geografica QUALIFY rank_no <= 5
"""

TOP_LEVELS_BY_STUDENTS = f"""
{STAR}
SELECT row_number() OVER (ORDER BY sum(numero_alunni) DESC, ordine_scuola)::INT AS rank_no,
       ordine_scuola, sum(numero_alunni)::BIGINT AS totale_studenti
FROM fact_alunni GROUP BY ordine_scuola QUALIFY rank_no <= 5
"""

TOP_PROVINCE_YEARS = f"""
{VIEWS}
SELECT row_number() OVER (ORDER BY totale_docenti DESC, provincia, anno_scolastico)::INT AS rank_no,
       provincia, anno_scolastico, totale_docenti, media_perc_femmine
FROM view_docenti_per_provincia QUALIFY rank_no <= 5
"""

TEACHERS_GEO_ROLLUP = f"""
{STAR}
SELECT anno_scolastico,
       CASE grouping(area_geografica, regione, provincia)
            WHEN 7 THEN 'nation' WHEN 3 THEN 'area' WHEN 1 THEN 'region'
                 ELSE 'province' END AS geo_level,
       area_geografica, regione, provincia, sum(docenti_maschi)::BIGINT AS men,
       sum(docenti_femmine)::BIGINT AS women, men + women AS total,
       if(total > 0, 100 * women / total, NULL) AS pct_female
FROM fact_personale JOIN dim_province USING (provincia)
GROUP BY anno_scolastico, ROLLUP (area_geografica, regione, provincia)
"""

ENROLLMENT_DASHBOARD_CUBE = f"""
{STAR}
SELECT grouping(anno_scolastico, area_geografica, ordine_scuola, scuola_attiva_2025)::INT
       AS rolled_up,
       anno_scolastico, area_geografica, ordine_scuola, scuola_attiva_2025,
       sum(numero_alunni)::BIGINT AS students, count(DISTINCT codice_scuola) AS schools
FROM fact_alunni JOIN dim_scuole USING (codice_scuola)
GROUP BY CUBE (anno_scolastico, area_geografica, ordine_scuola, scuola_attiva_2025)
HAVING count(*) > 0
"""

TOP_SCHOOLS_PER_PROVINCE = f"""
{VIEWS}
SELECT provincia, anno_scolastico,
       row_number() OVER (place ORDER BY totale_alunni DESC, codice_scuola)::INT AS rank_no,
       codice_scuola, denominazione_scuola, totale_alunni,
       if(sum(totale_alunni) OVER place > 0, 100 * totale_alunni / sum(totale_alunni) OVER place,
            NULL)
           AS pct_of_province
FROM view_alunni_per_scuola
WINDOW place AS (PARTITION BY provincia, anno_scolastico) QUALIFY rank_no <= 10
"""

AREA_DISPARITY_SCORECARD = f"""
{STAR}, school_areas AS (
    SELECT codice_scuola, {macro_area_sql("regione")} AS area FROM dim_scuole
), figures AS (
    SELECT area, anno_inizio AS start_year, numero_alunni
    FROM fact_alunni JOIN school_areas USING (codice_scuola) JOIN dim_tempo USING (anno_scolastico)
    UNION ALL BY NAME
    SELECT area_geografica AS area, anno_inizio AS start_year, totale_docenti
    FROM fact_personale JOIN dim_province USING (provincia) JOIN dim_tempo USING (anno_scolastico)
    UNION ALL BY NAME
    SELECT coalesce(area, 'Non specificato') AS area, anno_avviso AS start_year,
           importo_autorizzato, importo_erogato
    FROM fact_progetti_eu LEFT JOIN school_areas ON codice_scuola = codice_istituto_attualizzato
)
SELECT area, start_year, coalesce(sum(numero_alunni), 0)::BIGINT AS students,
       coalesce(sum(totale_docenti), 0)::BIGINT AS teachers,
       {sum_euros_sql("importo_autorizzato")} AS authorised, {sum_euros_sql("importo_erogato")} AS disbursed,
       if(teachers > 0, students / teachers, NULL) AS students_per_teacher,
       if(students > 0, authorised / students, NULL) AS authorised_per_student,
       if(authorised > 0, 100 * disbursed / authorised, NULL) AS absorption_pct
FROM figures GROUP BY area, start_year
"""

GRADE_DELAY_BY_PROVINCE = f"""
{STAR}, aged AS (
    SELECT *, regexp_extract(fascia_eta, '[0-9]+')::INT
              + (fascia_eta LIKE 'oltre%')::INT - (fascia_eta LIKE 'meno%')::INT AS age
    FROM fact_alunni JOIN dim_scuole USING (codice_scuola)
    WHERE anno_corso IS NOT NULL AND numero_alunni > 0
      AND regexp_full_match(fascia_eta, '(meno di |oltre )?[0-9][0-9]? anni')
), usual AS (
    SELECT ordine_scuola, anno_corso, age AS usual_age FROM aged GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY ordine_scuola, anno_corso
                               ORDER BY sum(numero_alunni) DESC, age) = 1
)
SELECT provincia, anno_scolastico, ordine_scuola, sum(numero_alunni)::BIGINT AS students,
       sum(if(age < usual_age, numero_alunni, 0))::BIGINT AS early_students,
       sum(if(age > usual_age, numero_alunni, 0))::BIGINT AS late_students,
       100 * late_students / students AS late_pct
FROM aged JOIN usual USING (ordine_scuola, anno_corso) GROUP BY 1, 2, 3
"""
