"""DuckDB SQL equivalents of the enrollment queries."""

from schoolmart.plans.star_sql import DEDUPLICATED_REGISTRY

_STUDENTS = "coalesce(sum(alunni), 0)::BIGINT AS students"
_START_YEAR = "left(annoscolastico::VARCHAR, 4)::INT AS start_year"

ENROLLMENT_TOTAL = f"SELECT {_STUDENTS} FROM enrollment"


def _students_by(key: str) -> str:
    return f"(SELECT {key}, {_STUDENTS} FROM enrollment WHERE {key} IS NOT NULL GROUP BY {key})"


ENROLLMENT_BY_LEVEL = f"""
SELECT row_number() OVER (ORDER BY students DESC, ordinescuola)::INT AS rank_no, *
FROM {_students_by("ordinescuola")}
"""

ENROLLMENT_BY_AGE = f"""
SELECT row_number() OVER (ORDER BY fasciaeta)::INT AS sort_no, * FROM {_students_by("fasciaeta")}
"""

TOP_SCHOOLS = f"""
SELECT row_number() OVER (ORDER BY students DESC, codicescuola)::INT AS rank_no, *
FROM {_students_by("codicescuola")} QUALIFY rank_no <= 10
"""

GRADE_AGE_CHECK = """
SELECT row_number() OVER (ORDER BY count(*) DESC, fasciaeta)::INT AS rank_no, fasciaeta,
       count(*) AS row_count
FROM enrollment WHERE annocorso = 1 AND fasciaeta IS NOT NULL GROUP BY fasciaeta
"""

ENROLLMENT_GRAIN_DUPLICATES = f"""
SELECT annoscolastico, codicescuola, ordinescuola, annocorso, fasciaeta, count(*) AS row_count,
       count(DISTINCT alunni) AS different_counts, {_STUDENTS}, min(line_no) AS first_line_no
FROM enrollment GROUP BY ALL HAVING count(*) > 1
"""

SCHOOL_ENROLLMENT_CHANGE = f"""
WITH years AS (
    SELECT codicescuola, {_START_YEAR}, {_STUDENTS}
    FROM enrollment WHERE codicescuola IS NOT NULL AND annoscolastico IS NOT NULL GROUP BY ALL
)
SELECT now.*, past.students AS previous_students, now.students - past.students AS student_change,
       if(past.students > 0, 100 * student_change / past.students, NULL) AS change_pct
FROM years AS now
LEFT JOIN years AS past ON past.codicescuola = now.codicescuola
     AND past.start_year = now.start_year - 1
"""

COHORT_PROGRESSION = f"""
WITH class_sizes AS (
    SELECT codicescuola, ordinescuola, {_START_YEAR}, annocorso, {_STUDENTS}
    FROM enrollment
    WHERE annoscolastico IS NOT NULL AND codicescuola IS NOT NULL
      AND ordinescuola IS NOT NULL AND annocorso IS NOT NULL
    GROUP BY ALL
)
SELECT if(r.line_no IS NULL, 'NON DISPONIBILE', r.provincia) AS provincia,
       a.ordinescuola, a.start_year, a.annocorso, count(*) AS classes,
       sum(a.students)::BIGINT AS students, sum(b.students)::BIGINT AS next_students,
       if(sum(a.students) > 0, 100 * sum(b.students) / sum(a.students), NULL) AS progression_pct
FROM class_sizes AS a
JOIN class_sizes AS b ON b.codicescuola = a.codicescuola AND b.ordinescuola = a.ordinescuola
     AND b.start_year = a.start_year + 1 AND b.annocorso = a.annocorso::BIGINT + 1
LEFT JOIN ({DEDUPLICATED_REGISTRY}) AS r ON r.codicescuola = a.codicescuola
GROUP BY 1, 2, 3, 4
"""

ENROLLMENT_TREND_FORECAST = f"""
WITH points AS (
    SELECT codicescuola, {_START_YEAR}, {_STUDENTS} FROM enrollment
    WHERE codicescuola IS NOT NULL AND annoscolastico IS NOT NULL AND alunni IS NOT NULL
    GROUP BY ALL
), fits AS (
    SELECT codicescuola, count(*)::INT AS years_seen, regr_slope(students, start_year) AS b,
           max(start_year) + 1 AS forecast_year,
           avg(students) + b * (forecast_year * count(*) - sum(start_year)) / count(*) AS forecast
    FROM points GROUP BY codicescuola HAVING count(*) >= 3
)
SELECT codicescuola, years_seen, if(abs(b) < 1e-9, 0, b) AS slope, forecast_year,
       if(forecast < 1e-9, 0, forecast) AS forecast_students
FROM fits
"""

ENROLLMENT_RESTATEMENT_CHANGES = f"""
SELECT annoscolastico, codicescuola, a.students, b.students AS restated_students,
       coalesce(b.students, 0) - coalesce(a.students, 0) AS student_change,
       CASE WHEN a.students IS NULL THEN 'added' WHEN b.students IS NULL THEN 'dropped'
            ELSE 'changed' END AS outcome
FROM (SELECT annoscolastico, codicescuola, {_STUDENTS} FROM enrollment GROUP BY ALL) AS a
FULL JOIN (SELECT annoscolastico, codicescuola, {_STUDENTS}
           FROM (SELECT DISTINCT * FROM enrollment_feed) GROUP BY ALL) AS b
     USING (annoscolastico, codicescuola)
WHERE codicescuola IS NOT NULL AND a.students IS DISTINCT FROM b.students
  AND annoscolastico IN (SELECT annoscolastico FROM enrollment
                         INTERSECT SELECT annoscolastico FROM enrollment_feed)
"""
