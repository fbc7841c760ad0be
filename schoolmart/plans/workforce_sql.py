"""DuckDB SQL equivalents of the workforce queries."""

_MEASURES = """
    coalesce(sum(docentititolarimaschi), 0)::BIGINT AS men,
    coalesce(sum(docentititolarifemmine), 0)::BIGINT AS women,
    men + women AS total,
    100 * women / nullif(total, 0) AS pct_female
"""


def _gender_by(key: str) -> str:
    return (
        f"(SELECT {key}, {_MEASURES} FROM staff WHERE {key} IS NOT NULL GROUP BY {key})"
    )


def _rank(order_by: str) -> str:
    return f"row_number() OVER (ORDER BY {order_by})::INT AS rank_no"


NATIONAL_GENDER = f"SELECT {_MEASURES} FROM staff"

_NATIONAL_PCT = f"(SELECT pct_female FROM ({NATIONAL_GENDER})) AS national_pct"

GENDER_BY_LEVEL = f"""
SELECT {_rank("pct_female DESC NULLS LAST, ordinescuola")}, *, {_NATIONAL_PCT}
FROM {_gender_by("ordinescuola")}
"""

GENDER_BY_POST_TYPE = f"""
SELECT {_rank("pct_female DESC NULLS LAST, tipoposto")}, * FROM {_gender_by("tipoposto")}
"""

GENDER_BY_PROVINCE = f"SELECT * FROM {_gender_by('provincia')}"

SEX_RATIO_BY_AGE = f"""
SELECT {_rank("women_per_100_men NULLS LAST, fasciaeta")}, *
FROM (SELECT * EXCLUDE (pct_female), 100 * women / nullif(men, 0) AS women_per_100_men
      FROM {_gender_by("fasciaeta")})
"""

AGE_DISTRIBUTION = f"""
SELECT {_rank("total DESC, fasciaeta")}, *,
       100 * total / nullif(sum(total) OVER (), 0) AS pct_of_total
FROM {_gender_by("fasciaeta")}
"""

AGE_PYRAMID = f"""
SELECT sort_no, fasciaeta, men, women, total,
       100 * total / nullif(sum(total) OVER (), 0) AS pct_of_listed,
       -men / 1000 AS men_k, women / 1000 AS women_k
FROM (VALUES (1, 'FINO A 34'), (2, 'TRA 35 E 44'), (3, 'TRA 45 E 54'), (4, 'OLTRE 54'))
     AS bands (sort_no, fasciaeta)
LEFT JOIN {_gender_by("fasciaeta")} USING (fasciaeta)
"""

HIGH_FEMALE_PROVINCES = f"""
SELECT {_rank("pct_female DESC, provincia")}, * FROM {_gender_by("provincia")}
WHERE pct_female > 85 QUALIFY rank_no <= 10
"""

LOW_FEMALE_PROVINCES = f"""
SELECT {_rank("pct_female DESC, provincia")}, * FROM {_gender_by("provincia")} WHERE pct_female < 78
"""

SMALLEST_PROVINCES = f"""
SELECT {_rank("total, provincia")}, * FROM {_gender_by("provincia")} QUALIFY rank_no <= 10
"""

LARGEST_PROVINCES = f"""
SELECT {_rank("total DESC, provincia")}, *, total / 1000 AS total_k, {_NATIONAL_PCT}
FROM {_gender_by("provincia")} QUALIFY rank_no <= 15
"""

WORKFORCE_AGEING = """
WITH provinces AS (
    SELECT annoscolastico, provincia, sum(n)::BIGINT AS teachers,
           sum(if(fasciaeta = 'OLTRE 54', n, 0))::BIGINT AS over_54,
           sum(if(fasciaeta = 'FINO A 34', n, 0))::BIGINT AS up_to_34,
           if(teachers > 0, 100 * over_54 / teachers, NULL) AS pct_over_54,
           if(over_54 > 0, 100 * up_to_34 / over_54, NULL) AS young_per_100_old
    FROM (SELECT *, coalesce(docentititolarimaschi, 0)::BIGINT
                    + coalesce(docentititolarifemmine, 0) AS n FROM staff)
    WHERE annoscolastico IS NOT NULL AND provincia IS NOT NULL
    GROUP BY annoscolastico, provincia
)
SELECT *, row_number() OVER (PARTITION BY annoscolastico
                             ORDER BY pct_over_54 DESC NULLS LAST, provincia)::INT AS rank_no
FROM provinces
"""
