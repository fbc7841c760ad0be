"""The star schema in DuckDB SQL, as common table expressions over the raw extracts.

The business rules are deliberately reimplemented here so that the SQL validates the Spark code
independently instead of sharing its bugs.
"""

from schoolmart.functions.geography import REGIONS_BY_AREA
from schoolmart.sources import extracts

STAFF_COLUMNS = tuple(extracts.STAFF.columns)
ENROLLMENT_COLUMNS = tuple(extracts.ENROLLMENT.columns)
REGISTRY_COLUMNS = tuple(extracts.REGISTRY.columns)

# Warehouse name and maximum length of each registry column, in registry column order.
_SCHOOL_MAX_LENGTHS = {
    "codice_scuola": 20,
    "denominazione_scuola": 500,
    "codice_istituto_riferimento": 20,
    "denominazione_istituto": 500,
    "indirizzo": 255,
    "cap": 10,
    "comune": 100,
    "provincia": 100,
    "regione": 100,
    "area_geografica": 50,
    "email": 255,
    "pec": 255,
    "sito_web": 255,
    "tipologia_grado": 100,
    "caratteristica_scuola": 255,
    "sede_direttivo": 5,
    "sede_omnicomprensivo": 5,
    "sede_scolastica": 5,
}
SCHOOL_COLUMNS = tuple(_SCHOOL_MAX_LENGTHS)


def _too_long_sql(**max_lengths: int) -> str:
    condition = " OR ".join(
        f"length({column}) > {limit}" for column, limit in max_lengths.items()
    )
    return f"coalesce({condition}, false)"


def macro_area_sql(region: str) -> str:
    """Return SQL that maps a region to its macro-area."""
    whitespace = r"[\s\p{Z}\x0b\x85]+"
    normalized_region = (
        f"regexp_replace(upper({region}), '^{whitespace}|{whitespace}$', '', 'g')"
    )
    when_clauses = " ".join(
        f"WHEN $${name}$$ THEN '{area}'"
        for area, names in REGIONS_BY_AREA.items()
        for name in names
    )
    return f"CASE {normalized_region} {when_clauses} ELSE 'Non specificato' END"


def loss_severity_sql(pct: str) -> str:
    """Return SQL that classifies a data loss percentage as high, medium or low severity."""
    return (
        f"CASE WHEN {pct} > 5 THEN 'high' WHEN {pct} > 1 THEN 'medium' ELSE 'low' END"
    )


def sum_euros_sql(amount: str) -> str:
    """Return SQL that sums a monetary amount, defaulting to 0 when there are no values."""
    return f"coalesce(sum({amount}), 0)::DECIMAL(25, 2)"


def rounded_quotient_sql(dividend: str, divisor: str) -> str:
    """Return SQL for exact division by a positive divisor, rounded HALF_UP to two decimals."""
    n = f"(({dividend}) * 100)::HUGEINT"
    d = f"(({divisor}) * 100)::HUGEINT"
    thousandths = f"abs({n}) * 1000 // {d}"
    return f"((sign({n}) * (({thousandths} + 5) // 10))::DECIMAL(30, 0) * 0.01)::DECIMAL(20, 2)"


def _rate_sql(amount: str) -> str:
    pct = rounded_quotient_sql(f"{amount}::DECIMAL(25, 2) * 100", "importo_autorizzato")
    return f"if(importo_autorizzato > 0, {pct}, 0)::DECIMAL(20, 2)"


def _deduplicate_registry_sql(registry_table: str) -> str:
    return f"""
    SELECT * FROM {registry_table} WHERE codicescuola IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY codicescuola)
    """


def _csv_round_trip_sql(extract: extracts.Extract) -> str:
    string_columns = [
        name for name, data_type in extract.columns.items() if data_type == "string"
    ]
    nullif_exprs = ", ".join(f"nullif({name}, '') AS {name}" for name in string_columns)
    return f"SELECT * REPLACE ({nullif_exprs}) FROM {extract.name}"


DEDUPLICATED_REGISTRY = _deduplicate_registry_sql("school_registry")

IS_REGISTERED = (
    "coalesce(codicescuola IN (SELECT codicescuola FROM school_registry), false)"
)

REGISTRY_TOO_LONG = _too_long_sql(
    **dict(zip(REGISTRY_COLUMNS, _SCHOOL_MAX_LENGTHS.values()))
)

SCHOOL_PROJECTION = ", ".join(
    f"{source} AS {target}" for source, target in zip(REGISTRY_COLUMNS, SCHOOL_COLUMNS)
)

ENROLLMENT_FACT_PROJECTION = """
    annoscolastico AS anno_scolastico, codicescuola AS codice_scuola, ordinescuola AS ordine_scuola,
    annocorso AS anno_corso, fasciaeta AS fascia_eta, alunni AS numero_alunni
"""

_NOT_IN_DIM_SCHOOL = "NOT IN (SELECT codice_scuola FROM dim_scuole)"

ENROLLMENT_REJECT_REASON = f"""
    CASE WHEN annoscolastico IS NULL OR codicescuola IS NULL OR ordinescuola IS NULL
              OR alunni IS NULL THEN 'missing_value'
         WHEN {_too_long_sql(codicescuola=20, ordinescuola=100, fasciaeta=50)} THEN 'too_long'
         WHEN codicescuola {_NOT_IN_DIM_SCHOOL} THEN 'unknown_school' END
"""

_PROJECT_TOO_LONG = _too_long_sql(
    tipo_fondo=20,
    codice_programma=50,
    denominazione_programma=500,
    codice_istituto_originario=20,
    codice_istituto_attualizzato=20,
    codice_progetto=100,
    stato_candidatura=100,
    codice_area_territoriale=20,
    descrizione_area_territoriale=100,
)

_COST_LINE_TOO_LONG = _too_long_sql(
    codice_asse=50,
    codice_programma=50,
    denominazione_programma=500,
    descrizione_ciclo=500,
    codice_area_territoriale=20,
    descrizione_area_territoriale=100,
    codice_voce_costo=50,
    descrizione_voce_costo=500,
)

# Surrogate keys for new schools follow the sort order of the dimension's files.
SCHOOL_ORDER = "ORDER BY regione, provincia, codice_istituto_riferimento, codice_scuola"

_TABLES = f"""
dim_tempo AS (
    SELECT row_number() OVER (ORDER BY annoscolastico) AS id_tempo,
           annoscolastico AS anno_scolastico,
           left(annoscolastico::VARCHAR, 4)::INT AS anno_inizio, anno_inizio + 1 AS anno_fine
    FROM (SELECT annoscolastico FROM staff_rows UNION SELECT annoscolastico FROM enrollment_rows)
    WHERE annoscolastico IS NOT NULL
), first_regions AS (
    SELECT provincia, regione FROM registry_rows WHERE NOT {_too_long_sql(regione=100)}
    QUALIFY line_no = min(line_no) OVER (PARTITION BY provincia)
), dim_province AS (
    SELECT row_number() OVER (ORDER BY provincia) AS id_provincia, provincia,
           coalesce(regione, 'Non specificata') AS regione, {macro_area_sql("regione")} AS area_geografica,
           NULL::VARCHAR AS codice_istat_provincia
    FROM (SELECT DISTINCT provincia FROM staff_rows WHERE length(provincia) <= 100)
    LEFT JOIN first_regions USING (provincia)
), placeholders AS (
    SELECT codicescuola, 'Scuola non in anagrafica 2025/26' AS denominazionescuola,
           'NON DISPONIBILE' AS provincia, provincia AS regione, provincia AS areageografica,
           provincia AS descrizionetipologiagradoistruzionescuola, 'NO' AS scuola_attiva_2025
    FROM (SELECT codicescuola FROM enrollment_rows EXCEPT SELECT codicescuola FROM registry_rows)
    WHERE codicescuola IS NOT NULL
), school_candidates AS (
    SELECT *, 'SI' AS scuola_attiva_2025 FROM ({_deduplicate_registry_sql("registry_rows")})
    UNION ALL BY NAME FROM placeholders
), dim_scuole AS (
    SELECT row_number() OVER ({SCHOOL_ORDER}) AS id_scuola, *
    FROM (SELECT {SCHOOL_PROJECTION}, scuola_attiva_2025 FROM school_candidates
         WHERE NOT {REGISTRY_TOO_LONG})
), checked_staff AS (
    SELECT *, CASE WHEN {" OR ".join(f"{name} IS NULL" for name in STAFF_COLUMNS)}
           THEN 'missing_value'
                   WHEN {_too_long_sql(provincia=100, ordinescuola=100, tipoposto=50, fasciaeta=50)}
                   THEN 'too_long' END AS reject_reason
    FROM staff_rows
), fact_personale AS (
    SELECT line_no, row_number() OVER (ORDER BY line_no) AS id_personale,
           annoscolastico AS anno_scolastico, provincia, ordinescuola AS ordine_scuola,
           tipoposto AS tipo_posto, fasciaeta AS fascia_eta,
           docentititolarimaschi AS docenti_maschi,
           docentititolarifemmine AS docenti_femmine,
           docenti_maschi::BIGINT + docenti_femmine AS totale_docenti,
           if(totale_docenti > 0, {rounded_quotient_sql("docenti_femmine::BIGINT * 100", "totale_docenti")},
                0)
               AS perc_femmine
    FROM checked_staff WHERE reject_reason IS NULL
), checked_enrollment AS (
    SELECT *, {ENROLLMENT_REJECT_REASON} AS reject_reason FROM enrollment_rows
), fact_alunni AS (
    SELECT line_no, row_number() OVER (ORDER BY line_no) AS id_alunni, {ENROLLMENT_FACT_PROJECTION}
    FROM checked_enrollment WHERE reject_reason IS NULL
)
"""

_EU_TABLES = f"""
checked_projects AS (
    SELECT *, CASE WHEN anno_avviso IS NULL THEN 'missing_value'
                   WHEN {_PROJECT_TOO_LONG} THEN 'too_long'
                   WHEN codice_istituto_attualizzato IS NOT NULL
                        AND codice_istituto_attualizzato {_NOT_IN_DIM_SCHOOL} THEN 'unknown_school'
              END AS reject_reason
    FROM eu_projects
), fact_progetti_eu AS (
    SELECT line_no, row_number() OVER (ORDER BY line_no) AS id_progetto,
           * EXCLUDE (line_no, reject_reason), {_rate_sql("importo_erogato")} AS perc_erogato,
           {_rate_sql("importo_certificato")} AS perc_certificato
    FROM checked_projects WHERE reject_reason IS NULL
), checked_cost_lines AS (
    SELECT if(tipo_fondo IN ('FESR', 'FSE'), 'fact_importi_' || lower(tipo_fondo), 'unrouted')
               AS table_name, *,
           table_name <> 'unrouted' AND NOT {_COST_LINE_TOO_LONG}
               AND NOT (codice_istituto IS NOT NULL AND codice_istituto {_NOT_IN_DIM_SCHOOL}) AS loaded
    FROM eu_cost_lines
)
"""

STAR = f"""
WITH staff_rows AS (FROM staff), enrollment_rows AS (FROM enrollment),
     registry_rows AS (FROM school_registry), {_TABLES}, {_EU_TABLES}
"""

# The non-EU tables after a CSV round trip of the extracts, which converts empty strings to null.
STAR_FROM_CSV = f"""
WITH staff_rows AS ({_csv_round_trip_sql(extracts.STAFF)}),
     enrollment_rows AS ({_csv_round_trip_sql(extracts.ENROLLMENT)}),
     registry_rows AS ({_csv_round_trip_sql(extracts.REGISTRY)}), {_TABLES}
"""
