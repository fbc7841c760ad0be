"""Small synthetic extracts that cover edge-case values, including malformed text."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from schoolmart.sources.extracts import (
    ENROLLMENT,
    ENROLLMENT_FEED,
    EU_COST_LINES,
    EU_PROJECTS,
    REGISTRY,
    REGISTRY_UPDATES,
    STAFF,
    Extract,
)

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)

EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    "null",
    "007",
    " padded\t",
    'a "b", c',
    '"',
    "back\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "#hash",
    "FORLÌ",
    "FORLI\N{COMBINING GRAVE ACCENT}",
    "\N{SCHOOL}" * 5,
    "\N{FULLWIDTH TILDE}",
]
CODES = [f"S{n:02}" for n in range(40)] + [
    "s01",
    "S01 ",
    "",
    "C" * 20,
    "C" * 21,
    "\N{SCHOOL}" * 20,
    None,
]
SKEWED_CODES = CODES + ["S00"] * 24
PROVINCES = [f"P{n:02}" for n in range(18)] + [
    "p01",
    "",
    "NON DISPONIBILE",
    "Ì" * 100,
    "P" * 101,
    None,
]
REGIONS = [
    "LAZIO",
    " lazio\N{NO-BREAK SPACE}",
    "\tSicilia",
    "VALLE D'AOSTA",
    "PUGLIA",
    "PUG.",
    "",
    "R" * 101,
    None,
]
YEARS = [202021, 202122, 202223, 202324] * 6 + [2024, 199900, 7, 0, -5, -202324, None]
LEVELS = ["PRIMARIA", "MEDIA"] * 10 + [
    "primaria",
    "",
    "two\nlines",
    "L" * 100,
    "L" * 101,
    None,
]
AGE_BANDS = ["FINO A 34", "TRA 45 E 54", "OLTRE 54"] * 8 + [
    "oltre 54",
    "B" * 50,
    "B" * 51,
    None,
    *EDGE_CASE_STRINGS,
]
COUNTS = [*range(12), 23, 137, 201, 0, 0, -1, -7, None]
AMOUNTS = [
    *map(
        Decimal,
        [
            "0.00",
            "0.01",
            "0.03",
            "-0.01",
            "1.60",
            "0.23",
            "200.00",
            "50.00",
            "-50.00",
            "1234.56",
        ],
    ),
    Decimal("9999999999999.99"),
    None,
]


def _assign_line_numbers(rows: list[dict], rng: random.Random) -> list[dict]:
    """Assign unique line numbers, some negative, with small and huge gaps, then shuffle rows."""
    line_no = -(2**45)
    for row in rows:
        line_no += rng.choice([1, 1, 1, 1, 2, 20_000, 2**40])
        row["line_no"] = line_no
    rng.shuffle(rows)
    return rows


def _simulate_redelivery(
    rows: list[dict], id_column: str, time_column: str, rng: random.Random
) -> list[dict]:
    start = dt.datetime(2024, 10, 26, 23, 59, 59)
    for index, row in enumerate(rows):
        row[id_column] = index * 3
        row[time_column] = start + dt.timedelta(
            days=rng.randrange(4), seconds=rng.randrange(2)
        )
    delivered_rows = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(delivered_rows)
    return delivered_rows


def generate_edge_case_extracts(seed: int = 1) -> dict[Extract, list[dict]]:
    """Generate records for every extract except the CSV delivery."""
    rng = random.Random(seed)

    def generate_rows(count: int, **choices: list) -> list[dict]:
        return [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(count)
        ]

    def generate_enrollment(count: int, years: list) -> list[dict]:
        rows = generate_rows(
            count,
            annoscolastico=years,
            codicescuola=SKEWED_CODES,
            ordinescuola=LEVELS,
            annocorso=[1, 2, 3] * 5 + [0, INT_MAX, INT_MIN, None],
            fasciaeta=AGE_BANDS,
            alunni=COUNTS,
        )
        max_count_row = {
            "annoscolastico": 202324,
            "codicescuola": "S39",
            "ordinescuola": "MEDIA",
            "alunni": INT_MAX,
        }
        return [*rows, dict(max_count_row), dict(max_count_row)]

    def generate_schools(count: int, codes: list) -> list[dict]:
        text_choices = {
            name: ["x"] * 12 + [None, *EDGE_CASE_STRINGS] for name in REGISTRY.columns
        }
        flag_choices = {
            name: ["SI", "NO"] * 12 + ["\N{SCHOOL}" * 5, "SI    ", None]
            for name in list(text_choices)[-3:]
        }
        location_choices = {
            "provincia": PROVINCES,
            "regione": REGIONS,
            "areageografica": ["SUD", "CENTRO", "", None],
        }
        return generate_rows(
            count,
            **{
                **text_choices,
                **flag_choices,
                **location_choices,
                "codicescuola": codes,
                "codiceistitutoriferimento": CODES,
            },
        )

    def generate_funding(
        count: int, extract: Extract, **institute_choices: list
    ) -> list[dict]:
        choices_by_type = {
            "string": ["a", "b", ""] * 20 + ["t" * 20, "t" * 21, "t" * 101, None],
            "int": [2020, 2021, 2023] * 4 + [-1, None],
            "bigint": [*range(25), 2**40, None],
        }
        choices = {
            name: choices_by_type.get(data_type, AMOUNTS)
            for name, data_type in extract.columns.items()
        }
        return generate_rows(
            count,
            **{
                **choices,
                "tipo_fondo": ["FESR", "FSE"] * 5 + ["fse", "", None],
                **institute_choices,
            },
        )

    staff = generate_rows(
        500,
        annoscolastico=YEARS,
        provincia=PROVINCES,
        ordinescuola=LEVELS,
        tipoposto=["NORMALE", "SOSTEGNO"] * 8 + ["", "T" * 51, None],
        fasciaeta=AGE_BANDS,
        docentititolarimaschi=[0, 1, 2, 3, 137, -2, None],
        docentititolarifemmine=COUNTS,
    )
    staff_dimensions = {
        "annoscolastico": 202324,
        "ordinescuola": "MEDIA",
        "tipoposto": "NORMALE",
        "fasciaeta": "X",
    }
    for province, male_count, female_count in [
        ("BIG", INT_MAX, INT_MAX),
        ("ODD", -INT_MAX + 1, INT_MAX),
        ("ZERO", 0, 0),
    ]:
        counts = {
            "docentititolarimaschi": male_count,
            "docentititolarifemmine": female_count,
        }
        staff.append({**staff_dimensions, "provincia": province, **counts})

    projects = generate_funding(200, EU_PROJECTS, codice_istituto_originario=CODES)
    for project in projects:
        is_merged = rng.random() < 0.2
        original_code = project["codice_istituto_originario"]
        project["codice_istituto_attualizzato"] = (
            rng.choice([*CODES, "GONE"]) if is_merged else original_code
        )
    cost_lines = generate_funding(
        200, EU_COST_LINES, codice_istituto=[*SKEWED_CODES, "GONE"]
    )
    return {
        STAFF: _assign_line_numbers(staff, rng),
        ENROLLMENT: _assign_line_numbers(generate_enrollment(900, YEARS), rng),
        REGISTRY: _assign_line_numbers(
            generate_schools(90, SKEWED_CODES[:30] + SKEWED_CODES[40:]), rng
        ),
        EU_PROJECTS: _assign_line_numbers(projects, rng),
        EU_COST_LINES: cost_lines + cost_lines[:3] * 30,
        ENROLLMENT_FEED: _simulate_redelivery(
            generate_enrollment(300, [202324, 202425] * 8 + [None]),
            "record_id",
            "sent_at",
            rng,
        ),
        REGISTRY_UPDATES: _simulate_redelivery(
            generate_schools(90, [*SKEWED_CODES, "N1", "N2", "N3"]),
            "update_id",
            "issued_at",
            rng,
        ),
    }
