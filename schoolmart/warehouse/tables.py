"""The eight tables of the star schema, with the constraints that Parquet cannot enforce itself."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from schoolmart.functions.arithmetic import RATE_TYPE
from schoolmart.sources.extracts import (
    ACTIVE_FLAG,
    EU_COST_LINES,
    EU_PROJECTS,
    LINE_NO,
    Extract,
)


@dataclass(frozen=True)
class Field:
    """A warehouse column. ``source`` is its name in the extract, if different."""

    name: str
    data_type: str
    source: str | None = None
    limit: int | None = None
    required: bool = False

    @property
    def source_name(self) -> str:
        """The name of the source column."""
        return self.source or self.name


@dataclass(frozen=True, eq=False, kw_only=True)
class Table:
    """Base table definition. Files are sorted by ``sort_by`` so filters can skip row groups."""

    name: str
    id_column: str
    fields: tuple[Field, ...]
    computed: Mapping[str, str] = field(default_factory=dict)
    year_column: str | None = None
    sort_by: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        """The data type of each column, in schema order."""
        field_types = {column.name: column.data_type for column in self.fields}
        return {self.id_column: "bigint", **field_types, **self.computed}

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    @property
    def required(self) -> list[str]:
        """The source columns that must not be null."""
        return [column.source_name for column in self.fields if column.required]

    @property
    def limits(self) -> dict[str, int]:
        """The maximum length in characters of each length-limited source column."""
        return {
            column.source_name: column.limit for column in self.fields if column.limit
        }

    @property
    def renamed(self) -> list[str]:
        """SQL expressions that alias the source columns to their warehouse names."""
        return [f"{column.source_name} AS {column.name}" for column in self.fields]

    def source_of(self, column_name: str) -> str:
        """Return the source column name for a warehouse column."""
        return next(
            column.source_name for column in self.fields if column.name == column_name
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class Dimension(Table):
    """A table with one row per natural ``key``. Orphan facts are rejected as ``unknown_reason``."""

    key: str
    unknown_reason: str


@dataclass(frozen=True, eq=False, kw_only=True)
class Fact(Table):
    """A fact table. ``foreign_keys`` maps its columns to the dimensions they reference."""

    foreign_keys: Mapping[str, Dimension]


def _string_field(
    name: str, max_length: int, source: str | None = None, required: bool = False
) -> Field:
    return Field(name, "string", source, max_length, required)


def _int_field(name: str, source: str | None = None, required: bool = False) -> Field:
    return Field(name, "int", source, required=required)


def _fields_from_extract(
    extract: Extract, max_lengths: Mapping[str, int], required: tuple[str, ...] = ()
) -> tuple[Field, ...]:
    return tuple(
        Field(name, data_type, limit=max_lengths.get(name), required=name in required)
        for name, data_type in extract.columns.items()
    )


_SCHOOL_YEAR = _int_field("anno_scolastico", "annoscolastico", required=True)
_SCHOOL_CODE = _string_field("codice_scuola", 20, "codicescuola", required=True)
_SCHOOL_LEVEL = _string_field("ordine_scuola", 100, "ordinescuola", required=True)
_PROVINCE = _string_field("provincia", 100, required=True)

DIM_TIME = Dimension(
    name="dim_tempo",
    id_column="id_tempo",
    key="anno_scolastico",
    unknown_reason="unknown_year",
    fields=(_SCHOOL_YEAR, _int_field("anno_inizio"), _int_field("anno_fine")),
)

DIM_PROVINCE = Dimension(
    name="dim_province",
    id_column="id_provincia",
    key="provincia",
    unknown_reason="unknown_province",
    fields=(
        _PROVINCE,
        _string_field("regione", 100),
        _string_field("area_geografica", 50),
        _string_field("codice_istat_provincia", 10),
    ),
)

DIM_SCHOOL = Dimension(
    name="dim_scuole",
    id_column="id_scuola",
    key="codice_scuola",
    unknown_reason="unknown_school",
    fields=(
        _SCHOOL_CODE,
        _string_field("denominazione_scuola", 500, "denominazionescuola"),
        _string_field("codice_istituto_riferimento", 20, "codiceistitutoriferimento"),
        _string_field(
            "denominazione_istituto", 500, "denominazioneistitutoriferimento"
        ),
        _string_field("indirizzo", 255, "indirizzoscuola"),
        _string_field("cap", 10, "capscuola"),
        _string_field("comune", 100, "descrizionecomune"),
        _string_field("provincia", 100),
        _string_field("regione", 100),
        _string_field("area_geografica", 50, "areageografica"),
        _string_field("email", 255, "indirizzoemailscuola"),
        _string_field("pec", 255, "indirizzopecscuola"),
        _string_field("sito_web", 255, "sitowebscuola"),
        _string_field(
            "tipologia_grado", 100, "descrizionetipologiagradoistruzionescuola"
        ),
        _string_field("caratteristica_scuola", 255, "descrizionecaratteristicascuola"),
        _string_field("sede_direttivo", 5, "indicazionesededirettivo"),
        _string_field("sede_omnicomprensivo", 5, "indicazionesedeomnicomprensivo"),
        _string_field("sede_scolastica", 5, "sedescolastica"),
        Field(ACTIVE_FLAG, "string"),
    ),
    sort_by=("regione", "provincia", "codice_istituto_riferimento"),
)

FACT_STAFF = Fact(
    name="fact_personale",
    id_column="id_personale",
    fields=(
        _SCHOOL_YEAR,
        _PROVINCE,
        _SCHOOL_LEVEL,
        _string_field("tipo_posto", 50, "tipoposto", required=True),
        _string_field("fascia_eta", 50, "fasciaeta", required=True),
        _int_field("docenti_maschi", "docentititolarimaschi", required=True),
        _int_field("docenti_femmine", "docentititolarifemmine", required=True),
        Field(LINE_NO, "bigint"),
    ),
    computed={"totale_docenti": "bigint", "perc_femmine": "double"},
    foreign_keys={"anno_scolastico": DIM_TIME, "provincia": DIM_PROVINCE},
    year_column="anno_scolastico",
    sort_by=("provincia", "ordine_scuola"),
)

FACT_ENROLLMENT = Fact(
    name="fact_alunni",
    id_column="id_alunni",
    fields=(
        _SCHOOL_YEAR,
        _SCHOOL_CODE,
        _SCHOOL_LEVEL,
        _int_field("anno_corso", "annocorso"),
        _string_field("fascia_eta", 50, "fasciaeta"),
        _int_field("numero_alunni", "alunni", required=True),
        Field(LINE_NO, "bigint"),
    ),
    foreign_keys={"anno_scolastico": DIM_TIME, "codice_scuola": DIM_SCHOOL},
    year_column="anno_scolastico",
    sort_by=("codice_scuola",),
)

# Length limits of the text columns in the three EU funding tables.
_EU_LENGTH_LIMITS = {
    "codice_asse": 50,
    "tipo_fondo": 20,
    "codice_programma": 50,
    "denominazione_programma": 500,
    "codice_istituto": 20,
    "codice_istituto_originario": 20,
    "codice_istituto_attualizzato": 20,
    "codice_progetto": 100,
    "stato_candidatura": 100,
    "descrizione_ciclo": 500,
    "codice_area_territoriale": 20,
    "descrizione_area_territoriale": 100,
    "codice_voce_costo": 50,
    "descrizione_voce_costo": 500,
}

FACT_EU_PROJECTS = Fact(
    name="fact_progetti_eu",
    id_column="id_progetto",
    fields=(
        *_fields_from_extract(
            EU_PROJECTS, _EU_LENGTH_LIMITS, required=("anno_avviso",)
        ),
        Field(LINE_NO, "bigint"),
    ),
    computed={"perc_erogato": RATE_TYPE, "perc_certificato": RATE_TYPE},
    foreign_keys={"codice_istituto_attualizzato": DIM_SCHOOL},
    year_column="anno_avviso",
    sort_by=("tipo_fondo", "stato_candidatura", "codice_istituto_attualizzato"),
)

COST_FACTS = {
    fund: Fact(
        name=f"fact_importi_{fund.lower()}",
        id_column=f"id_importo_{fund.lower()}",
        fields=_fields_from_extract(EU_COST_LINES, _EU_LENGTH_LIMITS),
        foreign_keys={"codice_istituto": DIM_SCHOOL},
    )
    for fund in ("FESR", "FSE")
}

DIMENSIONS = (DIM_TIME, DIM_PROVINCE, DIM_SCHOOL)
EU_FACTS = (FACT_EU_PROJECTS, *COST_FACTS.values())
FACTS = (FACT_STAFF, FACT_ENROLLMENT, *EU_FACTS)
TABLES = (*DIMENSIONS, *FACTS)
