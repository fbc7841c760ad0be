"""Definitions and schemas of the raw school system extracts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from schoolmart.functions.arithmetic import MONEY_TYPE
from schoolmart.operators.validation import REJECT_REASON_COLUMN
from schoolmart.sources import files

LINE_NO = "line_no"
SCHOOL_CODE = "codicescuola"
# Raw text of a malformed CSV record, kept so that it can be corrected.
RAW_RECORD = "as_delivered"

# Flag column and values that distinguish registered schools from placeholders.
ACTIVE_FLAG = "scuola_attiva_2025"
ACTIVE, INACTIVE = "SI", "NO"


@dataclass(frozen=True, eq=False)
class Extract:
    """Definition of an input table.

    ``envelope`` holds the ingestion metadata columns and ``columns`` the data columns.
    ``counts`` lists the columns that default to 0 when missing from a CSV header. ``marks`` lists
    the string audit columns populated by the CSV-to-Parquet conversion steps.
    """

    name: str
    envelope: Mapping[str, str]
    columns: Mapping[str, str]
    counts: tuple[str, ...] = ()
    marks: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The metadata and data columns as a DDL schema string."""
        column_types = {**self.envelope, **self.columns}
        return ", ".join(
            f"{name} {data_type}" for name, data_type in column_types.items()
        )

    def path(self, folder: str) -> str:
        """Return the extract's path under ``folder``, either a Parquet file or a directory."""
        return files.join(folder, f"{self.name}.parquet")

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the extract from ``folder`` with its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(folder))

    def read_marked(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the extract for a load, including its ``marks`` audit columns (null if missing)."""
        schema = ", ".join([self.schema, *[f"{name} string" for name in self.marks]])
        return spark.read.schema(schema).parquet(self.path(folder))


_REJECT_COLUMNS = (REJECT_REASON_COLUMN, RAW_RECORD)
_LINE_NO_SCHEMA = {LINE_NO: "bigint"}

STAFF = Extract(
    "staff",
    _LINE_NO_SCHEMA,
    {
        "annoscolastico": "int",
        "provincia": "string",
        "ordinescuola": "string",
        "tipoposto": "string",
        "fasciaeta": "string",
        "docentititolarimaschi": "int",
        "docentititolarifemmine": "int",
    },
    counts=("docentititolarimaschi", "docentititolarifemmine"),
    marks=_REJECT_COLUMNS,
)

ENROLLMENT = Extract(
    "enrollment",
    _LINE_NO_SCHEMA,
    {
        "annoscolastico": "int",
        "codicescuola": "string",
        "ordinescuola": "string",
        "annocorso": "int",
        "fasciaeta": "string",
        "alunni": "int",
    },
    counts=("alunni",),
    marks=_REJECT_COLUMNS,
)

REGISTRY = Extract(
    "school_registry",
    _LINE_NO_SCHEMA,
    {
        "codicescuola": "string",
        "denominazionescuola": "string",
        "codiceistitutoriferimento": "string",
        "denominazioneistitutoriferimento": "string",
        "indirizzoscuola": "string",
        "capscuola": "string",
        "descrizionecomune": "string",
        "provincia": "string",
        "regione": "string",
        "areageografica": "string",
        "indirizzoemailscuola": "string",
        "indirizzopecscuola": "string",
        "sitowebscuola": "string",
        "descrizionetipologiagradoistruzionescuola": "string",
        "descrizionecaratteristicascuola": "string",
        "indicazionesededirettivo": "string",
        "indicazionesedeomnicomprensivo": "string",
        "sedescolastica": "string",
    },
    marks=(ACTIVE_FLAG, *_REJECT_COLUMNS),
)

FLAGGED_REGISTRY = Extract(
    REGISTRY.name, _LINE_NO_SCHEMA, {**REGISTRY.columns, ACTIVE_FLAG: "string"}
)

EU_PROJECTS = Extract(
    "eu_projects",
    _LINE_NO_SCHEMA,
    {
        "anno_avviso": "int",
        "codice_avviso": "bigint",
        "tipo_fondo": "string",
        "codice_programma": "string",
        "denominazione_programma": "string",
        "codice_istituto_originario": "string",
        "codice_istituto_attualizzato": "string",
        "codice_candidatura": "bigint",
        "codice_progetto": "string",
        "stato_candidatura": "string",
        "importo_autorizzato": MONEY_TYPE,
        "importo_erogato": MONEY_TYPE,
        "importo_certificato": MONEY_TYPE,
        "importo_rendicontato_ue": MONEY_TYPE,
        "codice_area_territoriale": "string",
        "descrizione_area_territoriale": "string",
        "codice_istat_comune": "bigint",
    },
)

EU_COST_LINES = Extract(
    "eu_cost_lines",
    {},
    {
        "codice_asse": "string",
        "tipo_fondo": "string",
        "codice_programma": "string",
        "denominazione_programma": "string",
        "codice_avviso": "bigint",
        "anno_avviso": "int",
        "codice_istituto": "string",
        "codice_candidatura": "bigint",
        "descrizione_ciclo": "string",
        "codice_area_territoriale": "string",
        "descrizione_area_territoriale": "string",
        "codice_istat_comune": "bigint",
        "codice_voce_costo": "string",
        "descrizione_voce_costo": "string",
        "importo_autorizzato": MONEY_TYPE,
        "importo_certificato": MONEY_TYPE,
        "importo_rimodulato": MONEY_TYPE,
    },
)

# In both feeds, rows with the same ID are exact duplicates caused by redelivery.
ENROLLMENT_FEED = Extract(
    "enrollment_feed",
    {"record_id": "bigint", "sent_at": "timestamp_ntz"},
    ENROLLMENT.columns,
)

REGISTRY_UPDATES = Extract(
    "registry_updates",
    {"update_id": "bigint", "issued_at": "timestamp_ntz"},
    REGISTRY.columns,
)

CLASS_CENSUS = Extract(
    "class_census",
    _LINE_NO_SCHEMA,
    {
        "codicescuola": "string",
        "codice_distretto": "bigint",
        "ordinescuola": "string",
        "annocorso": "int",
        "sesso": "string",
        "alunni_prima": "int",
        "alunni_dopo": "int",
    },
)

CSV_FILES = Extract(
    "csv_files",
    {"file_id": "bigint"},
    {"dataset": "string", "file_name": "string", "csv_text": "string"},
)
