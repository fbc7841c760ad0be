"""Register the warehouse's tables and views by name. They stay up to date after later writes.

Catalog views are stored as SQL text, so the four views are defined here in SQL; the tests check
that they match the DataFrame implementations in :mod:`.views`.
"""

from __future__ import annotations

import re

from schoolmart.functions.arithmetic import RATE_TYPE, rounded_ratio_sql
from schoolmart.sources import files
from schoolmart.warehouse.store import SESSION_WAREHOUSE, Warehouse, refresh_table
from schoolmart.warehouse.tables import TABLES, Table
from schoolmart.warehouse.views import (
    FUNDS_VIEW,
    RATIO_VIEW,
    STUDENTS_VIEW,
    TEACHERS_VIEW,
)


class CatalogError(RuntimeError):
    """Raised when the tables cannot be published under the requested name."""


def publish(warehouse: Warehouse, database: str) -> None:
    """Register external tables and views in a Spark catalog database, replacing existing ones.

    They are visible to all sessions of the application and, with a persistent metastore, to other
    clients. A session that has queried a table before a write needs ``REFRESH TABLE``.
    """
    spark = warehouse.spark
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise CatalogError(
            f"A database name has only letters, digits and underscores: {database}"
        )
    database_path = files.join(warehouse.catalog_folder(), database.lower())
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_location_literal(warehouse, database_path)}"
    )
    files.make_folder(spark, database_path)
    for table in TABLES:
        _register_table(warehouse, table, f"`{database}`.{table.name}")
    for name, query in _build_view_queries(f"`{database}`.").items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{name} AS {query}")


def publish_to_session(warehouse: Warehouse) -> None:
    """Register the tables and views as temporary views, without changing the persistent catalog."""
    warehouse.spark.conf.set(SESSION_WAREHOUSE, warehouse.location)
    for table in TABLES:
        warehouse.read(table).createOrReplaceTempView(table.name)
    for name, query in _build_view_queries("").items():
        warehouse.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")


def _location_literal(warehouse: Warehouse, path: str) -> str:
    """Return the fully qualified path as a SQL string literal.

    The catalog would resolve a relative path against its own directory.
    """
    escaped = re.sub(r"['\\]", r"\\\g<0>", files.qualify_path(warehouse.spark, path))
    return f"'{escaped}'"


def _register_table(warehouse: Warehouse, table: Table, name: str) -> None:
    spark = warehouse.spark
    if spark.catalog.tableExists(name):
        # Dropping an external table removes only metadata; dropping a managed one deletes its data.
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise CatalogError(f"{name} exists and is not an external table.")
        spark.sql(f"DROP TABLE {name}")
    warehouse.recover(table)
    if not warehouse.exists(table):
        warehouse.recreate(table)
    partition_clause = (
        f"PARTITIONED BY ({table.year_column})" if table.year_column else ""
    )
    location = _location_literal(warehouse, warehouse.path(table))
    spark.sql(
        f"CREATE TABLE {name} ({table.schema}) USING parquet {partition_clause} LOCATION {location}"
    )
    refresh_table(spark, name, table)


def _build_view_queries(prefix: str) -> dict[str, str]:
    """Return the SQL query for each view, qualifying table names with ``prefix``."""
    basis_points = "CAST(rint(perc_femmine * 100) AS BIGINT)"

    def mean_rate_sql(column: str) -> str:
        return f"CAST({rounded_ratio_sql(f'sum({column})', f'count({column})')} AS {RATE_TYPE})"

    return {
        TEACHERS_VIEW: f"""
            SELECT provincia, regione, area_geografica, anno_scolastico,
                   totale_docenti, totale_femmine, totale_maschi, media_perc_femmine
            FROM (SELECT provincia, anno_scolastico, sum(totale_docenti) AS totale_docenti,
                         sum(docenti_femmine) AS totale_femmine,
                         sum(docenti_maschi) AS totale_maschi,
                         {rounded_ratio_sql(f"sum({basis_points})", f"count({basis_points}) * 100")}
                             AS media_perc_femmine
                  FROM {prefix}fact_personale GROUP BY provincia, anno_scolastico)
            LEFT JOIN {prefix}dim_province USING (provincia)
        """,
        STUDENTS_VIEW: f"""
            SELECT /*+ MERGE(schools) */
                   codice_scuola, denominazione_scuola, provincia, regione, area_geografica,
                   tipologia_grado, anno_scolastico, totale_alunni
            FROM (SELECT codice_scuola, anno_scolastico, sum(numero_alunni) AS totale_alunni
                  FROM {prefix}fact_alunni GROUP BY codice_scuola, anno_scolastico)
            JOIN {prefix}dim_scuole AS schools USING (codice_scuola)
        """,
        FUNDS_VIEW: f"""
            SELECT tipo_fondo, descrizione_area_territoriale, anno_avviso,
                   count(DISTINCT codice_progetto) AS numero_progetti,
                   count(DISTINCT codice_istituto_attualizzato) AS numero_scuole,
                   sum(importo_autorizzato) AS totale_autorizzato,
                   sum(importo_erogato) AS totale_erogato,
                   sum(importo_certificato) AS totale_certificato,
                   {mean_rate_sql("perc_erogato")} AS media_perc_erogato,
                   {mean_rate_sql("perc_certificato")} AS media_perc_certificato
            FROM {prefix}fact_progetti_eu
            GROUP BY tipo_fondo, descrizione_area_territoriale, anno_avviso
        """,
        RATIO_VIEW: f"""
            SELECT provincia, regione, area_geografica, anno_scolastico,
                   totale_studenti, totale_docenti,
                   {rounded_ratio_sql("totale_studenti", "totale_docenti")}
                       AS ratio_studenti_docenti
            FROM (SELECT provincia, regione, area_geografica, anno_scolastico,
                         sum(totale_alunni) AS totale_studenti
                  FROM {prefix}{STUDENTS_VIEW}
                  GROUP BY provincia, regione, area_geografica, anno_scolastico)
            LEFT JOIN (SELECT provincia, anno_scolastico, sum(totale_docenti) AS totale_docenti
                       FROM {prefix}fact_personale GROUP BY provincia, anno_scolastico)
            USING (provincia, anno_scolastico)
        """,
    }
