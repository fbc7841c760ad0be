"""Schema job: reset the warehouse to eight empty tables and four views."""

from __future__ import annotations

from schoolmart.parallel import map_concurrently
from schoolmart.warehouse import catalog
from schoolmart.warehouse.store import Warehouse
from schoolmart.warehouse.tables import DIMENSIONS, FACTS


def run(warehouse: Warehouse) -> None:
    """Drop and recreate the tables and views, leaving anything else at the location untouched.

    Facts are reset first, so an interrupted reset never leaves orphaned fact rows.
    """
    for tables in (FACTS, DIMENSIONS):
        map_concurrently(warehouse.spark, tables, warehouse.recreate)
    catalog.publish_to_session(warehouse)
