"""Italian regions and the macro-areas they belong to."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted spellings of the twenty regions, by macro-area, from north to south.
REGIONS_BY_AREA = {
    "Nord": (
        "PIEMONTE",
        "VALLE D'AOSTA",
        "VALLE DAOSTA",
        "LOMBARDIA",
        "TRENTINO-ALTO ADIGE",
        "TRENTINO ALTO ADIGE",
        "VENETO",
        "FRIULI-VENEZIA GIULIA",
        "FRIULI VENEZIA GIULIA",
        "LIGURIA",
        "EMILIA-ROMAGNA",
        "EMILIA ROMAGNA",
    ),
    "Centro": ("TOSCANA", "UMBRIA", "MARCHE", "LAZIO"),
    "Sud": ("ABRUZZO", "MOLISE", "CAMPANIA", "PUGLIA", "BASILICATA", "CALABRIA"),
    "Isole": ("SICILIA", "SARDEGNA"),
}

# Fallback labels for an unrecognised area, a province without a region, and an unregistered school.
UNKNOWN_AREA = "Non specificato"
UNKNOWN_REGION = "Non specificata"
NOT_AVAILABLE = "NON DISPONIBILE"


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` leaves tabs and non-breaking spaces."""
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def macro_area(region: Column | str) -> Column:
    """Map a region to its macro-area, ignoring case and surrounding whitespace."""
    map_entries = [
        F.lit(text)
        for area, spellings in REGIONS_BY_AREA.items()
        for spelling in spellings
        for text in (spelling, area)
    ]
    area = F.try_element_at(
        F.create_map(*map_entries), strip_whitespace(F.upper(region))
    )
    return F.coalesce(area, F.lit(UNKNOWN_AREA))
