"""Paths of the CSV files exchanged between jobs. Each may be a file or a folder of part files."""

from __future__ import annotations

from schoolmart.sources import files
from schoolmart.sources.extracts import ENROLLMENT, FLAGGED_REGISTRY, STAFF, Extract

# File names of the three cleaned exports, which are the inputs to the warehouse load.
CLEANED_FILES = {
    STAFF: "personale_cleaned.csv",
    ENROLLMENT: "alunni_cleaned.csv",
    FLAGGED_REGISTRY: "anagrafica_scuole_completa.csv",
}


def raw_path(folder: str, extract: Extract) -> str:
    """Return the input path of a raw extract."""
    return files.join(folder, f"{extract.name}.csv")


def cleaned_path(folder: str, extract: Extract) -> str:
    """Return the output path of an extract's cleaned export."""
    return files.join(folder, CLEANED_FILES[extract])
