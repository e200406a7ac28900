"""Load folders of CSV files into typed, validated tables with Apache Spark."""

from shelfload.declarations import Field, ForeignKey, Table
from shelfload.plans.clean import CleaningRules, clean
from shelfload.plans.end_to_end import load_folder
from shelfload.plans.quarantine import refresh_with_quarantine, release_quarantined
from shelfload.plans.refresh import refresh
from shelfload.plans.stage import stage
from shelfload.session import build_session
from shelfload.sources.csv_folder import read_folder
from shelfload.sources.namespace import Namespace
from shelfload.sources.warehouse import Warehouse

__all__ = [
    "CleaningRules",
    "Field",
    "ForeignKey",
    "Namespace",
    "Table",
    "Warehouse",
    "build_session",
    "clean",
    "load_folder",
    "read_folder",
    "refresh",
    "refresh_with_quarantine",
    "release_quarantined",
    "stage",
]
