"""Weighbridge: compare monthly actuals with forecasts and the prior year using Spark."""

from weighbridge.period import Period
from weighbridge.session import build_session
from weighbridge.sources.store import Store
from weighbridge.sources.tables import CatalogTable, DatabaseTable

__all__ = ["CatalogTable", "DatabaseTable", "Period", "Store", "build_session"]
