"""Retail-bank KPI, risk and fraud analytics on Apache Spark."""

from tellermart.mart import Mart
from tellermart.session import build_session
from tellermart.sources.store import TableStore

__all__ = ["Mart", "TableStore", "build_session"]
