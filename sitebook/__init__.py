"""Validated loading, editing and analysis of a construction company's records on Spark."""

from sitebook.session import build_session
from sitebook.sources.database import Database

__all__ = ["Database", "build_session"]
