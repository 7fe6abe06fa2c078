"""Measure marketing campaigns against card transactions with Spark."""

from promolens.plans.model import Model, open_model
from promolens.session import build_session
from promolens.sources.store import TableStore

__all__ = ["Model", "TableStore", "build_session", "open_model"]
