"""Tillmere: a retail data lake built on PySpark."""

from tillmere.lake import Lake
from tillmere.session import build_session

__all__ = ["Lake", "build_session"]
