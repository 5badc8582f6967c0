"""Load, search and analyse an open company registry on Apache Spark."""

from firmatlas.operators.filters import Filters
from firmatlas.session import build_session
from firmatlas.sources.registry import Registry

__all__ = ["Filters", "Registry", "build_session"]
