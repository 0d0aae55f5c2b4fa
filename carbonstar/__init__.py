"""Carbon footprint reporting on Spark, over a star schema of business trips and IT purchases."""

from carbonstar.domain import ALL_OFFICES, Period, Scope
from carbonstar.session import build_session
from carbonstar.sources.catalog import Catalog
from carbonstar.sources.star import Star, open_star

__all__ = [
    "ALL_OFFICES",
    "Catalog",
    "Period",
    "Scope",
    "Star",
    "build_session",
    "open_star",
]
