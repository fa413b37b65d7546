"""Regional composite indicators on Apache Spark: from raw observations to scores, indices and reports."""

from areascore.operators.indices import (
    aspect_index,
    overall_index,
    pillar_index,
    theme_index,
)
from areascore.operators.panel import build_panel
from areascore.operators.scoring import score
from areascore.session import local_session
from areascore.sources.inputs import Inputs
from areascore.sources.published import Store
from areascore.vocabulary import Rules

__all__ = [
    "Inputs",
    "Rules",
    "Store",
    "aspect_index",
    "build_panel",
    "local_session",
    "overall_index",
    "pillar_index",
    "score",
    "theme_index",
]
__version__ = "0.1.0"
