"""Quality-control analytics for laboratory assay results on Apache Spark."""

from assaylens.operators.analysis import Analysis, analyse
from assaylens.operators.validation import InvalidInput, validate
from assaylens.session import build_session
from assaylens.sources.synthetic import demo_catalog, synthetic_results

__all__ = [
    "Analysis",
    "InvalidInput",
    "analyse",
    "build_session",
    "demo_catalog",
    "synthetic_results",
    "validate",
]
