"""The feature record of an activity, kept as JSON text in the stream."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SESSION_FEATURES = ("session_uid", "source", "medium", "campaign", "gclid", "page_referrer")
FORM_FEATURES = ("session_uid", "source", "medium", "campaign", "gclid", "form_id")
ALL_FEATURES = ("session_uid", "source", "medium", "campaign", "gclid", "page_referrer", "form_id")

FEATURE_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in ALL_FEATURES])


def feature_json(fields) -> Column:
    """JSON object of the given columns; NULL values stay as JSON null."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})


def parse_features(col: Column | str = "feature_json") -> Column:
    """Parse the feature JSON once into a struct (all feature keys, missing = NULL)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.from_json(col, FEATURE_SCHEMA)
