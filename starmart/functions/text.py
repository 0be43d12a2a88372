"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_text(col: Column | str) -> Column:
    """Trim ASCII spaces at both ends and turn empty text into NULL.

    Spark's ``trim`` removes U+0020 only, so tabs, no-break spaces, inner spaces and
    case are kept.  NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.trim(c), F.lit(""))
