"""Deterministic surrogate keys: lower-case hex MD5 of a text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key of the unknown member of an id-keyed (type 1) dimension: MD5('-1').
UNKNOWN_ID_KEY = "6bb61e3b7bce0931da574d19d1d82c88"
# Key of the unknown member of a versioned (type 2) dimension: MD5('-1|unknown').
UNKNOWN_VERSION_KEY = "298611ba9b2245de38ded931dcfbca5d"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_key(col: Column | str) -> Column:
    """MD5 of a value's text; numbers use their decimal text; NULL gives NULL."""
    return F.md5(_col(col).cast("string"))


def versioned_key(id_col: Column | str, valid_from: Column | str) -> Column:
    """MD5 of ``id|valid_from`` with the time written ``yyyy-MM-dd HH:mm:ss``.

    A NULL time becomes empty text; a NULL id gives a NULL key.
    """
    ts_text = F.coalesce(F.date_format(_col(valid_from), "yyyy-MM-dd HH:mm:ss"), F.lit(""))
    return F.md5(F.concat(_col(id_col).cast("string"), F.lit("|"), ts_text))


def composite_key(*parts: Column | str, sep: str = "|") -> Column:
    """MD5 of the parts joined by ``sep``, each NULL part written as empty text."""
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(F.coalesce(_col(part).cast("string"), F.lit("")))
    return F.md5(F.concat(*pieces))
