"""Keys, names, popularity text, width checks and HTML escaping."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartflow.schemas import SHORT_KEY_LENGTH


def short_track_id(track_id: Column, n: int | None = SHORT_KEY_LENGTH) -> Column:
    """The stored key: the first ``n`` characters of the id, case kept.

    Shorter ids pass unchanged; ``n=None`` keeps the whole id.
    """
    return track_id if n is None else F.substring(track_id, 1, n)


def primary_artist(artists: Column) -> Column:
    """Name of the first credited artist; NULL for an empty or null list.

    ``get`` is used instead of ``[0]``, which fails on an empty array under ANSI mode.
    """
    return F.get(artists, 0).getField("name")


def popularity_text(popularity: Column) -> Column:
    """Popularity as integer text: ``95`` and ``'95.0'`` both become ``'95'``."""
    text = popularity.cast("string")
    return F.regexp_replace(text, r"^(-?[0-9]+)\.0$", "$1")


def text_length(value: Column, unit: str = "chars") -> Column:
    """Length in characters, or in UTF-8 bytes with ``unit="bytes"``."""
    if unit == "chars":
        return F.char_length(value)
    if unit == "bytes":
        return F.octet_length(value)
    raise ValueError(f"unit must be 'chars' or 'bytes', not {unit!r}")


def width_violation(widths: list[tuple[str, int]], unit: str = "chars") -> Column:
    """The first column, in ``widths`` order, wider than its limit.

    Returns ``struct(column, length)`` or NULL when every value fits; nulls fit.
    """
    checks = [
        F.when(text_length(F.col(name), unit) > width,
               F.struct(F.lit(name).alias("column"), text_length(F.col(name), unit).alias("length")))
        for name, width in widths
    ]
    return F.coalesce(*checks)


def html_escape(text: Column) -> Column:
    """Escape ``&``, ``<`` and ``>`` (ampersand first); quotes stay as they are."""
    escaped = F.replace(text, F.lit("&"), F.lit("&amp;"))
    escaped = F.replace(escaped, F.lit("<"), F.lit("&lt;"))
    return F.replace(escaped, F.lit(">"), F.lit("&gt;"))


def fold_name(name: Column) -> Column:
    """Folded spelling of a name: NFC, blanks trimmed at both ends, lower case.

    Lower-casing uses the simple (one code point to one) Unicode mapping.
    Spark has no Unicode normalisation function, so this runs as an Arrow
    batch UDF; callers apply it to distinct names only. The batch function is
    defined here so that it travels to the workers by value.
    """

    def fold_batch(names: pd.Series) -> pd.Series:
        def fold(text):
            if text is None:
                return None
            out = []
            for ch in unicodedata.normalize("NFC", text).strip(" "):
                low = ch.lower()
                out.append(low if len(low) == 1 else low[0])
            return "".join(out)

        return names.map(fold)

    return F.pandas_udf(fold_batch, T.StringType())(name)
