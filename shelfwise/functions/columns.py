"""Column expressions shared by the jobs.  All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_MIN = -2147483648
INT_MAX = 2147483647


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def location_parts(location) -> dict[str, Column]:
    """Split free-text "city, state, country" at every comma.

    city is the first field exactly as written; state and country are the second
    and third fields trimmed of spaces.  Missing fields are null, fields after the
    third are ignored, and a null location gives three nulls.
    """
    parts = F.split(_col(location), ",")
    return {
        "city": F.get(parts, 0),
        "state": F.trim(F.get(parts, 1)),
        "country": F.trim(F.get(parts, 2)),
    }


def starts_with_ascii_letter(c) -> Column:
    """True when the first character is A-Z or a-z (accents, digits, spaces fail)."""
    return _col(c).rlike("^[A-Za-z]")


def whole_int(text) -> Column:
    """Read text as a decimal number and keep it when whole and within INT range.

    '1998' and '1998.0' give 1998; 'unknown', '' or '1998.5' give null.  Bad text
    never raises.
    """
    text = F.trim(_col(text))
    # The cast alone would also take hexadecimal numbers and type suffixes such as 1998d.
    number = F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text).try_cast("double")
    whole = (number == F.floor(number)) & number.between(INT_MIN, INT_MAX)
    return F.when(whole, number.cast("int"))


def split_bucket(seed: str, *keys, modulo: int = 100) -> Column:
    """Repeatable bucket 0..modulo-1 of a row key.

    The first 8 hex digits of md5(seed | key1 | key2 ...) read as an unsigned
    integer, modulo ``modulo``.  It depends only on the key, never on row order or
    partitioning, so the same split can be recomputed anywhere (DuckDB included).
    """
    text = F.concat_ws("|", F.lit(seed), *[_col(k).cast("string") for k in keys])
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(modulo)).cast("int")


def squared_error(label, prediction) -> Column:
    diff = _col(label).cast("double") - _col(prediction).cast("double")
    return diff * diff


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, led by as many underscores as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
