"""Query text for databases that take no bound values: typed literals and key ranges."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import date, datetime
from decimal import Decimal

# Quoted text, quoted names, comments and casts are skipped; what is left after a colon is a parameter.
_PARAMETER = re.compile(r"""'(?:[^']|'')*'|"(?:[^"]|"")*"|--[^\n]*|/\*.*?\*/|::|:([A-Za-z_]\w*)""", re.DOTALL)


def literal(value: object) -> str:
    """A value as a standard SQL literal; types that have none are refused."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, Decimal)):
        return str(value)
    if isinstance(value, float):
        return repr(value) if value - value == 0 else f"CAST('{value}' AS DOUBLE PRECISION)"
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str) and "\x00" not in value and "\\" not in value:
        return "'" + value.replace("'", "''") + "'"
    raise TypeError(f"no literal for {type(value).__name__} value")


def bind(text: str, args: Mapping[str, object]) -> str:
    """``text`` with each ``:name`` replaced by the literal of its value, wherever it isn't quoted.

    A missing value is an error. A value can never end its literal, so it stays a value.
    """
    def put(match: re.Match) -> str:
        name = match.group(1)
        if name is None:
            return match.group(0)
        if name not in args:
            raise ValueError(f"no value for parameter :{name}")
        return literal(args[name])

    return _PARAMETER.sub(put, text)


def key_ranges(column: str, low: int, high: int, ranges: int) -> list[str]:
    """Conditions on a whole-number column that every row meets exactly one of.

    The borders lie evenly between ``low`` and ``high``. The outer ranges are open, and the
    first takes null keys, so the bounds only say how rows are shared out.
    """
    if ranges < 1:
        raise ValueError("there must be at least one range")
    low, high = min(low, high), max(low, high)
    borders = sorted({low + (high + 1 - low) * i // ranges for i in range(1, ranges)})
    if not borders:
        return ["1 = 1"]
    inner = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(borders, borders[1:])]
    return [f"{column} < {borders[0]} OR {column} IS NULL", *inner, f"{column} >= {borders[-1]}"]
