"""Column expressions for typing and rounding figures.

Everything here builds a ``Column``; nothing runs Python per row, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property): tab to carriage return, space,
# next line, no-break space, ogham space, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: str | Column) -> Column:
    """Remove Unicode white space (tabs, no-break spaces, ...) at both ends."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def whole_number(c: str | Column) -> Column:
    """Parse text as a whole number: ``12``, `` 12 `` and ``12.0`` give 12.

    Fractions (``1.5``), ``NaN``, ``n/a``, empty text and junk give NULL. The
    text goes through a wide decimal so that ``12.0`` is accepted while
    ``1.5`` is not silently truncated.
    """
    text = trim_space(c)
    dec = text.try_cast("decimal(38,10)")
    # Plain integers take the fast path; only other text is parsed as a decimal.
    return F.coalesce(text.try_cast("bigint"), F.when(dec == F.floor(dec), dec.try_cast("bigint")))


def real_number(c: str | Column) -> Column:
    """Parse text as a double; ``NaN``, junk and empty text give NULL."""
    d = trim_space(c).try_cast("double")
    return F.when(~F.isnan(d), d)


def nan_to_null(c: str | Column) -> Column:
    x = col(c)
    return F.when(~F.isnan(x), x)


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round to ``digits`` places, ties to even, after scaling.

    ``rint(x * 10**d) / 10**d`` is the rounding of NumPy and pandas, which the
    published figures use; ``F.round`` (half up) and ``F.bround`` (exact
    decimal ties) differ from it on values such as 161/80.
    """
    scale = float(10**digits)
    return F.rint(col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))



def _sql_literal(text: str) -> str:
    """A Spark SQL string literal for ``text``, with non-printing characters escaped."""
    out = []
    for ch in text:
        if ch == "'" or ch == "\\":
            out.append("\\" + ch)
        elif ch.isprintable() and ord(ch) < 128:
            out.append(ch)
        else:
            out.append(f"\\u{ord(ch):04X}")
    return "'" + "".join(out) + "'"


def trim_space_sql(name: str) -> str:
    """SQL text of ``trim_space`` for a column name."""
    return f"btrim(`{name}`, {_sql_literal(WHITE_SPACE)})"


def whole_number_sql(name: str, trimmed: bool = False) -> str:
    """SQL text of ``whole_number`` for a column name (one expression, one parse).

    With ``trimmed`` the column already holds trimmed text (see
    ``type_standings``), and the trim is not repeated.
    """
    t = f"`{name}`" if trimmed else trim_space_sql(name)
    dec = f"try_cast({t} AS DECIMAL(38,10))"
    return f"coalesce(try_cast({t} AS BIGINT), CASE WHEN {dec} = floor({dec}) THEN try_cast({dec} AS BIGINT) END)"


def real_number_sql(name: str, trimmed: bool = False) -> str:
    """SQL text of ``real_number`` for a column name."""
    t = f"`{name}`" if trimmed else trim_space_sql(name)
    d = f"try_cast({t} AS DOUBLE)"
    return f"CASE WHEN NOT isnan({d}) THEN {d} END"
