"""Reference SQL (DuckDB dialect) stating what each job returns.

Each job with a plain-SQL statement of its result has a ``.sql`` file beside
its code. A file may embed another one as ``{{name}}`` (a CTE body) and use two
shorthands for typing text figures: ``{{whole:col}}`` and ``{{real:col}}``.
The tests run these statements in DuckDB over the same Parquet tables and
compare them with the Spark jobs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_TRIM = r"regexp_replace({c}, '^[\s\p{{Z}}\x0B\x{{85}}]+|[\s\p{{Z}}\x0B\x{{85}}]+$', '', 'g')"
_PLACEHOLDER = re.compile(r"\{\{(\w+)(?::(\w+))?\}\}")


def _whole(c: str) -> str:
    d = f"TRY_CAST({_TRIM.format(c=c)} AS DECIMAL(38, 10))"
    return f"(CASE WHEN {d} = floor({d}) THEN CAST({d} AS BIGINT) END)"


def _p_value() -> str:
    """Two-sided Student t p-value of a correlation ``r`` over ``n`` rows, as SQL.

    With nu = n - 2 and theta the angle whose sine is |r|, the t
    distribution function has a closed finite series (Abramowitz and Stegun
    26.7.3 and 26.7.4): for even nu, A = sin(theta) * sum of
    Gamma(k + 1/2) / (Gamma(1/2) Gamma(k + 1)) * cos(theta)^(2k), k < nu / 2;
    for odd nu, A = 2/pi * (theta + sin(theta) cos(theta) * sum of
    Gamma(k + 1) Gamma(3/2) / Gamma(k + 3/2) * cos(theta)^(2k), k < (nu - 1) / 2).
    The p-value is 1 - A.
    """
    c2 = "(1 - r * r)"
    even = (
        f"abs(r) * list_sum(list_transform(range(0, ((n - 2) // 2)::BIGINT), "
        f"lambda k: exp(lgamma(k + 0.5) - lgamma(0.5) - lgamma(k + 1)) * pow({c2}, k)))"
    )
    odd = (
        f"2 / pi() * (asin(abs(r)) + abs(r) * sqrt({c2}) * coalesce(list_sum(list_transform("
        f"range(0, ((n - 3) // 2)::BIGINT), lambda k: exp(lgamma(k + 1) + lgamma(1.5) - lgamma(k + 1.5)) * pow({c2}, k))), 0))"
    )
    a = f"(CASE WHEN (n - 2) % 2 = 0 THEN {even} ELSE {odd} END)"
    return f"(CASE WHEN r IS NULL OR n <= 2 THEN NULL ELSE greatest(0.0, least(1.0, 1 - {a})) END)"


def _real(c: str) -> str:
    d = f"TRY_CAST({_TRIM.format(c=c)} AS DOUBLE)"
    return f"(CASE WHEN isnan({d}) THEN NULL ELSE {d} END)"


@cache
def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def statement(name: str) -> str:
    """The SQL text of ``name``.sql with every embedded statement expanded."""
    text = _files()[name].read_text()

    def expand(m: re.Match) -> str:
        head, arg = m.group(1), m.group(2)
        if head == "whole":
            return _whole(arg)
        if head == "real":
            return _real(arg)
        if head == "p_value":
            return _p_value()
        return "\n" + statement(head) + "\n"

    return _PLACEHOLDER.sub(expand, text)


def names() -> list[str]:
    return sorted(_files())
