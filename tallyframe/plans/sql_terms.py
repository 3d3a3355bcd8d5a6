"""Shared SQL expressions for the `sql` modules, which hold each report's DuckDB reference query.

The reference queries favour simplicity and are not designed to scale. They read views named
after the input tables.
"""


def divide_half_away(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for exact division rounded half away from zero; null for a zero divisor."""
    sign, n, d = _quotient_terms(numerator, denominator, scale)
    return f"(({sign} * ((2 * {n} + {d}) // (2 * {d})))::DOUBLE / {10**scale})"


def divide_half_even(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for exact division rounded half to even; null for a zero divisor."""
    sign, n, d = _quotient_terms(numerator, denominator, scale)
    round_up = f"(2 * ({n} % {d}) + ({n} // {d}) % 2 > {d})::INT"
    return f"(({sign} * ({n} // {d} + {round_up}))::DOUBLE / {10**scale})"


def percent(numerator: str, denominator: str, scale: int = 1) -> str:
    """Build SQL for a percentage rounded half away from zero."""
    return divide_half_away(f"100 * ({numerator})", denominator, scale)


def month(date_expr: str) -> str:
    """Build SQL that formats a date as `yyyy-MM`."""
    return f"strftime({date_expr}, '%Y-%m')"


def _quotient_terms(
    numerator: str, denominator: str, scale: int
) -> tuple[str, str, str]:
    n, d = (
        f"(({term})::DECIMAL(38,8) * 100000000)::HUGEINT"
        for term in (numerator, denominator)
    )
    return f"sign({n}) * sign({d})", f"(abs({n}) * {10**scale})", f"nullif(abs({d}), 0)"
