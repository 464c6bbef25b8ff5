"""Helpers that write the same exact arithmetic as SQL text, for reference queries."""


def half_even_quotient_sql(n: str, d: str) -> str:
    """SQL for ``n / d`` rounded half to even; n and d are integer expressions."""
    rem = f"(({n}) % ({d}))"
    trunc = f"((({n}) - {rem}) // ({d}))"
    sign = f"(CASE WHEN (({n}) < 0) <> (({d}) < 0) THEN -1 ELSE 1 END)"
    away = (
        f"(2 * abs({rem}) > abs({d}) OR (2 * abs({rem}) = abs({d}) AND {trunc} % 2 <> 0))"
    )
    return f"({trunc} + CASE WHEN {away} THEN {sign} ELSE 0 END)"


def cents_sql(x: str) -> str:
    return f"CAST(({x}) * 100 AS HUGEINT)"


def pct_r1_sql(part: str, whole: str, when_zero: str = "NULL") -> str:
    q = half_even_quotient_sql(f"{cents_sql(part)} * 1000", cents_sql(whole))
    return f"(CASE WHEN ({whole}) = 0 THEN {when_zero} ELSE CAST({q} AS DOUBLE) / 10.0 END)"


def avg_r1_sql(total: str, count: str) -> str:
    q = half_even_quotient_sql(cents_sql(total), f"CAST(({count}) AS HUGEINT) * 10")
    return f"CAST(CAST({q} AS DECIMAL(38,0)) / 10 AS DECIMAL(18,2))"


def change_pct_r1_sql(current: str, month_sum: str, months: str) -> str:
    numer = f"(({cents_sql(current)}) * CAST(({months}) AS HUGEINT) - {cents_sql(month_sum)}) * 1000"
    q = half_even_quotient_sql(numer, cents_sql(month_sum))
    return f"(CAST({q} AS DOUBLE) / 10.0)"


def r1_sql(x: str) -> str:
    return f"CAST(round_even(({x}), 1) AS DECIMAL(18,2))"
