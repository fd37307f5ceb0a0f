"""Text snippets for reference SQL (DuckDB dialect) that states results.

These mirror the exact rounding rules of :mod:`tillroll.functions.exprs` so a
query and its reference SQL agree to the last digit.
"""


def ratio_sql(num: str, den: str, scale: int = 2, mult: int = 100) -> str:
    """DuckDB text for ``mult * num / den`` rounded half away from zero, exactly."""
    k = 10 ** scale
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * "
            f"((({2 * k * mult})::HUGEINT * abs({num}) + ({den})) // (2 * ({den}))) / {float(k)} END)")


def round_sql(expr: str, scale: int = 2) -> str:
    """DuckDB text rounding a double half away from zero on its decimal form."""
    return f"round(({expr})::DECIMAL(38,12), {scale})::DOUBLE"
