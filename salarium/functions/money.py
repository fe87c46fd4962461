"""Salary strings: ``"A CUR"`` or ``"A-B CUR"`` to an amount in the base currency."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.split() treats as whitespace.
_WS = r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NON_WS = _WS.replace("[", "[^", 1)
_NUMBER = r"[0-9]+(?:\.[0-9]+)?"
# Whole string: optional outer whitespace, amount or range, whitespace run, currency.
SALARY_PATTERN = rf"^{_WS}*({_NUMBER})(?:-({_NUMBER}))?{_WS}+({_NON_WS}+){_WS}*$"

# Value of one unit in Belarusian roubles (BYR), the base currency.
DEFAULT_RATES = {
    "BYR": 1.0,
    "USD": 2.95,
    "EUR": 3.4473,
    "RUR": 0.036639,
    "KZT": 0.00057104,
}


def parse_money(c: Column | str) -> Column:
    """``struct(lo, hi, currency)`` of a salary string, or null when malformed.

    Exactly two whitespace-separated tokens: an amount (a number, or two numbers
    joined by one ``-``) and a currency token. A number is digits with an
    optional ``.`` and digits, so signs, separators and words fail. A reversed
    range is kept as written; a single number gives ``lo = hi``.
    """
    c = F.col(c) if isinstance(c, str) else c
    ok = c.rlike(SALARY_PATTERN)
    lo = F.regexp_extract(c, SALARY_PATTERN, 1).try_cast("double")
    hi_txt = F.regexp_extract(c, SALARY_PATTERN, 2)
    hi = F.when(hi_txt == "", lo).otherwise(hi_txt.try_cast("double"))
    cur = F.regexp_extract(c, SALARY_PATTERN, 3)
    return F.when(ok, F.struct(lo.alias("lo"), hi.alias("hi"), cur.alias("currency")))


def range_midpoint(lo: Column, hi: Column) -> Column:
    """Midpoint of a range, computed as ``(lo + hi) / 2`` in doubles."""
    return (lo + hi) / F.lit(2.0)


def rate_map(rates: dict[str, float]) -> Column:
    """A literal ``map<string,double>`` of currency rates."""
    items = []
    for k, v in rates.items():
        items += [F.lit(k), F.lit(float(v))]
    return F.create_map(*items)


def salary_columns(c: Column | str, rates: Column | dict[str, float]) -> dict[str, Column]:
    """Parsed pieces of a salary string, converted with ``rates``.

    ``rates`` is a currency -> rate map column (or a dict turned into one).
    Returns ``lo``, ``hi``, ``currency_code``, ``salary_byr`` and ``ok``; the
    first four are null whenever the string does not parse or its currency is
    not in the table (case matters).
    """
    if isinstance(rates, dict):
        rates = rate_map(rates)
    parsed = parse_money(c)
    rate = F.try_element_at(rates, parsed["currency"])
    ok = parsed.isNotNull() & rate.isNotNull()
    return {
        "lo": F.when(ok, parsed["lo"]),
        "hi": F.when(ok, parsed["hi"]),
        "currency_code": F.when(ok, parsed["currency"]),
        "salary_byr": F.when(ok, range_midpoint(parsed["lo"], parsed["hi"]) * rate),
        "ok": F.coalesce(ok, F.lit(False)),
    }


def normalize_salary(c: Column | str, rates: Column | dict[str, float],
                     on_error: str = "null") -> Column:
    """Salary in the base currency, or null (``on_error='raise'`` fails the job)."""
    cols = salary_columns(c, rates)
    if on_error == "raise":
        c = F.col(c) if isinstance(c, str) else c
        return F.when(cols["ok"], cols["salary_byr"]).otherwise(
            F.raise_error(F.concat(F.lit("unparsable salary: "), F.coalesce(c, F.lit("NULL")))))
    return cols["salary_byr"]
