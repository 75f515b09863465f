"""Column expressions: channel normalisation, exact rounding and stage lookups.

All functions return ``Column`` objects built from Spark's built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelens.schemas import ALL_STAGES, CANONICAL_CHANNELS

# White space removed by a full strip: the ASCII controls and Unicode spaces,
# including the no-break space U+00A0.
_WHITE = r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white(c: Column | str) -> Column:
    """Remove leading and trailing white space of every kind (tab, U+00A0 included)."""
    return F.regexp_replace(_col(c), f"^{_WHITE}+|{_WHITE}+$", "")


def upper_channel(c: Column | str) -> Column:
    """Upper-cased channel with leading and trailing U+0020 spaces removed.

    Tabs and no-break spaces stay, so such spellings form their own groups.
    """
    return F.upper(F.trim(_col(c)))


def canonical_channel(c: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Canonical channel name.

    The value is fully stripped; when its lower case is a known channel it
    becomes that channel's canonical spelling, otherwise the stripped text is
    kept with its case. NULL stays NULL.
    """
    mapping = CANONICAL_CHANNELS if mapping is None else mapping
    stripped = strip_white(c)
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, F.lower(stripped)), stripped)


def sentence_case(c: Column | str) -> Column:
    """Trim U+0020 spaces, upper-case the first character and lower-case the rest."""
    s = F.trim(_col(c))
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 2**31 - 1)))


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor of ``a / b`` for longs ``a >= 0`` and ``b > 0``.

    ``a - a % b`` is a multiple of ``b``, so the division is exact in double
    precision for the magnitudes of counts, days and money handled here.
    """
    return ((a - a % b) / b).cast("long")


def ratio_round(num: Column | str, den: Column | str, scale: int = 1, digits: int = 1) -> Column:
    """``scale * num / den`` rounded half away from zero to ``digits`` decimals.

    Integer arithmetic only, so the result is exact for whole-number inputs
    and agrees with any engine that rounds the same way. NULL when ``den`` is
    0 or NULL. Given as text, ``num`` and ``den`` are SQL expressions (a
    column name is one), and the whole formula becomes a single expression.
    """
    if isinstance(num, str) and isinstance(den, str):
        n, d = f"CAST(({num}) AS BIGINT)", f"CAST(({den}) AS BIGINT)"
        k = 2 * scale * 10 ** digits
        q = f"((abs({n}) * {k} + abs({d})) div nullif(2 * abs({d}), 0))"
        sign = f"CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END"
        return F.expr(f"CAST({sign} * {q} AS DOUBLE) / {10 ** digits}")
    n = _col(num).cast("long")
    d = F.nullif(_col(den).cast("long"), F.lit(0))
    factor = 10 ** digits
    an, ad = F.abs(n), F.abs(d)
    q = _floor_div(an * (2 * scale * factor) + ad, ad * 2)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return ((sign * q).cast("double") / factor).cast("double")


def pct(num: Column | str, den: Column | str) -> Column:
    """``100 * num / den`` rounded half away from zero to one decimal; NULL when den is 0."""
    return ratio_round(num, den, 100, 1)


def round_half_away(c: Column | str, digits: int = 1) -> Column:
    """Round a double half away from zero to ``digits`` decimals."""
    return F.round(_col(c).cast("double"), digits)


def stage_order(c: Column | str) -> Column:
    """Position 1..6 of a stage name (Sourced .. Rejected); NULL for other text."""
    lookup = F.create_map(*[x for i, s in enumerate(ALL_STAGES, 1) for x in (F.lit(s), F.lit(i))])
    return F.try_element_at(lookup, _col(c))


def month_text(c: Column | str) -> Column:
    """Calendar month of a date as ``yyyy-MM`` text."""
    return F.date_format(_col(c), "yyyy-MM")


def strict_date(c: Column | str) -> Column:
    """Text as a date: only real days written ``yyyy-MM-dd``, NULL for all other text."""
    c = _col(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}\z"), c.try_cast("date"))


def strict_long(c: Column | str) -> Column:
    """Text as a whole number: digits with an optional sign, within 64 bits, NULL for all other text."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?\d+\z"), c.try_cast("long"))
