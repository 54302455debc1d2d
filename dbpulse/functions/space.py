"""Exact space arithmetic: pages to MB, percentages and autogrowth labels.

Values are computed in integer hundredths and only then turned into
``decimal(18,2)``, so rounding is exactly half up (away from zero) with no
double rounding through an intermediate scale.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PAGES_PER_MB = 128
PAGES_PER_GB = 131072


def _exact(col: Column) -> Column:
    return col.cast("decimal(38,0)")


def floor_div(num: Column, den: Column) -> Column:
    """Exact integer floor division for a positive ``den``, as decimal(38,0).

    ``num - pmod(num, den)`` is an exact multiple of ``den``, so the quotient
    is an exact integer: no rounding through doubles for large counts.
    """
    n, d = _exact(num), _exact(den)
    return _exact((n - F.pmod(n, d)) / d)


def div_half_up(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero, for a positive ``den``."""
    n, d = _exact(num), _exact(den)
    q = floor_div(F.abs(n) * 2 + d, d * 2)
    return F.when(n < 0, -q).otherwise(q)


def int_div(num: Column, den: int) -> Column:
    """Integer division truncating toward zero (T-SQL integer division), as bigint."""
    n = _exact(num)
    q = floor_div(F.abs(n), F.lit(den))
    return F.when(n < 0, -q).otherwise(q).cast("bigint")


def hundredths_to_decimal(h: Column) -> Column:
    return (_exact(h) * F.lit(Decimal("0.01"))).cast("decimal(18,2)")


def pages_to_mb_hundredths(pages: Column) -> Column:
    return div_half_up(_exact(pages) * 100, F.lit(PAGES_PER_MB))


def pages_to_mb(pages: Column) -> Column:
    """Pages as MB (128 pages per MB), decimal(18,2), half up."""
    return hundredths_to_decimal(pages_to_mb_hundredths(pages))


def file_space_columns(size_pages: Column, used_pages: Column) -> dict[str, Column]:
    """Size, used and free MB and the two percentages of one file.

    Percent used divides the rounded MB values; percent free divides the
    unrounded page counts. A null used count gives nulls; size 0 gives null
    percentages.
    """
    size_h = pages_to_mb_hundredths(size_pages)
    used_h = pages_to_mb_hundredths(used_pages)
    free_pages = _exact(size_pages) - _exact(used_pages)
    return {
        "current_size_mb": hundredths_to_decimal(size_h),
        "space_used_mb": hundredths_to_decimal(used_h),
        "percent_used": F.when(
            size_h > 0, hundredths_to_decimal(div_half_up(used_h * 10000, size_h))
        ),
        "free_space_mb": pages_to_mb(free_pages),
        "percent_free": F.when(
            size_pages > 0, hundredths_to_decimal(div_half_up(free_pages * 10000, size_pages))
        ),
    }


def autogrowth_label(is_percent_growth: Column, growth: Column, max_size: Column) -> Column:
    """Autogrowth wording: ``By <step> -<cap>``.

    Step is ``<growth div 128> MB`` or ``<growth>%``; cap is ``DISABLED`` for
    max size 0, `` Unrestricted`` for -1, else `` Restricted to <max div 131072> GB``.
    """
    step = F.when(
        is_percent_growth, F.concat(growth.cast("string"), F.lit("%"))
    ).otherwise(F.concat(int_div(growth, PAGES_PER_MB).cast("string"), F.lit(" MB")))
    cap = (
        F.when(max_size == 0, F.lit("DISABLED"))
        .when(max_size == -1, F.lit(" Unrestricted"))
        .otherwise(F.concat(F.lit(" Restricted to "), int_div(max_size, PAGES_PER_GB).cast("string"), F.lit(" GB")))
    )
    return F.concat(F.lit("By "), step, F.lit(" -"), cap)


def with_unit(value: Column, unit: str) -> Column:
    """A decimal as text with a unit suffix, e.g. ``10.00 MB`` or ``25.00%``."""
    return F.concat(value.cast("string"), F.lit(unit))
