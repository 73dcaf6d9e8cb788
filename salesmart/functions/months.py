"""Month names, month numbers and ``yyyyMM`` periods as Column expressions.

All of these stay inside whole-stage codegen: they are built from literals,
maps and arithmetic, never from Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January first; the feeds name months this way.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_number(name: Column | str) -> Column:
    """Map a month abbreviation in any letter case to 1-12.

    A null name gives null; any other unknown name fails the query, because a
    month that cannot be placed would otherwise vanish from every total.
    Surrounding spaces are not trimmed.
    """
    name = _col(name)
    lookup = F.create_map(*[
        part
        for number, abbreviation in enumerate(MONTH_ABBREVIATIONS, start=1)
        for part in (F.lit(abbreviation.lower()), F.lit(number))
    ])
    number = F.try_element_at(lookup, F.lower(name))
    return (
        F.when(name.isNull(), F.lit(None).cast("int"))
        .when(number.isNull(),
              F.raise_error(F.concat(F.lit("unknown month name: '"), name, F.lit("'"))).cast("int"))
        .otherwise(number)
    )


def month_name(number: Column | str) -> Column:
    """Map 1-12 to ``Jan``..``Dec``; null stays null, anything else fails."""
    number = _col(number)
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return (
        F.when(number.isNull(), F.lit(None).cast("string"))
        .when((number >= 1) & (number <= 12), F.element_at(names, number.cast("int")))
        .otherwise(F.raise_error(F.concat(F.lit("month number out of range: "),
                                          number.cast("string"))).cast("string"))
    )


def period_key(year: Column | str, name: Column | str) -> Column:
    """``yyyyMM`` text of a (year, month name) pair; null if either part is null."""
    return (_col(year) * 100 + month_number(name)).cast("string")


def previous_period(period: Column | str) -> Column:
    """The ``yyyyMM`` period before ``period``, across year ends.

    Anything other than six digits naming a month 01-12 fails the query.
    """
    period = _col(period)
    valid = period.rlike("^[0-9]{4}(0[1-9]|1[0-2])$")
    value = period.cast("int")
    previous = F.when(value % 100 == 1, value - 100 + 11).otherwise(value - 1)
    return (
        F.when(period.isNull(), F.lit(None).cast("string"))
        .when(valid, F.lpad(previous.cast("string"), 6, "0"))
        .otherwise(F.raise_error(F.concat(F.lit("invalid yyyyMM period: '"), period,
                                          F.lit("'"))).cast("string"))
    )


def month_index(year: Column | str, month_num: Column | str) -> Column:
    """Months since year 0: adjacent calendar months differ by exactly one."""
    return _col(year) * 12 + _col(month_num)
