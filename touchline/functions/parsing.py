"""Readers that turn match text into typed values, as built-in Spark
expressions (whole-stage codegen, no Python per row).

Text rules:

* ``num``: surrounding spaces removed; an optional sign and ASCII digits
  that fit a signed 32-bit integer, else NULL.  ``' 2 '`` is 2, ``'+1'``
  is 1; ``'2.0'``, ``'x'`` and ``'99999999999'`` are NULL.
* ``dec``: surrounding spaces removed; digits with an optional fraction
  (``'2.1'``, ``'41'``), else NULL.
* ``match_date``: ``dd/MM/yyyy``, or ``dd/MM/yy`` meaning year 20yy; a
  day that does not exist gives NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions; \A and \z anchor the whole text, so a trailing
# line break does not sneak through as it would with $.
INT_TEXT = r"\A[+-]?[0-9]+\z"
DEC_TEXT = r"\A[0-9]+(\.[0-9]+)?\z"
DATE4_TEXT = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
DATE2_TEXT = r"\A[0-9]{2}/[0-9]{2}/[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def num(c) -> Column:
    """Integer value of a text field, or NULL when it is not a plain integer."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INT_TEXT), t.try_cast("int"))


def is_bad_int_text(c) -> Column:
    """True when a field holds text that ``num`` cannot read (NULL is not bad)."""
    x = _col(c)
    return x.isNotNull() & num(x).isNull()


def dec(c) -> Column:
    """Decimal value of a text field, or NULL when it is not a plain decimal."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DEC_TEXT), t.try_cast("double"))


def match_date(c) -> Column:
    """Calendar date of a ``dd/MM/yyyy`` or ``dd/MM/yy`` (20yy) field.

    The text is first brought to ``dd/MM/yyyy`` (only when it has one of the
    two shapes), then parsed once with a strict parser, so impossible days
    such as 31/02 give NULL.  Keeping this one small expression matters:
    filters pushed below a projection repeat it.
    """
    d = _col(c)
    text = F.when(d.rlike(DATE4_TEXT) & (F.substring(d, 7, 4) != "0000"), d).when(
        d.rlike(DATE2_TEXT), F.concat(F.substring(d, 1, 6), F.lit("20"), F.substring(d, 7, 2))
    )
    return F.try_to_date(text, "dd/MM/yyyy")


def season_of(date_col) -> Column:
    """Season start year: seasons run from July to June, so the season is
    the year of the date six months earlier."""
    return F.year(F.add_months(_col(date_col), -6)).cast("int")


def result_by_goals(home_goals, away_goals) -> Column:
    """'H', 'D' or 'A' from the goals; NULL when either side is NULL."""
    h, a = _col(home_goals), _col(away_goals)
    return F.when(h > a, "H").when(h < a, "A").when(h == a, "D")


def goal_band(total, null_label="amazing") -> Column:
    """Label a goal total: below 2 'well', 2 to 3 'very good', else 'amazing'.

    A NULL total gets ``null_label``, which may itself be None.
    """
    t = _col(total)
    label = F.lit(null_label).cast("string")
    return (
        F.when(t.isNull(), label)
        .when(t < 2, "well")
        .when(t < 4, "very good")
        .otherwise("amazing")
    )
