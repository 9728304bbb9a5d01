"""Safe conversions from cleaned feed text to gold types.

None of these throws on junk, with ANSI mode on or off: each value is first
matched against the number syntax it must have, then converted with
``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Partition-key syntax: optional sign, ASCII digits, optionally a dot and more digits.
# \z anchors at the very end (Java's $ would also accept a trailing line break).
YEAR_PATTERN = r"^([+-]?[0-9]+)([.][0-9]*)?\z"
# Gold number syntax: optional sign, digits with optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+([.][0-9]*)?([eE][+-]?[0-9]+)?\z"
HUGE_EXPONENT = r"[eE][+-]?0*[1-9][0-9]{4,}\z"
# Accepted spellings of the adult flag, compared case-insensitively.
TRUE_WORDS = ["1", "true", "t", "yes", "y"]
FALSE_WORDS = ["0", "false", "f", "no", "n"]


def _col(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def year_key(column: Column | str) -> Column:
    """Integer part of a cleaned year: ``2004.7`` gives 2004, ``-3.9`` gives -3.

    Text that is not sign, digits and an optional fraction gives NULL
    (``n/a``, ``.5``, ``1e3``, ''), as does a value outside the 32-bit range.
    """
    c = _col(column)
    whole = F.regexp_extract(c, YEAR_PATTERN, 1)
    return F.when(c.rlike(YEAR_PATTERN), whole.try_cast("int"))


def to_int_rounded(column: Column | str) -> Column:
    """Number text rounded half away from zero to INT (``2.5`` gives 3, ``1e2`` 100).

    The value goes through ``decimal(38,0)``, whose cast rounds half away from
    zero; anything outside the 32-bit range or not in number syntax is NULL. An
    exponent of five or more digits is judged from the text, since writing such a
    number out could take minutes: 0 if negative, else NULL.
    """
    c = _col(column)
    zero = c.rlike(r"^[+-]?[0.]+[eE]")
    return (F.when(~c.rlike(NUMBER_PATTERN), None)
            .when(c.rlike(r"[eE]-0*[1-9][0-9]{4,}\z") | (zero & c.rlike(HUGE_EXPONENT)), F.lit(0))
            .when(c.rlike(HUGE_EXPONENT), None)
            .otherwise(c.try_cast("decimal(38,0)").try_cast("int")))


def to_double(column: Column | str) -> Column:
    """Number text as DOUBLE; other text (``7,5``, ``unrated``, ``1.5d``) is NULL."""
    c = _col(column)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def to_boolean(column: Column | str) -> Column:
    """Adult flag: 1/true/t/yes/y are true, 0/false/f/no/n false, any case; else NULL."""
    low = F.lower(_col(column))
    return (F.when(low.isin(TRUE_WORDS), F.lit(True))
            .when(low.isin(FALSE_WORDS), F.lit(False)))


# DuckDB forms of the conversions above for reference SQL; ``{x}`` is a cleaned value.
YEAR_KEY_SQL = ("(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+([.][0-9]*)?') "
                "THEN TRY_CAST(regexp_extract({x}, '^([+-]?[0-9]+)', 1) AS INTEGER) END)")
INT_SQL = ("(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+([.][0-9]*)?([eE][+-]?[0-9]+)?') "
           "THEN TRY_CAST(TRY_CAST({x} AS DECIMAL(38,0)) AS INTEGER) END)")
DOUBLE_SQL = ("(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+([.][0-9]*)?([eE][+-]?[0-9]+)?') "
              "THEN TRY_CAST({x} AS DOUBLE) END)")
BOOL_SQL = ("(CASE WHEN lower({x}) IN ('1', 'true', 't', 'yes', 'y') THEN true "
            "WHEN lower({x}) IN ('0', 'false', 'f', 'no', 'n') THEN false END)")


def _start_year_cast_sql() -> str:
    from cinelake.functions.cleaning import clean_sql
    return (f"SELECT {clean_sql('tconst')} AS tconst, "
            f"{YEAR_KEY_SQL.format(x=clean_sql('startYear'))} AS startYear FROM title_basics")


# Reference SQL (DuckDB): cleaned key and typed partition year per basics row.
START_YEAR_CAST_SQL = _start_year_cast_sql()
