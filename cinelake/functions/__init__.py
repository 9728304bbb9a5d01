"""Column expressions: cleaning, safe typing and text normalization.

Everything here returns built-in Spark expressions, so it stays inside
whole-stage code generation.
"""

from cinelake.functions.casting import (
    to_boolean, to_double, to_int_rounded, year_key,
)
from cinelake.functions.cleaning import clean, clean_columns

__all__ = [
    "clean", "clean_columns", "to_boolean", "to_double", "to_int_rounded",
    "year_key",
]
