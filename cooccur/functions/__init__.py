"""Column expressions shared by the operators: parsing, text tests and scores."""

from cooccur.functions.parsing import (
    INTEGER_TEXT,
    field,
    strict_bigint,
    strict_int,
    strip_trailing_spaces,
    strip_trailing_tabs,
    tab_fields,
)
from cooccur.functions.scoring import (
    binomial_parameters,
    g2_score,
    is_undefined,
    product_score,
    ranking_score,
    zero_if_undefined,
)
from cooccur.functions.text import code_points, decade_of, without_spaces

__all__ = [
    "INTEGER_TEXT",
    "binomial_parameters",
    "code_points",
    "decade_of",
    "field",
    "g2_score",
    "is_undefined",
    "product_score",
    "ranking_score",
    "strict_bigint",
    "strict_int",
    "strip_trailing_spaces",
    "strip_trailing_tabs",
    "tab_fields",
    "without_spaces",
    "zero_if_undefined",
]
