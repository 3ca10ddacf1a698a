"""Column expressions: text rules, typed JSON access and repeatable hashing."""

from quarry.functions.hashing import poisson_cdf, uniform_hash
from quarry.functions.text import (
    CONTROL_AND_SPACE,
    comma_pieces,
    drop_trailing_empty,
    is_blank,
    java_split,
    java_trim,
    normalize_code,
    split_words,
    strip_trailing_cr,
    word_runs,
)

__all__ = [
    "CONTROL_AND_SPACE",
    "comma_pieces",
    "drop_trailing_empty",
    "is_blank",
    "java_split",
    "java_trim",
    "normalize_code",
    "poisson_cdf",
    "split_words",
    "strip_trailing_cr",
    "uniform_hash",
    "word_runs",
]
