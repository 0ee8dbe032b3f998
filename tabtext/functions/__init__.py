"""Column-level building blocks: each takes and returns ``pyspark.sql.Column``."""

from tabtext.functions.categories import code_of_length, repair_from
from tabtext.functions.numeric import (
    days_between,
    epoch_date,
    fill_double,
    hours_between_rounded,
    lenient_int,
)
from tabtext.functions.text import (
    english_stop_words,
    join_lower,
    remove_stop_words,
    tokenize,
)

__all__ = [
    "code_of_length",
    "days_between",
    "english_stop_words",
    "epoch_date",
    "fill_double",
    "hours_between_rounded",
    "join_lower",
    "lenient_int",
    "remove_stop_words",
    "repair_from",
    "tokenize",
]
