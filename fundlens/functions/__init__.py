"""Column builders used by the fund jobs: built-in Spark expressions, except the Arrow-batched NFKC step of ``normalize_text``."""

from fundlens.functions.dates import (add_days, calendar_date, clamp_date, compare_dates,
                                      epoch_micros, from_epoch_micros, months_before, truncate_time)
from fundlens.functions.latest import latest_of, unpack_date, unpack_time, unpack_value
from fundlens.functions.numeric import guarded_return, to_double
from fundlens.functions.text import decimal_text, normalize_text, pair_line, plain_integer_text

__all__ = [
    "add_days", "calendar_date", "clamp_date", "compare_dates", "epoch_micros", "from_epoch_micros",
    "months_before", "truncate_time", "latest_of", "unpack_date", "unpack_time", "unpack_value", "guarded_return",
    "to_double", "decimal_text", "normalize_text", "pair_line", "plain_integer_text",
]
