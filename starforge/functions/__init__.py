"""Column expressions: parsing, missing values, time conversions and keys.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from starforge.functions.columns import (
    is_missing,
    nan_to_null,
    parse_int,
    parse_long,
    parse_float,
    round_whole,
    try_cast,
)
from starforge.functions.time import (
    calendar_parts,
    datetime_text,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    epoch_seconds_text,
    sas_date,
    utc_date,
)
from starforge.functions.keys import hash_key

__all__ = [
    "calendar_parts",
    "datetime_text",
    "epoch_ms_to_second",
    "epoch_ms_to_timestamp",
    "epoch_seconds_text",
    "hash_key",
    "is_missing",
    "nan_to_null",
    "parse_float",
    "parse_int",
    "parse_long",
    "round_whole",
    "try_cast",
    "sas_date",
    "utc_date",
]
