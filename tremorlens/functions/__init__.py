"""Column expressions shared by the jobs: text decoding, tokens, names, times."""

from tremorlens.functions.text import (
    decode_utf8,
    dump_tokens,
    strict_long,
    strip_dump_whitespace,
    title_path_segment,
)
from tremorlens.functions.times import (
    dump_name_parts,
    epoch_ms_to_timestamp,
    hour_stamp,
    hour_stamp_to_timestamp,
    hours_between,
    iso_utc_text,
    timestamp_from_micros,
    utc_timestamp,
)

__all__ = [
    "decode_utf8",
    "dump_tokens",
    "strict_long",
    "strip_dump_whitespace",
    "title_path_segment",
    "dump_name_parts",
    "epoch_ms_to_timestamp",
    "hour_stamp",
    "hour_stamp_to_timestamp",
    "hours_between",
    "iso_utc_text",
    "timestamp_from_micros",
    "utc_timestamp",
]
