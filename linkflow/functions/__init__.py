"""Column expressions shared by every operator."""

from linkflow.functions.columns import (
    is_finite,
    is_moving,
    ordered_asc,
    time_bucket,
    speed_measures,
)
from linkflow.functions.codec import (
    decode_value,
    decode_messages,
    encode_positions,
    payload_keys,
    is_bad_message,
)

__all__ = [
    "is_finite",
    "is_moving",
    "ordered_asc",
    "time_bucket",
    "speed_measures",
    "decode_value",
    "decode_messages",
    "encode_positions",
    "payload_keys",
    "is_bad_message",
]
