"""Column expressions shared by the operators; all are built-in Spark functions."""

from tidewater.functions.actors import actor_type, is_bot
from tidewater.functions.keys import is_blank_key
from tidewater.functions.time import (
    archive_file_name,
    commit_instant,
    day_name,
    event_time,
    hour_start,
)

__all__ = [
    "actor_type",
    "archive_file_name",
    "commit_instant",
    "day_name",
    "event_time",
    "hour_start",
    "is_blank_key",
    "is_bot",
]
