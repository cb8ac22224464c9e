"""Continuous forms of the jobs over files arriving in a folder."""

from recordframe.streaming.file_jobs import (
    start_record_average,
    start_selection,
    start_text_average,
    stream_record_average,
    stream_selection,
    stream_text_average,
)

__all__ = [
    "start_record_average",
    "start_selection",
    "start_text_average",
    "stream_record_average",
    "stream_selection",
    "stream_text_average",
]
