"""Structured Streaming jobs that incrementally update stored tables as sales files arrive."""

from tillbook.streaming.amended import stream_amended_totals
from tillbook.streaming.arrivals import stream_deduplicated_sales, stream_trailing_sales
from tillbook.streaming.weekly import (
    stream_consumption_documents,
    stream_week_close,
    stream_weekly_totals,
)

__all__ = [
    "stream_amended_totals",
    "stream_consumption_documents",
    "stream_deduplicated_sales",
    "stream_trailing_sales",
    "stream_week_close",
    "stream_weekly_totals",
]
