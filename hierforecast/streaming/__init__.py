"""Incremental merging of the sales feed."""

from hierforecast.streaming.feed_log import FeedLog
from hierforecast.streaming.feed_state import run_feed_stream

__all__ = ["FeedLog", "run_feed_stream"]
