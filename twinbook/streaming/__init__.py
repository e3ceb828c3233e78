"""Incremental pickup of newly arrived response files."""

from twinbook.streaming.landing_stream import land_new_responses, stream_raw_responses

__all__ = ["land_new_responses", "stream_raw_responses"]
