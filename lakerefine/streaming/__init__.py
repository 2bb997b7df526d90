"""Continuous ingestion with Structured Streaming.

Each job returns an unstarted ``DataStreamWriter`` with its checkpoint location set. Start it with
any trigger, or pass it to :func:`lakerefine.streaming.files.run_available_now`.
"""
