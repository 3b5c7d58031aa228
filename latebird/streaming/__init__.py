"""Structured Streaming jobs for the live flight report feed and the delivery folder.

Each ``start_...`` function takes a stream and a folder for both its output and its checkpoint, so restarting
with the same folder resumes the query. If ``every`` is set (e.g. ``"5 minutes"``), the query keeps running at
that trigger interval; otherwise it processes the available data and stops. No job sets a watermark, so late
reports are never dropped.
"""
