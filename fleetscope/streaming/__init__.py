"""Structured Streaming jobs over the scraped sample stream.

A sample is accepted when it arrives at most ``lateness_seconds`` after its own
time (``ingest_ts - ts``); that rule depends only on the row, so the final
result never depends on how the stream is cut into micro-batches.  Stateful
steps use a watermark on ``ts`` of the lateness plus a safety margin, so no
accepted row is ever behind the watermark, while state is still bounded.
Every query writes through a checkpoint, so a stopped job resumes where it
left off without losing or double counting rows.
"""
