"""Structured Streaming jobs: live counters, live alarms and streaming capture.

Streams are replayed files read with a file source.  Event-time windows
close as the watermark passes them; a stream may carry *heartbeat* rows
(``heartbeat = true``) that advance event time without being counted, which
is how a producer signals that time has moved on when no event arrives, and
how a finite replay closes its last window.
"""
