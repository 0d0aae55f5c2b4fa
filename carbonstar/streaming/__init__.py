"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Facts can arrive months late and must still be counted, so state cannot be expired by a watermark.
The jobs therefore keep state in tables on shared storage rather than on executors, and merge each
micro-batch into it with the same skew-safe operators as the batch reports. The final result does
not depend on arrival order, batch boundaries or restarts.

Each job provides a class for running on a live feed and a ``stream_*`` function for backfilling
from a stored table.
"""
