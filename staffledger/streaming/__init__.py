"""Streaming jobs that update warehouse tables with exactly-once semantics across restarts.

Rows may be out of order, duplicated or arbitrarily late, so no job sets a watermark. Each job takes
a streaming DataFrame and returns the started query. With ``every=None`` it processes all available
data and stops; with a trigger interval such as ``"1 minute"`` it keeps running.
"""
