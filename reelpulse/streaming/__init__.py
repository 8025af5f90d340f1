"""Structured Streaming jobs that incrementally update output tables as rows arrive.

Late rows are never dropped, so there are no watermarks. Daily results are recomputed from a
journal of that day's rows and need no streaming state. Results keyed by video or hour keep one
small state row per key and are upserted.
"""
