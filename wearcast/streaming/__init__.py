"""Tables updated incrementally by Structured Streaming from readouts, scores and repair reports.

No watermarks are set, so late data is never dropped and results are independent of arrival order, batch size and
restarts.
"""
