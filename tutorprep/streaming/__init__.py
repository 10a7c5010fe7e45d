"""Structured Streaming versions of the jobs.

No job sets a watermark: whole sessions arrive days late and some event times are off by years, so
any watermark would drop rows. Stateful jobs keep one state row per result row.
"""
