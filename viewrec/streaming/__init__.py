"""Streaming jobs that process log files as they arrive, with exactly-once semantics across restarts.

No job sets a watermark, because rows can arrive weeks late and must still be counted.
"""
