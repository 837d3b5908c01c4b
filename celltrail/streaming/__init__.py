"""Streaming jobs that incrementally maintain a stored result from a change feed.

Feed rows can arrive weeks late and must still be processed, so no job sets a watermark. Instead, every
result is independent of row order and micro-batch boundaries. A job stores its checkpoint and results
in one folder; restart it with the same folder to resume.
"""
