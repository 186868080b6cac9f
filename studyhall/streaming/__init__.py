"""Structured Streaming versions of the write path, and tables updated incrementally as events arrive.

Each micro-batch is a single store commit tagged with its batch id, which gives exactly-once results across
restarts. No stream uses a watermark, because events must be processed however late they arrive.
"""
