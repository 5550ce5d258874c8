"""Structured Streaming jobs that incrementally update stored results.

No job uses a watermark, because invoice lines and updates can arrive months late and must still be processed.
Results are independent of arrival order and batch boundaries, except for the adaptive segments, which depend on
both by design.
"""
