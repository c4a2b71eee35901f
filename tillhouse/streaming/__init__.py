"""Structured Streaming jobs that incrementally update tables.

Events can arrive months late and must still be counted, so no job uses a watermark. Stored totals
do not depend on arrival order or batch boundaries, and every sink is idempotent on batch replay.
"""
