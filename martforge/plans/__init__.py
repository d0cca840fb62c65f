"""Runnable jobs of ``(spark, location)`` over a folder of raw shop tables."""
