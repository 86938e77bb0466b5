"""Streaming jobs that read tables from a data directory and write their results to ``out_dir``.

A job processes all available data and returns its result table. When rerun with the same ``out_dir``,
it resumes from its checkpoint without losing or duplicating rows. With ``TriggerConfig(every=...)`` it
runs until stopped instead. No job uses a watermark, since arbitrarily late rows still affect the result.
"""
