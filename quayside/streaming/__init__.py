"""Structured Streaming jobs: tables kept current from landed data as it arrives.

Progress lives in checkpoint folders under ``spark.checkpoint.dir``; sinks are either
the exactly-once file sink or keyed tables that note the last micro-batch they hold, so a
batch replayed after a failure changes nothing.
"""
