"""Structured Streaming jobs that incrementally update tables as billing lines arrive.

Lines can arrive months late and must still be counted, so no job uses a watermark. Without one,
Spark's state store would grow unbounded. Each job stores its state in its Parquet table instead,
and each micro-batch processes only the affected partitions.

Each job function returns a `DataStreamWriter`. Pass it to `runner.run_available_now` for scheduled
runs, or set a trigger and start it as a long-running query.
"""
