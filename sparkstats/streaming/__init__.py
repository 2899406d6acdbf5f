"""Structured Streaming versions of the incremental jobs.

Each job reads its table as a stream of arriving files, keeps its state in
the streaming state store with a checkpoint below ``spark.checkpoint.dir``,
and runs with ``trigger(availableNow=True)`` so a call processes whatever has
arrived and stops; a later call resumes from the checkpoint.
"""
