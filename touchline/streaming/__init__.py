"""Structured Streaming jobs over the live match feeds.

``transforms`` holds the row logic, which works on batch and streaming
DataFrames alike; ``sinks`` starts checkpointed queries whose output
survives restarts without loss or repeats; ``pipelines`` wires feeds,
transforms and sinks into the runnable jobs.
"""
