"""Structured Streaming versions of the tick, order and loader jobs.

Each ``*_stream`` function turns streaming DataFrames into a streaming
result; each ``run_*`` function starts it with a checkpoint and a sink and,
for replayed input, runs until the available input is processed.  Restarting
a run with the same checkpoint continues where it stopped.
"""
