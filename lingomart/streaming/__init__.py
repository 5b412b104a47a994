"""Structured Streaming jobs.

Each job takes a streaming DataFrame and returns a ``DataStreamWriter`` with its checkpoint set.
Start it with a trigger of your choice, or pass it to ``drain`` to process all available data.
"""
