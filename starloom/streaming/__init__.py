"""Structured Streaming jobs over the landing area: delivered CSV lines as they arrive.

Every query reads a stream with the landing schema (``delivery_id, file_name, line_number, line,
arrived_at``), keeps its progress and state in a checkpoint folder and writes to sinks that make
replayed micro-batches harmless, so a stopped query restarted on the same checkpoint neither loses
nor repeats a line.
"""
