"""Tick and message transforms for batch and stream, and restartable sinks."""
