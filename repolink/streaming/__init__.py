"""Streaming jobs that incrementally update result tables from files in a landing directory."""
