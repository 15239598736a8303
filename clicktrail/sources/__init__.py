"""Readers and writers: table folders, event files, messages and JSON lines."""
