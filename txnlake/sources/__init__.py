"""Readers and writers: the raw table, transaction files and the message topic."""
