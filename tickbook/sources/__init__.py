"""Readers and writers: bus message logs, uploaded lines, publish outcomes."""
