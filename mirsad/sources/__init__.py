"""Readers and writers for the tables, files and directories used by the jobs."""
