"""Readers and writers: stored tables, landed CSV feeds, files and catalog tables."""
