"""Whole jobs composed from operators; each takes a session and a dataset folder."""
