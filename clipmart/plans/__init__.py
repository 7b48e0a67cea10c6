"""Whole jobs (extraction, mart refresh, daily run, resume, rebuild) and the named query catalogue."""
