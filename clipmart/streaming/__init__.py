"""Structured Streaming jobs: extraction and mart load as runs arrive, hourly hit counts, de-duplication."""
