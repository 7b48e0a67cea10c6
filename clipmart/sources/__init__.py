"""Readers and writers: landed responses, the run-partitioned store, and JDBC."""
