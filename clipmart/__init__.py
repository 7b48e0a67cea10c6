"""clipmart: a PySpark engine that turns landed video-search responses into a dimensional mart.

Layers, each a set of pure DataFrame functions with I/O only at the edges:

* ``sources``   - readers of the landed response tables, the run-partitioned staging and mart store,
                  and the JDBC connector.
* ``functions`` - column expressions: counter, duration and timestamp parsing, truncation, date parts.
* ``operators`` - discovery (scope, watermark, top hits, subscriber gate), staging (flatten, rejects,
                  one row per run and key), merge primitives (latest/earliest record, anti joins,
                  surrogate keys), mart loaders, integrity checks and reports.
* ``plans``     - whole jobs: extraction to staging, mart refresh, the daily incremental run, resume
                  after a stop, and the catalogue of named queries.
* ``streaming`` - Structured Streaming versions of extraction, load and response de-duplication.
"""

__version__ = "0.1.0"
