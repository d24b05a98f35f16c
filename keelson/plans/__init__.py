"""Query-level jobs: each function takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is the folder holding the captured raw tables (see
:mod:`keelson.sources.raw`). Jobs that persist data write under the shared
storage root named by the session (see :mod:`keelson.session`).
"""
