"""End-to-end jobs and named queries.

Every query function takes ``(spark, base_dir)``: ``base_dir`` is the folder
holding the source tables.  Jobs that write take their output folder as an
argument; without one they write into a fresh folder under the session's
checkpoint root.
"""
