"""Tables that are incrementally updated from a stream of landing zone rows.

Corrections arrive months late and no row may be dropped, so no watermark could ever evict state from Spark's
state store. Instead, each micro-batch is merged into stored tables, which hold all the state. Each merge is
committed atomically with the stream's progress, so a restarted stream neither loses nor duplicates rows, and
the result is independent of row order and batch boundaries.
"""
