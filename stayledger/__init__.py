"""Booking reconciliation and revenue analytics for a short-term-rental manager, as Spark jobs.

Subpackages: `sources` (readers and loaders), `functions` (cell parsing and money rules),
`operators` (reusable relational building blocks), `plans` (views, reports, enrichment,
deduplication, imports and end-to-end jobs) and `streaming` (the PMS feed).
"""

__version__ = "0.1.0"
