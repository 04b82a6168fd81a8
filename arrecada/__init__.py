"""Spark-native analytics for portfolios of overdue public debt.

The package turns raw feeds of debt certificates, debtors, debt types,
statuses and recovery scores into a validated star schema and answers
reports, searches and lookups over it.  Every step is a DataFrame plan built
from Spark's own expressions, so the same code runs on a laptop or a cluster.

Layout:
    sources     reading and writing feeds and warehouse tables
    functions   column expressions (dates, money, categories)
    operators   reusable DataFrame operators (keep-first, dense numbering,
                prefix sums, weighted percentile buckets, graph components)
    plans       the warehouse builders and every report, search and audit
    streaming   Structured Streaming versions of the landing and live reports
    jobs        one function per job, taking (spark, feeds_dir)
"""

__all__ = ["jobs"]
