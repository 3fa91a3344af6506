"""touchline: lead attribution and CRM reconciliation as Spark DataFrame jobs.

Web-analytics report rows become identified leads (a phone number found in a
tracking parameter), each credited to a campaign, reduced to the first touch
per mobile and two-month bucket, labelled with CRM status and two optional
customer attributes, measured with conversion KPIs, and upserted into
partitioned Parquet tables with a report of what changed.

Every step is a lazy ``DataFrame -> DataFrame`` transformation built from
Spark's own functions, so Catalyst sees one plan per job.
"""

__version__ = "0.1.0"
