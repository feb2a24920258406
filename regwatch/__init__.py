"""regwatch: expiry analytics for registers of controlled documents, on Spark.

A register lists a unit's controlled documents (procedures, policies, work
instructions) with an owning division, an effective date and a review date on
which the document expires unless it is revised. Units publish their register as
CSV snapshots or spreadsheet forms. This package cleans those uploads, keeps each
unit's current register, and computes the compliance reports built on them:
headline figures, per-division and per-category summaries, expiry alerts and
calendars, snapshot-to-snapshot changes and yearly trends.

Every operator is a plain function from DataFrame(s) to a DataFrame, so reports
compose with ``DataFrame.transform`` and run as ordinary Spark plans.
"""

__version__ = "0.1.0"
