"""raidlake: batch and streaming analytics over raid combat logs on Spark.

A report is one uploaded combat log; a party is eight spots (1-2 tank, 3-4 healer,
5-8 damage). The library lands member rosters and per-character performance records
into a date-partitioned lake, turns each day's roster into one line-up per report,
and joins line-ups with exact performance totals in a daily metric table that can be
rerun or backfilled without duplicates. Around that daily job sit analytics,
data-quality checks, approximate estimators, streaming jobs and two small models.

Every operator is a DataFrame-to-DataFrame function built from Spark SQL
expressions; the functions named after a query take ``(spark, folder)`` and read the
tables of that folder.
"""

__all__ = ["session", "schemas"]
