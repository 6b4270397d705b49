"""Default dates for the queries."""

from datetime import date

# A fixed Monday, so that query results are reproducible. Scheduled runs pass their own date;
# the CLI passes the current date.
RUN_DATE = date(2025, 11, 3)

# The week-ending Sunday of the first week in the weekly marts.
FIRST_WEEK = date(2021, 9, 5)
