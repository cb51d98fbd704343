"""Array routines that a task applies to one bounded batch of rows."""
