"""Jobs on monthly taxi trip files and the zone lookup table.

There is no global cleaning step: duplicates, out-of-range dates and implausible values are included
unless a job says otherwise, and each job applies only the filters it needs.
"""
