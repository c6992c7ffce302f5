"""Default parameters for the named queries, fixed so that results are reproducible."""

from datetime import datetime

RUN_TIME = datetime(2028, 2, 1)
"""The time written to audit columns."""

CUTOFF = datetime(2027, 1, 1)
"""The load time cutoff for queries that compare the warehouse before and after further loads."""
