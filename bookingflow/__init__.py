"""bookingflow: Spark jobs that take a tour-operator partner's monthly CSV deliveries
from the landing zone through bronze, silver and gold tables, plus the quality reports
and analytics built on them.

Every operator is a function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst plans and optimises the whole job.
"""

__version__ = "0.1.0"
