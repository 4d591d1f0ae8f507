"""riskloom: portfolio risk and return analytics as Spark DataFrame jobs.

Landed daily price bars are cleaned, aligned to a common calendar and turned
into returns, risk metrics, correlations and a star schema, all as lazy
DataFrame plans that Spark partitions, shuffles and optimises.
"""

__version__ = "0.1.0"
