"""bourse: market-data tables and jobs on Spark.

Landed vendor rows (daily bars, adjustment factors, trading calendars, minute
bars, news, financial statements) are read with declared schemas, conformed,
loaded into partitioned Parquet, checked for quality and turned into derived
tables such as adjusted prices and daily stock pools. Every job is a lazy
DataFrame plan; nothing loops over days or stocks on the Spark driver.
"""

__version__ = "0.1.0"
