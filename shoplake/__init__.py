"""shoplake: e-commerce order, click and catalog analytics on Spark.

The library lands order events in a partitioned Parquet lake, keeps keyed
tables current, loads customer, product and exchange-rate extracts, and
computes sales rollups, customer and product dimensions, RFM segments, fraud
alerts, dashboard figures and data-quality reports.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions; jobs in
:mod:`shoplake.jobs` wire them to the input tables.
"""

__version__ = "0.1.0"
