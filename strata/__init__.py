"""strata: a layered retail sales analytics engine on Apache Spark.

Raw purchase and invoice-line records land as text (bronze), are typed and
cleaned into purchases, customers, products and lines (silver), and are
published as a sales fact with dimension views and reports (gold).
Every step is a DataFrame plan that Catalyst optimises and Spark runs in
parallel; stored tables are Parquet tables in the session catalog.
"""

__version__ = "0.1.0"
