"""finpanel: a Spark-native warehouse of company financials and macro series.

Raw filing facts and macro observations go in; a company-by-quarter
profitability fact with margins, growth and macro context comes out, with
reports, data-quality checks and a SQL-text screen on top.  Every step is a
``DataFrame -> DataFrame`` function built on Spark's own operators, so the
optimizer sees one plan from the Parquet scan to the published table.
"""

__version__ = "0.1.0"
