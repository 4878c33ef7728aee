"""Retail basket and customer analytics on Apache Spark.

The package reads grocery order data (a product catalogue, order headers and
order lines), validates it, joins it into one order-line view and runs basket,
customer, product and affinity analyses as lazy DataFrame transformations.

Layout:

* ``sources``   - table schemas, readers and writers, the catalogue CSV parser.
* ``functions`` - column expressions: exact half-up ratios and label builders.
* ``operators`` - reusable distributed building blocks (percent rank over a
  histogram, in-group positions, basket pair counting, frequent itemsets).
* ``plans``     - the analyses themselves, one function per result.
* ``streaming`` - Structured Streaming jobs over arriving order lines.
* ``jobs``      - one ``(spark, data_dir)`` entry point per analysis.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
