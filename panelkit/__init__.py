"""panelkit: panel time-series analytics on Spark DataFrames.

The library turns landed economic series (observations of fetches from a
statistics source, their catalog, comparison and study definitions, and rows
read from quarterly workbooks) into curated panels, indexed comparisons,
Box-Jenkins model tables and synthetic-control estimates.  Every operator is a
``DataFrame -> DataFrame`` function, so whole panels of many series are
processed by one Spark job: Spark shuffles by series key and each series is a
small, bounded unit of work.

Layout
------
``sources``    declared schemas and readers for the landed tables
``functions``  column expressions (quarter labels, period arithmetic) and the
               small numerical helpers used inside tasks
``operators``  panel operators: curation, alignment, filling, rebasing,
               windows, correlograms, tests, ARIMA and synthetic control
``plans``      end-to-end jobs composed from the operators
``streaming``  Structured Streaming versions of the curation jobs
``jobs``       one function per published query, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
