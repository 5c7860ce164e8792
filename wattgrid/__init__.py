"""wattgrid: Spark-native processing of hourly household electricity metering data.

The package turns raw meter exchange files into reconciled, gap-free hourly series,
selects household cohorts from contract metadata, screens out meters with runs of zero
consumption and builds analysis-ready feature and audit tables.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so Catalyst plans
and distributes the work; the jobs in :mod:`wattgrid.plans` wire them to table folders.
"""

__version__ = "0.1.0"
