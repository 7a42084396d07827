"""carestat: hospital admission analytics on Apache Spark.

The package cleans raw patient and admission records, answers the business
questions asked of them (revenue, workload, diagnoses, readmissions), builds
the aggregates behind charts and dashboards, exports a flat table for BI
tools, and trains, compares and applies thirty-day readmission classifiers.

Everything is expressed with DataFrames, Spark SQL and MLlib so that Catalyst
plans the work and it scales out with the cluster.
"""

__version__ = "0.1.0"
