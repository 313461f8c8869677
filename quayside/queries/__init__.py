"""Predefined jobs and reports. Each takes a SparkSession and the input table folder and returns a DataFrame.

Jobs that write tables use a temporary warehouse; use `quayside.plans` to store them permanently. The `sql`
package contains equivalent DuckDB queries, which the tests use as a reference for the Spark results.
"""
