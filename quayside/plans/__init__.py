"""Preconfigured plans that run jobs against a directory of input tables.

A plan takes a SparkSession and a directory containing ``<name>.parquet`` for each required table
(see ``run.INPUT_SCHEMAS``), writes any output to a new shared directory, and returns its result.
"""
