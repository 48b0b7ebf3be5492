"""Spark SQL scripts for a registered star schema, run by ``tripmart.etl.sql_scripts``."""
