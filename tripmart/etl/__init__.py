"""ETL pipeline that builds a star schema from raw CSV files and registers it in the catalog."""
