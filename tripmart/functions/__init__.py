"""Column expressions shared by all jobs. They compile to built-in Spark functions."""
