"""Reports and dashboard datasets. Each takes a DataFrame of trips and returns a DataFrame.

Reports read trips directly instead of the star schema: a columnar scan of three columns is much
cheaper than joining a dimension nearly as large as the fact table. To match the star schema's
results, time-based reports exclude trips with either timestamp missing, and reports grouped by a
code exclude trips where that code is null.
"""
