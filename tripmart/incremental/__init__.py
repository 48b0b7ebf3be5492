"""Incremental jobs that update stored tables as files, trips and corrections arrive.

All jobs are idempotent and can be safely rerun after an interruption at any point.
Each table supports only one writer at a time.
"""
