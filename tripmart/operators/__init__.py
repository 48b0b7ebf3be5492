"""Generic distributed operators that are independent of the trip schema."""
