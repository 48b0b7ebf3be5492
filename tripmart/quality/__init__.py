"""Data quality: rules, scored checks, profiling, quarantine and star schema integrity."""
