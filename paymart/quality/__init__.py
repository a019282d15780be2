"""Data profiling, quality checks and audits for every layer. Only the `validate_*` functions fail a job."""
