"""Data completeness and integrity checks: quality gates, reconciliation, quality rules and schema drift."""
