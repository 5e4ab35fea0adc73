"""Reporting datasets: fact tables partitioned by month or quarter and refreshed incrementally by partition."""
