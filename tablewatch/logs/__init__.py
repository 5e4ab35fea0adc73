"""Control tables that log copies and validation checks, and the jobs that maintain them."""
