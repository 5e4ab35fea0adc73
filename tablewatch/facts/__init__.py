"""Ledger posting and project hours fact tables, their transformations, and finance reporting summaries."""
