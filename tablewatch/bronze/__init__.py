"""The bronze layer: raw snapshots of the source tables, with one directory per date and table."""
