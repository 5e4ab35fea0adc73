"""Sync warehouse tables with their sources: full loads, watermark-based incremental loads and versioned history."""
