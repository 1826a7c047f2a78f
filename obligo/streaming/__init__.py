"""Incremental jobs: streaming cadence and latest-payment tables, snapshot merges."""
