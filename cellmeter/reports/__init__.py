"""Read-only reports on traffic, quotas, antennas and feed data quality."""
