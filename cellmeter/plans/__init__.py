"""Batch jobs that modify stored tables: provisioning, hourly reporting and table maintenance."""
