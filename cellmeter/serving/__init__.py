"""Serving tables for dashboards and billing, and their storage backends."""
