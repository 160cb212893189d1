"""Tests for the corpus operators. All text, PII and credentials in these tests are synthetic."""
