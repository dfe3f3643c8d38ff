"""Audits, analyses and models built on the upload ledger and fact tables."""
