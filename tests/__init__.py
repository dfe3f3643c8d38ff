"""Tests for the cropledger library."""
