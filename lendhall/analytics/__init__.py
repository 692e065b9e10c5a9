"""Loan history analytics."""
