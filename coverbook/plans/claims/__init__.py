"""Claim trend, severity and settlement reports."""
