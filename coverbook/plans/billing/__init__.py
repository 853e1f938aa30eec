"""Billing: instalments, arrears and the policies about to lapse."""
