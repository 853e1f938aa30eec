"""Statistical models for the insurance book. Duplicate rows are counted once.

Predictive models train on rows before a cutoff date and score rows on or after it. Their output
includes the actual outcome, so it also serves as a holdout test set.
"""
