"""Data quality: auditing and cleansing of bad data that would distort the reports."""
