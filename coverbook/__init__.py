"""Analytics for an insurer's book of customers, policies, claims and premium instalments."""

__version__ = "0.1.0"
