"""Customer risk: underwriting score, claims and payment defaults."""
