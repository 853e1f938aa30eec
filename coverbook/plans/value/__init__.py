"""Customer value: the premium that each customer generates over time."""
