"""Loss ratio reports: claim costs relative to premium."""
