"""Load, profile, split, model and monitor user-item ratings on Apache Spark."""
