"""Business analytics on Silver and Gold tables. ``sales`` always refers to valid sales."""
