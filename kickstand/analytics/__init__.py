"""Session, ride and rider analytics, implemented as functions over an events DataFrame."""
