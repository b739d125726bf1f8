"""Health checks for the feeds, the collectors, their files and the stored features."""
