"""Input readers and result storage. Paths may be on any file system that Spark supports."""
