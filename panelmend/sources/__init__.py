"""Table readers and writers. Locations can be paths or URIs on any Hadoop-compatible file system."""
