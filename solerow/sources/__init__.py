"""Read inputs and publish outputs on any Hadoop-compatible file system."""
