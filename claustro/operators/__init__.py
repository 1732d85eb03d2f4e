"""DataFrame-to-DataFrame jobs over the stored tables and raw inputs."""
