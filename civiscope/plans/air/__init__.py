"""Air-quality jobs: advisories, trends and sensor health."""
