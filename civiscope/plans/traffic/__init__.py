"""Traffic-signal jobs: junction statistics and their link to air quality."""
