"""Smart-meter jobs: ward summaries, late data, billing and supply quality."""
