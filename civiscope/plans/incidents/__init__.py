"""The three incident detectors and their historical replay jobs."""
