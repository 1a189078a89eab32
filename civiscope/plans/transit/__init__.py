"""Bus jobs: tracks, geofences, schedules and maps."""
