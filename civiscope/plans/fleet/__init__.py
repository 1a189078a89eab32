"""Jobs across all four feeds: device health, clock skew, lookup integrity and retention."""
