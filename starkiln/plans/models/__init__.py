"""Models built from cleaned trips: tariffs, durations, demand and the zone network."""
