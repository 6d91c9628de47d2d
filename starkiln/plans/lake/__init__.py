"""Trip data lake: raw deliveries (bronze), cleaned trips (silver) and the star schema (gold)."""
