"""Reports on trips and deliveries. Ties are always broken, so results are deterministic."""
