"""Identity resolution: find accounts that belong to the same person."""
