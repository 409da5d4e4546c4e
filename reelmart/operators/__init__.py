"""Domain-agnostic, skew-resistant DataFrame operators. None needs a whole group in one task."""
