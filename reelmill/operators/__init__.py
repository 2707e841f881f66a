"""Domain-agnostic, skew-resistant DataFrame operators. None of them sends an entire group to a single task."""
