"""Reusable, skew-resistant DataFrame transformations that never concentrate a hot key in a single task."""
