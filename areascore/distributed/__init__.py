"""Utilities for balanced, restartable jobs: size-checked broadcasts, skew-resistant ordering and scratch tables."""
