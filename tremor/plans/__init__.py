"""Execution plans for window shapes that the plain operators would make too expensive."""
