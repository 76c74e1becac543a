"""Find recurring assemblies in 3D building models with Spark, and publish them as lists."""

from boxmine.rules import MatchRule

__all__ = ["MatchRule"]
