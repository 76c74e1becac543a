"""Configuration for model similarity matching."""

from dataclasses import dataclass
from typing import Literal

from boxmine.functions.scores import as_fraction


@dataclass(frozen=True)
class MatchRule:
    """Search parameters and similarity threshold for matching model B against model A.

    Attributes:
        threshold: B matches A if their similarity is strictly greater than this value.
        turns: Rotations of B to try, in multiples of 90 degrees anticlockwise.
        steps: Translation step sizes along x, y and z, in millimetres.
        exclude: ``"self"`` excludes only self-matches; ``"equal_volume"`` excludes
            every model with the same volume, including exact duplicates.
    """

    threshold: float = 0.8
    turns: tuple[int, ...] = (0, 1, 2, 3)
    steps: tuple[int, int, int] = (200, 200, 10)
    exclude: Literal["self", "equal_volume"] = "self"

    def __post_init__(self) -> None:
        as_fraction(self.threshold)
        if not self.turns or sorted(self.turns) != sorted(
            {0, 1, 2, 3} & set(self.turns)
        ):
            raise ValueError(
                f"turns must be distinct numbers from 0 to 3, not {self.turns}"
            )
        if len(self.steps) != 3 or min(self.steps) < 1:
            raise ValueError(f"steps must be three positive lengths, not {self.steps}")
        if self.exclude not in ("self", "equal_volume"):
            raise ValueError(
                f"exclude must be 'self' or 'equal_volume', not {self.exclude!r}"
            )


DEFAULT_RULE = MatchRule()

# For comparison with lists mined with only 0 and 180 degree rotations, excluding exact duplicates.
LEGACY_RULE = MatchRule(turns=(0, 2), exclude="equal_volume")
