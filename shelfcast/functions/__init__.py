"""Column-level helpers shared by the operators."""

from shelfcast.functions.numeric import half_even, ratio_or

__all__ = [
    "half_even",
    "ratio_or",
]
