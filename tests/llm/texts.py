"""Made-up texts for tests."""

import random


def sentence(draw: random.Random, n: int, vocabulary: int = 400) -> str:
    """Made-up words; enough different ones that long runs repeat only on purpose."""
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))
