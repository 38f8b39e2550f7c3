"""Deterministic, hash-based random values that are stable across retries and repartitioning."""

from collections.abc import Sequence

from hearthlift.functions.expressions import double, text


def uniform(columns: Sequence[str], seed: int, salt: str) -> str:
    """Generate a uniform value in [0, 1) by hashing the given columns.

    Different salts produce independent values, so one seed can be reused across a campaign.
    """
    hash_expr = f"xxhash64({int(seed)}L, {text(salt)}, {', '.join(columns)})"
    return f"(shiftrightunsigned({hash_expr}, 11) / {double(2**53)})"


def uniform_choice(
    num_choices: int, columns: Sequence[str], seed: int, salt: str
) -> str:
    """Generate a uniform integer from 0 to ``num_choices - 1`` by hashing the given columns."""
    return f"int(floor({uniform(columns, seed, salt)} * {int(num_choices)}))"
