"""SQL expressions for searching sorted arrays."""


def count_at_most(array: str, value: str) -> str:
    """Count the elements <= ``value`` in the ascending ``array`` using binary search."""
    bit_positions = f"sequence(int(log2(array_size({array}) + 1)), 0, -1)"
    candidate_count = "found + shiftleft(1, bit)"
    search_step = (
        f"IF(get({array}, {candidate_count} - 1) <= {value}, {candidate_count}, found)"
    )
    return f"aggregate({bit_positions}, 0, (found, bit) -> {search_step})"
