"""Suffix arrays in linear time by grouping suffixes with equal Lyndon prefixes."""

from __future__ import annotations


def suffix_array(text: bytes) -> list[int]:
    """Start positions of all suffixes of ``text`` in ascending order.

    First, suffixes are grouped by their first byte and the groups visited
    from the highest down. Each member points to the nearest earlier position
    in a lower group; positions pointed to move up within their group, by how
    many members point there. A group then holds the suffixes that start with
    the same longest Lyndon word. Second, ranks are handed out from the
    lowest suffix up: each one places the position before it, and on along
    the pointers, at the next free place of that position's group.
    """
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    # Position -1 stands before the text: it is in the lowest group and needs no place.
    place, group, size, previous = [0] * n, [0] * n + [-1], [0] * (n + 1), [-1] * n
    start = 0
    for at, i in enumerate(order):
        if text[i] != text[order[start]]:
            start = at
        place[i], group[i] = at, start
        size[start] += 1

    end = n
    while end:
        start = group[order[end - 1]]
        pointed: dict[int, int] = {}
        for i in sorted(order[start:end]) if end - start > 1 else (order[start],):
            j = i - 1
            while group[j] >= start:
                j = previous[j]
            previous[i] = j
            pointed[j] = pointed[j] + 1 if j in pointed else 1
        pointed.pop(-1, None)
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in pointed.items():
            key = group[j], times
            if key in moves:
                moves[key].append(j)
            else:
                moves[key] = [j]
        for old, times in sorted(moves, reverse=True) if len(moves) > 1 else moves:
            moved = moves[old, times]
            tail = old + size[old]
            first = tail - len(moved)
            for j in moved:
                tail -= 1
                other, at = order[tail], place[j]
                order[tail], order[at] = j, other
                place[j], place[other] = tail, at
            size[old] -= len(moved)
            size[first] = len(moved)
            for j in moved:
                group[j] = first
        end = start

    result, free, placed = [n] + [0] * n, list(range(1, n + 1)), bytearray(n) + b"\1"
    for at in range(n + 1):
        j = result[at] - 1
        while not placed[j]:
            own = group[j]
            result[free[own]] = j
            free[own] += 1
            placed[j] = 1
            j = previous[j]
    return result[1:]
