"""Suffix arrays in linear time by grouping suffixes on their longest Lyndon prefix."""

from __future__ import annotations

from collections import defaultdict


def suffix_array(text: bytes) -> list[int]:
    """Start of every suffix of `text`, in the order of the suffixes.

    Suffixes start grouped by first byte. Groups are taken from the highest down.
    For each member the nearest earlier suffix of a group not yet taken is looked
    up; the more members point at such a suffix, the higher it moves within its own
    group, which thereby splits. At the end a group holds the suffixes with the same
    longest Lyndon prefix, and one pass from the smallest suffix up, along the same
    pointers, fills in the order inside the groups.
    """
    size = len(text)
    group = list(text)
    members: dict[int, list[int]] = defaultdict(list)
    for place, byte in enumerate(text):
        members[byte].append(place)
    present = sorted(members)
    lower = dict(zip(present[1:], present, strict=False))
    higher = dict(zip(present, present[1:], strict=False))
    fresh = 256

    taken = bytearray(size + 1)
    previous = [-1] * size
    pointed = [0] * (size + 1)
    order = []
    now = present[-1] if present else None
    while now is not None:
        own = [place for place in members.pop(now) if group[place] == now]
        own.sort()
        order.append((now, len(own)))
        targets = []
        for place in own:
            taken[place] = 1
            before = place - 1
            while before >= 0 and taken[before]:
                before = previous[before]
            previous[place] = before
            if before >= 0:
                if not pointed[before]:
                    targets.append(before)
                pointed[before] += 1
        if targets:
            moving: dict[tuple[int, int], list[int]] = defaultdict(list)
            for place in targets:
                moving[pointed[place], group[place]].append(place)
                pointed[place] = 0
            # Each new group goes right above its old one, so those pointed at most must go first.
            for (_, old), places in sorted(moving.items(), reverse=True) if len(moving) > 1 else moving.items():
                for place in places:
                    group[place] = fresh
                members[fresh] = places
                above = higher.get(old)
                lower[fresh], higher[old] = old, fresh
                if above is not None:
                    lower[above], higher[fresh] = fresh, above
                fresh += 1
        now = lower.get(now)

    following, first = {}, 0
    for name, count in reversed(order):
        following[name] = first
        first += count
    result = [0] * size
    placed = bytearray(size + 1)
    at = -1
    while at < size:
        place = (result[at] if at >= 0 else size) - 1
        while place >= 0 and not placed[place]:
            placed[place] = 1
            name = group[place]
            spot = following[name]
            result[spot] = place
            following[name] = spot + 1
            place = previous[place]
        at += 1
    return result
