"""Brute-force reference implementations used to verify the distributed graph algorithms."""

from collections import defaultdict
from itertools import combinations
from math import ceil


def group_by_key(pairs):
    """Group `(key, value)` pairs into a dict mapping each key to its set of values."""
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return dict(groups)


def distances_from(start, adjacency):
    distances, frontier = {start: 0}, [start]
    for node in frontier:
        for neighbour in adjacency.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                frontier.append(neighbour)
    return distances


def similar_pairs(sets, min_similarity, min_shared):
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    return [
        pair for pair in overlaps if pair[2] >= min_shared and pair[3] >= min_similarity
    ]


def greedy_cover(sets):
    uncovered, cover = set().union(*sets.values()), []
    while uncovered:
        cover.append(min(sets, key=lambda key: (-len(sets[key] & uncovered), key)))
        uncovered -= sets[cover[-1]]
    return cover


def assert_small_minimal_cover(cover, sets):
    keys_by_element = group_by_key(
        (element, key) for key in cover for element in sets[key]
    )
    assert set(keys_by_element) == set().union(*sets.values())
    assert {min(keys) for keys in keys_by_element.values() if len(keys) == 1} == set(
        cover
    )
    assert len(set(cover)) == len(cover) <= ceil(len(greedy_cover(sets)) * 11 / 10)
