"""Single-process reference implementations for verifying the library on small inputs."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

import numpy as np

# Words are separated by a mention, any character other than an ASCII letter, or a URL.
WORD_SEPARATOR = r"(@[A-Za-z0-9]+)|([^A-Za-z])|(\w+://\S+)"


def words(text: str) -> list[str]:
    return re.sub(WORD_SEPARATOR, " ", text.lower(), flags=re.ASCII).split()


def murmur3(word: str, seed: int = 42) -> int:
    """Return the standard 32-bit x86 MurmurHash3 of a word's UTF-8 bytes."""

    def rotate_left(value: int, bits: int) -> int:
        return (value % 2**32 << bits | value % 2**32 >> 32 - bits) % 2**32

    data, state = word.encode(), seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15)
            * 0x1B873593
            % 2**32
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state


def build_adjacency(edges: Iterable[tuple]) -> dict[str, set[str]]:
    neighbours = defaultdict(set)
    for source, target, *_ in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    return neighbours


def components(edges: Iterable[tuple]) -> dict[str, frozenset[str]]:
    """Map each vertex to its connected component."""
    neighbours = build_adjacency(edges)
    component_by_vertex = {}
    for start in neighbours:
        if start not in component_by_vertex:
            visited = frontier = {start}
            while frontier:
                frontier = (
                    set().union(*(neighbours[vertex] for vertex in frontier)) - visited
                )
                visited = visited | frontier
            component_by_vertex |= dict.fromkeys(visited, frozenset(visited))
    return component_by_vertex


def core_numbers(edges: Iterable[tuple]) -> list[tuple[str, int, int]]:
    """Return (vertex, degree, core number) for each vertex, using k-core peeling."""
    neighbours = build_adjacency(edges)
    degrees = {vertex: len(adjacent) for vertex, adjacent in neighbours.items()}
    peeled, core_number = [], 0
    while neighbours:
        core_number = max(core_number, min(map(len, neighbours.values())))
        for vertex in [
            vertex
            for vertex, adjacent in neighbours.items()
            if len(adjacent) <= core_number
        ]:
            peeled.append((vertex, degrees[vertex], core_number))
            for neighbour in neighbours.pop(vertex):
                neighbours[neighbour].remove(vertex)
    return sorted(peeled)


def pagerank(edges: list[tuple[str, str, int]], steps: int) -> dict[str, float]:
    vertices = sorted(build_adjacency(edges))
    weights = np.zeros((len(vertices), len(vertices)))
    for source, target, weight in edges:
        weights[vertices.index(source), vertices.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(len(vertices), 1 / len(vertices))
    for _ in range(steps):
        scores = 0.15 / len(vertices) + 0.85 * (scores / weights.sum(axis=1)) @ weights
    return dict(zip(vertices, scores))


def modularity(
    edges: list[tuple[str, str, int]], community: Mapping[str, str]
) -> float:
    strengths = Counter()
    for source, target, weight in edges:
        strengths[community[source]] += weight
        strengths[community[target]] += weight
    internal = sum(
        2 * weight
        for source, target, weight in edges
        if community[source] == community[target]
    )
    return internal / strengths.total() - sum(
        (strength / strengths.total()) ** 2 for strength in strengths.values()
    )


def cosine_similarities(
    entries: list[tuple[str, str, int]],
) -> tuple[dict[str, int], np.ndarray]:
    """Return item indices and the cosine similarity matrix (zero diagonal) for (item, feature, weight) entries."""
    items, features, weights = map(np.array, zip(*entries))
    names, rows = np.unique(items, return_inverse=True)
    columns = np.unique(features, return_inverse=True)[1]
    matrix = np.zeros((len(names), columns.max() + 1))
    matrix[rows, columns] = weights / np.sqrt(np.bincount(rows, weights**2))[rows]
    similarities = matrix @ matrix.T
    np.fill_diagonal(similarities, 0)
    return {name: index for index, name in enumerate(names)}, similarities


def area_under_curve(scored: list[tuple[bool, float]]) -> float:
    """Return the ROC AUC: the probability that a positive example scores higher than a negative one."""
    positives, negatives = (
        np.array([score for label, score in scored if label is target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2
