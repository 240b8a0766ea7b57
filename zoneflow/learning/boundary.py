"""Trace the boundary of a connected component of grid cells. Runs on executors."""

from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

Corner = tuple[int, int]


def trace_boundary(cells: Iterable[Corner]) -> list[Corner]:
    """Return a single polygon ring that encloses exactly these cells under the even-odd rule.

    Holes, and parts that touch only at a corner, are connected to the main ring by bridge edges
    that are traversed in both directions and so enclose no area.
    """
    main_ring, *other_rings = _trace_boundary_rings(cells)
    anchor = main_ring[0]
    for ring in other_rings:
        bridge_corner = (ring[0][0], anchor[1])
        main_ring += [anchor, bridge_corner, *ring, ring[0], bridge_corner]
    return main_ring


def _trace_boundary_rings(cells: Iterable[Corner]) -> list[list[Corner]]:
    edges = {
        edge
        for x, y in cells
        for edge in pairwise([(x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1), (x, y)])
    }
    successors = defaultdict(list)
    for start, end in sorted(edges):
        if (end, start) not in edges:
            successors[start].append(end)
    rings = []
    for start in sorted(successors, reverse=True):
        while successors[start]:
            ring = [start]
            while (corner := successors[ring[-1]].pop()) != start:
                ring.append(corner)
            vertex_triples = zip([ring[-1], *ring], ring, [*ring[1:], start])
            rings.append(
                [
                    vertex
                    for prev, vertex, nxt in vertex_triples
                    if prev[0] != nxt[0] and prev[1] != nxt[1]
                ]
            )
    return rings
