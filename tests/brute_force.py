"""Brute-force reference implementations of the analyses that cannot be expressed in SQL."""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable

import numpy as np

from tests.support import run_sql
from wayfold.plans.common_sql import FIXES_CTES


def table(data_dir: str, query: str) -> list[dict]:
    """Run a query against the ``fixes``, ``trip_fixes`` and ``trips`` CTEs and return its rows."""
    return run_sql(data_dir, f"WITH {FIXES_CTES} {query}").to_pylist()


def group_rows_by(rows: Iterable, key: Callable) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def at(fix: dict) -> tuple[float, float]:
    return fix["latitude"], fix["longitude"]


def metres(one: tuple, other: tuple) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*one, *other))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(min(1, math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term)))
    )


def detect_stays(data_dir: str) -> list[tuple]:
    stays = []
    fixes = table(data_dir, "FROM fixes ORDER BY ts")
    for day_fixes in group_rows_by(
        fixes, lambda fix: (fix["user_id"], fix["local_date"])
    ).values():
        start = 0
        while start < len(day_fixes):
            anchor, stop = day_fixes[start], start + 1
            while (
                stop < len(day_fixes) and metres(at(anchor), at(day_fixes[stop])) <= 200
            ):
                stop += 1
            time_range = anchor["ts"], day_fixes[stop - 1]["ts"]
            if (time_range[1] - time_range[0]).total_seconds() >= 1200:
                stays.append(
                    (anchor["user_id"], *time_range, *at(anchor), stop - start)
                )
                start = stop
            else:
                start += 1
    return stays


def _distance_to_segment(point: tuple, start: tuple, end: tuple) -> float:
    dx, dy = end[0] - start[0], end[1] - start[1]
    fraction = ((point[0] - start[0]) * dx + (point[1] - start[1]) * dy) / (
        dx * dx + dy * dy or 1
    )
    fraction = min(max(fraction, 0), 1)
    return math.dist(point, (start[0] + fraction * dx, start[1] + fraction * dy))


def _douglas_peucker(points: list[tuple], first: int, last: int) -> list[int]:
    distances = {
        i: _distance_to_segment(points[i], points[first], points[last])
        for i in range(first + 1, last)
    }
    max_distance = max(distances.values(), default=0)
    if max_distance <= 25:
        return []
    split = min(
        i for i, distance in distances.items() if distance >= max_distance - 1e-6
    )
    return [
        *_douglas_peucker(points, first, split),
        split,
        *_douglas_peucker(points, split, last),
    ]


def simplify_trips(data_dir: str) -> list[tuple]:
    simplified = []
    fixes = table(data_dir, "FROM trip_fixes ORDER BY ts")
    for trip in group_rows_by(fixes, lambda fix: (fix["user_id"], fix["run"])).values():
        lat0, lon0 = at(trip[0])
        lon_scale = math.cos(math.radians(lat0))
        projected = [
            (
                111_195 * math.remainder(lon - lon0, 360) * lon_scale,
                111_195 * (lat - lat0),
            )
            for lat, lon in map(at, trip)
        ]
        for fix in (
            trip[i] for i in (0, *_douglas_peucker(projected, 0, len(trip) - 1), -1)
        ):
            simplified.append((fix["user_id"], fix["ts"], trip[0]["ts"], *at(fix)))
    return simplified


def components(nodes: Iterable, neighbours: Callable) -> list[set]:
    """Return the connected components, ordered by their smallest node."""
    result, visited = [], set()
    for node in sorted(nodes):
        if node not in visited:
            members, frontier = set(), {node}
            while frontier:
                members |= frontier
                frontier = {
                    dst for src in frontier for dst in neighbours(src)
                } - members
            visited |= members
            result.append(members)
    return result


def dbscan(
    positions: dict[tuple, tuple], radius_m: float, min_points: int
) -> list[tuple]:
    neighbours = {
        key: {
            other
            for other in positions
            if metres(positions[key], positions[other]) <= radius_m
        }
        for key in positions
    }
    core = {key for key in positions if len(neighbours[key]) >= min_points}
    clusters = enumerate(components(core, lambda key: neighbours[key] & core), start=1)
    labels = {
        member: cluster_no for cluster_no, members in clusters for member in members
    }
    return [
        (
            *key,
            key in core,
            min((labels[other] for other in neighbours[key] & core), default=None),
        )
        for key in positions
    ]


def page_rank(edges: dict[tuple, int], damping: float = 0.85) -> dict[Hashable, tuple]:
    """Compute each node's ``n_in``, ``n_out`` and PageRank using a dense transition matrix."""
    nodes = sorted({node for edge in edges for node in edge})
    weights = np.array([[edges.get((src, dst), 0) for dst in nodes] for src in nodes])
    n_in = weights.sum(axis=0)
    n_out = weights.sum(axis=1)
    transition = np.where(
        n_out[:, None] > 0, weights / np.maximum(n_out, 1)[:, None], 1 / len(nodes)
    )
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    scores = np.linalg.solve(np.eye(len(nodes)) - damping * transition.T, teleport)
    return dict(zip(nodes, zip(n_in.tolist(), n_out.tolist(), scores.tolist())))
