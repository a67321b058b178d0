"""Single-machine reference implementations used to verify the distributed graph algorithms."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def lists_of(edges):
    adjacency = defaultdict(set)
    for user, friend in edges:
        if friend is not None:
            adjacency[user].add(friend)
    return dict(adjacency)


def build_friend_sets(edges):
    adjacency = lists_of(edges)
    friends = {
        user: {
            other
            for other in neighbors
            if other != user and user in adjacency.get(other, ())
        }
        for user, neighbors in adjacency.items()
    }
    return {user: neighbors for user, neighbors in friends.items() if neighbors}


def list_friend_pairs(friends):
    return [(a, b) for a, neighbors in friends.items() for b in neighbors if a < b]


def shortest_chains(friends, source):
    """Return the BFS distance and number of shortest paths to each reachable user."""
    distances = {source: 0}
    path_counts = Counter({source: 1})
    queue = [source]
    for user in queue:
        for neighbor in friends[user]:
            if neighbor not in distances:
                distances[neighbor] = distances[user] + 1
                queue.append(neighbor)
            if distances[neighbor] == distances[user] + 1:
                path_counts[neighbor] += path_counts[user]
    return distances, path_counts


def count_pairs_within_hops(friends, max_hops):
    """Return the number of user pairs within 1, 2, ... ``max_hops`` hops of each other."""
    reachable = {user: 1 << index for index, user in enumerate(friends)}
    counts = []
    for _ in range(max_hops):
        next_reachable = dict(reachable)
        for user, neighbors in friends.items():
            for neighbor in neighbors:
                next_reachable[user] |= reachable[neighbor]
        reachable = next_reachable
        counts.append(sum(bitset.bit_count() - 1 for bitset in reachable.values()) // 2)
    return counts


def betweenness(friends):
    bfs_results = {user: shortest_chains(friends, user) for user in friends}
    scores = dict.fromkeys(friends, 0.0)
    for start, end in combinations(friends, 2):
        (start_dist, start_paths), (end_dist, end_paths) = (
            bfs_results[start],
            bfs_results[end],
        )
        for user in start_dist.keys() - {start, end} if end in start_dist else ():
            if start_dist[user] + end_dist[user] == start_dist[end]:
                scores[user] += start_paths[user] * end_paths[user] / start_paths[end]
    return scores


def brandes_betweenness(friends):
    """Compute betweenness with Brandes' algorithm, for graphs too large to check every triple."""
    scores = dict.fromkeys(friends, 0.0)
    for source in friends:
        (distances, path_counts), dependency = (
            shortest_chains(friends, source),
            Counter(),
        )
        for user in reversed(list(distances)[1:]):
            scores[user] += dependency[user] / 2
            for parent in (
                other for other in friends[user] if distances[other] < distances[user]
            ):
                dependency[parent] += (
                    path_counts[parent] / path_counts[user] * (1 + dependency[user])
                )
    return scores


def core_numbers(friends):
    remaining = {user: set(neighbors) for user, neighbors in friends.items()}
    cores, k = {}, 0
    while remaining:
        user = min(remaining, key=lambda node: len(remaining[node]))
        cores[user] = k = max(k, len(remaining[user]))
        for neighbor in remaining.pop(user):
            remaining[neighbor].remove(user)
    return cores


def truss(friends, min_support):
    graph = {user: set(neighbors) for user, neighbors in friends.items()}
    while to_prune := [
        (a, b)
        for a, b in list_friend_pairs(graph)
        if len(graph[a] & graph[b]) < min_support
    ]:
        for a, b in to_prune:
            graph[a].remove(b)
            graph[b].remove(a)
    return sorted((a, b, len(graph[a] & graph[b])) for a, b in list_friend_pairs(graph))


def pagerank(out_neighbors, base_scores, damping=0.85):
    """Solve the PageRank linear system directly. Dangling nodes distribute rank to all users."""
    index = {user: i for i, user in enumerate(base_scores)}
    transition = np.zeros((len(index), len(index)))
    for user, column in index.items():
        target_rows = [index[neighbor] for neighbor in out_neighbors.get(user) or index]
        transition[target_rows, column] = 1 / len(target_rows)
    solution = np.linalg.solve(
        np.eye(len(index)) - damping * transition, list(base_scores.values())
    )
    return dict(zip(index, solution))
