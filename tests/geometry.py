"""Brute-force NumPy geometry helpers for verifying results."""

import numpy as np


def pairwise_distances_miles(points, other_points) -> np.ndarray:
    """Return the great-circle distance matrix between ``points`` (rows) and ``other_points`` (columns)."""
    lat, lon = np.radians(np.asarray(points, dtype=float)).T[:, :, None]
    other_lat, other_lon = np.radians(np.asarray(other_points, dtype=float)).T[
        :, None, :
    ]
    haversine = (
        np.sin((lat - other_lat) / 2) ** 2
        + np.cos(lat) * np.cos(other_lat) * np.sin((lon - other_lon) / 2) ** 2
    )
    return 2 * 3958.7613 * np.arcsin(np.sqrt(np.clip(haversine, 0, 1)))


def best_kmeans_cost(vectors: np.ndarray, k: int, n_init: int = 60) -> float:
    """Return the lowest k-means cost over ``n_init`` random initialisations."""
    rng = np.random.default_rng(1)
    vectors = vectors - vectors.mean(axis=0)
    distinct = np.unique(vectors, axis=0)
    squared_norms = (vectors**2).sum(axis=1, keepdims=True)
    best_cost = np.inf
    for _ in range(n_init):
        centroids = distinct[
            rng.choice(len(distinct), min(k, len(distinct)), replace=False)
        ]
        for _ in range(25):
            squared_distances = (
                squared_norms - 2 * vectors @ centroids.T + (centroids**2).sum(axis=1)
            )
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        best_cost = min(best_cost, squared_distances.min(axis=1).sum())
    return best_cost
