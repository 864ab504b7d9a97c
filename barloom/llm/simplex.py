"""Lower and upper bounds on the distance between vectors, using their distances to a few pivots.

Based on Connor, Vadicamo and Rabitti, "High-Dimensional Simplexes for Supermetric Search" (2017).
The pivots span a base simplex, and each vector is projected to an apex above that base using its
distances to the pivots. Placing two apexes on the same side of the base gives a lower bound on the
true distance, and placing them on opposite sides gives an upper bound.
"""

from dataclasses import dataclass

import numpy as np

# An ill-conditioned base amplifies rounding errors. This limit keeps them under a tenth of the
# tolerance, which widens the bounds in proportion to both vectors' distances from the first pivot.
_MAX_CONDITION_NUMBER = 500
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Simplex:
    """A base simplex spanned by integer ``pivots``.

    ``corners`` is the lower-triangular coordinate matrix of all pivots except the first.
    """

    pivots: np.ndarray
    corners: np.ndarray

    @classmethod
    def spanning(cls, candidates: np.ndarray, max_pivots: int) -> "Simplex":
        """Build a simplex from the first candidate, greedily adding the one farthest from the base.

        Stops at ``max_pivots``, or earlier if the base would become degenerate or ill-conditioned.
        """
        simplex = cls(candidates[:1], np.empty((0, 0)))
        while len(simplex.pivots) < max_pivots:
            apexes = simplex.apexes(candidates)
            farthest_index = apexes[:, -1].argmax()
            vertices = np.vstack(
                [np.pad(simplex.corners, ((0, 0), (0, 1))), apexes[farthest_index]]
            )
            if (
                apexes[farthest_index, -1] == 0
                or np.linalg.cond(vertices) > _MAX_CONDITION_NUMBER
            ):
                break
            simplex = cls(
                np.vstack([simplex.pivots, candidates[farthest_index]]), vertices
            )
        return simplex

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Project each point to one coordinate per pivot. The last is its height above the base."""
        sq_distances = np.column_stack(
            [squared_distances(points, pivot) for pivot in self.pivots]
        )
        sq_edge_lengths = squared_distances(self.pivots[1:], self.pivots[0])
        # Apply the law of cosines, subtracting in integers to avoid catastrophic cancellation.
        dot_products = (
            (sq_distances[:, :1] - sq_distances[:, 1:]).astype(float) + sq_edge_lengths
        ) / 2
        base_coords = np.linalg.solve(self.corners, dot_products.T).T
        height = np.sqrt(
            np.maximum(sq_distances[:, 0] - np.square(base_coords).sum(axis=1), 0)
        )
        return np.column_stack([base_coords, height])


def distance_bounds(
    apexes: np.ndarray, other_apexes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise lower and upper distance bounds between ``apexes`` and ``other_apexes``."""
    sq_norms = np.square(apexes).sum(axis=1)[:, None]
    other_sq_norms = np.square(other_apexes).sum(axis=1)
    common_term = (
        sq_norms + other_sq_norms - 2 * apexes[:, :-1] @ other_apexes[:, :-1].T
    )
    height_term = 2 * np.outer(apexes[:, -1], other_apexes[:, -1])
    margin = _TOLERANCE * (np.sqrt(sq_norms) + np.sqrt(other_sq_norms))
    lower, upper = (
        np.sqrt(np.maximum(common_term + sign * height_term, 0)) for sign in (-1, 1)
    )
    return lower - margin, upper + margin


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return exact squared distances from integer points to one vector, or to one vector each."""
    diffs = points - others
    return np.einsum("ij,ij->i", diffs, diffs)
