"""Inner product bounds based on the angles between vectors and a few reference directions.

Two vectors at angles `a` and `b` to a reference form a spherical triangle with it, so their cosine similarity lies in
`cos(a + b) .. cos(a - b)`, that is, `cos a cos b +/- sin a sin b`. The remaining unknown is the angle between their
components orthogonal to the reference. The next reference, orthogonal to the first, bounds that angle in the same way.
The final interval is the sum of `cos a cos b` over the references, plus or minus the product of the residual sines.
"""

import numpy as np

ANGLE_DTYPE = np.float32
EXPLAINED_VARIANCE_RATIO = 0.9
# The rounding error of a stored angle, and of its cosine, is at most 2^-23. This bound also covers float64 arithmetic.
COSINE_ERROR = 2.0**-21


def fit_reference_directions(sample: np.ndarray, max_directions: int) -> np.ndarray:
    """Return the fewest principal axes, up to `max_directions`, that explain most of the normalized sample."""
    _, singular_values, axes = np.linalg.svd(
        _normalize_vectors(sample)[0], full_matrices=False
    )
    cum_variance = np.cumsum(singular_values**2)
    return axes[
        : min(
            max_directions,
            int(
                np.searchsorted(
                    cum_variance, EXPLAINED_VARIANCE_RATIO * cum_variance[-1]
                )
            )
            + 1,
        )
    ]


def angles_and_norms(
    vectors: np.ndarray, references: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's angles to the references and its norm. Zero vectors are orthogonal to every reference."""
    unit_vectors, norms = _normalize_vectors(vectors)
    return (
        np.arccos(np.clip(unit_vectors @ references.T, -1, 1)).astype(ANGLE_DTYPE),
        norms,
    )


def bound_factors(angles: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Return each vector's cosines, residual sine and error margin, scaled by its norm, for use in `score_bounds`."""
    cosines = np.cos(angles.astype(np.float64))
    margin = 3 * COSINE_ERROR * np.sqrt(angles.shape[1])
    sines = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", cosines, cosines), 0) + margin)
    return (
        np.column_stack([cosines, sines, np.full(len(norms), np.sqrt(margin))])
        * norms[:, None]
    )


def score_bounds(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise inner product bounds for two sets of `bound_factors`. The bounds hold despite rounding error."""
    signs = np.append(np.ones(left.shape[1] - 2), [-1, -1])
    return (left * signs) @ right.T, left @ right.T


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors.astype(np.float64), axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms
