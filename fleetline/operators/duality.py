"""Corners of small linear programs that depend on a template alone.

For z >= 0 with M z <= r, every corner sets all but as many numbers to zero as M has
rows, counting what each row has left over.  The matrices that solve for the others
are found once, on the driver, for any r.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np


def corner_matrices(matrix: np.ndarray) -> np.ndarray:
    """Matrices that turn r into the candidates for corners: z, then what each row has left."""
    rows = len(matrix)
    columns = np.hstack([matrix, np.eye(rows)])
    choices = np.array(list(combinations(range(columns.shape[1]), rows)))
    square = columns[:, choices].transpose(1, 0, 2)
    regular = np.abs(np.linalg.det(square)) > 1e-9
    choices = choices[regular]
    out = np.zeros((len(choices), columns.shape[1], rows))
    np.put_along_axis(out, choices[:, :, None], np.linalg.inv(square[regular]), axis=1)
    return out


def corners(matrix: np.ndarray, limits: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Corners z of ``matrix`` z <= ``limits``, z >= 0, that can be greatest for a worth with the given ``signs``.

    The worth of z is the sum of z times some unknown numbers >= 0 times ``signs``.
    """
    found = corner_matrices(matrix) @ limits
    found = np.maximum(found[(found > -1e-9).all(1)][:, : matrix.shape[1]], 0)
    found[found < 1e-9] = 0
    found = found[np.unique(found.round(9), axis=0, return_index=True)[1]]
    worth = found * signs
    beaten = [(np.delete(worth, i, 0) >= w).all(1).any() for i, w in enumerate(worth)]
    return found[~np.array(beaten, bool)]
