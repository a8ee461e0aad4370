"""Training data compression for models that are piecewise linear in the log floor area.

Rows with the same combination of labels form a segment. Each point is encoded as a complex number, with the segment ID
as the real part and the log area as the imaginary part, so NumPy sorts and searches by segment and then by area.
"""

from __future__ import annotations

import numpy as np

# For segments with at most this many distinct areas, finding a model's breakpoints costs more than it saves.
SHORT_SEGMENT_THRESHOLD = 80


class SortedSegments:
    """Rows sorted by point, with prefix sums that give the moments of any contiguous range in constant time.

    ``ends`` holds the first and last point of each segment that is long enough to compress.
    """

    def __init__(self, points: np.ndarray, target: np.ndarray, n: np.ndarray):
        self.target_squares = float(n @ target**2)
        unique_idx = np.flatnonzero(np.diff(points, prepend=-1))
        self._points, n, total = (
            points[unique_idx],
            np.add.reduceat(n, unique_idx),
            np.add.reduceat(n * target, unique_idx),
        )
        self._centred = area = self._points.imag - self._points.imag.sum() / max(
            len(unique_idx), 1
        )
        self._running = np.zeros((5, len(unique_idx) + 1))
        np.cumsum(
            [n, n * area, n * area**2, total, total * area],
            axis=1,
            out=self._running[:, 1:],
        )

        bounds = np.flatnonzero(np.diff(self._points.real, prepend=-1, append=np.inf))
        is_long = np.diff(bounds) > SHORT_SEGMENT_THRESHOLD
        self.ends = self._points[
            np.column_stack([bounds[:-1], bounds[1:] - 1])[is_long].ravel()
        ]
        self._cuts = np.append(np.flatnonzero(~is_long.repeat(np.diff(bounds))), bounds)

    def condensed(
        self, breakpoints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Compress each interval between ``breakpoints`` to at most two rows of segment ID, log area, target and weight.

        The two rows lie within the interval and preserve its weighted sums of 1, area, area squared, target and target
        times area. Where a model is linear, these are sufficient statistics for its gradient and for its squared error
        minus ``target_squares``.
        """
        bounds = np.sort(
            np.append(self._cuts, np.searchsorted(self._points, breakpoints))
        )
        bounds = bounds[np.diff(bounds, prepend=-1) > 0]
        start_points = self._points[bounds[:-1]]
        sums = np.diff(self._running[:, bounds])
        multi_point = np.flatnonzero(np.diff(bounds) > 1)
        n, sum_x, sum_xx, sum_y, sum_xy = sums[:, multi_point]
        min_x = self._centred[bounds[multi_point]]
        width = (
            self._points[bounds[multi_point + 1] - 1] - start_points[multi_point]
        ).imag
        # These limits always hold in exact arithmetic, but rounding error can violate them when areas are very close.
        offset_sum = np.clip(sum_x - min_x * n, width, width * (n - 1))
        distance = np.clip(
            (sum_xx - 2 * min_x * sum_x + min_x**2 * n) / offset_sum,
            offset_sum / (n - 1),
            width,
        )
        second_weight = offset_sum / distance
        second_total = (sum_xy - min_x * sum_y) / distance
        weights = np.append(sums[0], second_weight)
        totals = np.append(sums[3], second_total)
        weights[multi_point] -= second_weight
        totals[multi_point] -= second_total
        points = np.append(start_points, start_points[multi_point] + 1j * distance)
        return points.real.astype(int), points.imag, totals / weights, weights
