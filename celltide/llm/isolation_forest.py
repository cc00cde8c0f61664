"""Isolation forest (Liu, Ting and Zhou, 2008) trained on inliers only.

Random splits isolate outliers in fewer steps than inliers. Split thresholds are sampled from a
feature's full possible range within a node, not just the range of the node's points. Otherwise a
point far outside the training data would score no higher than a point on its boundary.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Nodes of all trees in flat arrays. A leaf is its own child and stores its path length."""

    roots: np.ndarray
    features: np.ndarray
    cuts: np.ndarray
    children: np.ndarray
    path_lengths: np.ndarray
    depth: int
    usual_length: float

    @classmethod
    def grow(
        cls, points: np.ndarray, trees: int, tree_size: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on a sample of up to ``tree_size`` points. Features must be in [0, 1]."""
        rng = np.random.default_rng(seed)
        sample_size = min(tree_size, len(points))
        max_depth = 2 * max(sample_size - 1, 1).bit_length()
        nodes = []

        def build_subtree(
            node_points: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
        ) -> int:
            if len(node_points) <= 1 or depth == max_depth:
                nodes.append(
                    (
                        0,
                        0.0,
                        (len(nodes),) * 2,
                        depth + _average_path_length(len(node_points)),
                    )
                )
            else:
                feature = rng.integers(points.shape[1])
                threshold = rng.uniform(low[feature], high[feature])
                feature_mask = np.arange(len(low)) == feature
                left_mask = node_points[:, feature] <= threshold
                left = build_subtree(
                    node_points[left_mask],
                    low,
                    np.where(feature_mask, threshold, high),
                    depth + 1,
                )
                right = build_subtree(
                    node_points[~left_mask],
                    np.where(feature_mask, threshold, low),
                    high,
                    depth + 1,
                )
                nodes.append((feature, threshold, (left, right), 0.0))
            return len(nodes) - 1

        bounds = np.zeros(points.shape[1]), np.ones(points.shape[1])
        samples = (rng.choice(points, sample_size, replace=False) for _ in range(trees))
        roots = [build_subtree(sample, *bounds, 0) for sample in samples]
        node_arrays = map(np.array, zip(*nodes, strict=True))
        return cls(
            np.array(roots),
            *node_arrays,
            max_depth,
            max(_average_path_length(sample_size), 1)
        )

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1. A shorter mean path length gives a higher score."""
        row_indices = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for root in self.roots:
            node = np.full(len(points), root)
            for _ in range(self.depth):
                right_mask = points[row_indices, self.features[node]] > self.cuts[node]
                node = self.children[node, right_mask.view(np.int8)]
            total_path_length += self.path_lengths[node]
        return 2 ** -(total_path_length / len(self.roots) / self.usual_length)


def _average_path_length(num_points: int) -> float:
    """Return the expected number of further splits to isolate one of ``num_points`` points."""
    return 2 * sum(1 / n for n in range(2, num_points + 1))
