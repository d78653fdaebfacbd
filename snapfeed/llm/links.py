"""Connected groups from links that are found piecewise, without listing all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfeed.operators.people import connected_components


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links (a[i], b[i]) reduced to one link from every node to the smallest of its group.

    A group of n nodes keeps n - 1 links, however many pairs were linked.
    """
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def components(links: DataFrame) -> DataFrame:
    """Groups of the nodes that links (node, other) join, in any number of steps.

    Output: node, label (the smallest node of its group). Nodes without a link
    are absent.
    """
    pairs = links.select(F.explode(F.array("node", "other")).alias("node"), F.col("other").alias("key"))
    return connected_components(pairs)
