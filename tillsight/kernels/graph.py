"""The final step of connected components, run once the graph has been contracted to a small size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map edges `(a, b)` to `(node, component)`, labeling each component by its smallest node."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    nodes = pa.chunked_array(edges["a"].chunks + edges["b"].chunks).unique().sort()
    a, b = (
        pc.index_in(edges[endpoint], value_set=nodes).to_numpy()
        for endpoint in ("a", "b")
    )
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes.take(root)})
