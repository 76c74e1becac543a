"""Load a dataset directory into plain Python objects."""

from collections import defaultdict
from functools import cache, cached_property

import numpy as np
import pyarrow.parquet as pq

from tests.support import plain_geometry as geo
from tests.support.plain_documents import parse_message


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def connected_components(nodes, edges):
    """Return the connected components, each as a sorted list of nodes."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            smaller, larger = sorted(
                (component_by_node[a], component_by_node[b]), key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return [
        sorted(members)
        for members in {id(c): c for c in component_by_node.values()}.values()
    ]


def _payload(root, weight):
    return {"ChildNode": root["ChildNode"], "WeightValue": weight}


class ReferenceCollection:
    """Models keyed and sorted by ID, with a dense adjacency matrix of similar models."""

    def __init__(self, roots):
        self.roots = dict(sorted(roots.items()))
        self.ids = list(self.roots)
        self.key = {
            i: geo.get_field(root, "KeyValue") for i, root in self.roots.items()
        }
        self.boxes = {i: geo.boxes(root) for i, root in self.roots.items()}
        self.shape = {i: geo.shape(boxes) for i, boxes in self.boxes.items()}
        self.users = group_by((i for i in self.ids if self.boxes[i]), self.shape.get)
        self.links = cache(self._links)

    def partners(self, threshold=0.8, turns=geo.ALL_TURNS):
        """Return a boolean adjacency matrix where row ``i`` marks the other models similar to ``i``."""
        shape_index = {shape: n for n, shape in enumerate([*self.users, ()])}
        is_similar = np.zeros((len(shape_index), len(shape_index)), bool)
        for (a, b), overlap in self.links(
            0.8 if threshold >= 0.8 else 0.7, turns
        ).items():
            is_similar[shape_index[a], shape_index[b]] = (
                overlap >= geo.min_passing_overlap(a, b, threshold)
            )
        model_shape_indices = [shape_index[self.shape[i]] for i in self.ids]
        return is_similar[np.ix_(model_shape_indices, model_shape_indices)] & ~np.eye(
            len(self.ids), dtype=bool
        )

    def weights(self, adjacency=None):
        adjacency = self.partners() if adjacency is None else adjacency
        return dict(zip(self.ids, adjacency.sum(axis=1).tolist()))

    def recommendations(self, adjacency=None):
        """Return ``(model_id, list_key, weight, payload)`` rows in published list order."""
        return sorted(
            (
                (i, str(self.key[i]), weight, _payload(self.roots[i], weight))
                for i, weight in self.weights(adjacency).items()
                if weight and self.key[i] is not None
            ),
            key=lambda row: (row[1], -row[2], row[0]),
        )

    def _links(self, threshold, turns):
        return {
            (a, b): overlap
            for a in self.users
            for b in self.users
            if (overlap := geo.passing_overlap(a, b, threshold, turns))
        }


class ReferenceDataset:
    """A dataset's tables and the model collections derived from them."""

    def __init__(self, folder):
        self.folder = str(folder)

    def table(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def pairs(self, table_name):
        """Return ``(row, boxes_a, boxes_b)`` for each row where both referenced models exist."""
        boxes = self.stored.boxes
        matched_rows = (
            row
            for row in self.table(table_name)
            if row["id_a"] in boxes and row["id_b"] in boxes
        )
        return [(row, boxes[row["id_a"]], boxes[row["id_b"]]) for row in matched_rows]

    def probe_scores(self, boxes):
        """Return the similarity score of each probe that matches ``boxes``, keyed by probe ID."""
        return {
            probe_id: geo.score(overlap, probe, boxes)
            for probe_id, probe in self.probes.items()
            if (overlap := geo.passing_overlap(probe, boxes))
        }

    @cached_property
    def stored(self):
        return ReferenceCollection(
            {row["_id"]: row["RootNode"] for row in self.table("models")}
        )

    @cached_property
    def messages(self):
        """Parsed feed messages, deduplicated by ``message_id`` and sorted oldest first."""
        deduplicated = {
            row["message_id"]: row for row in self.table("model_feed")
        }.values()
        parsed = [
            row | dict(zip(("status", "model_id", "root"), parse_message(row["body"])))
            for row in deduplicated
        ]
        return sorted(parsed, key=lambda row: (row["sent_at"], row["message_id"]))

    @cached_property
    def accepted(self):
        return [message for message in self.messages if message["status"] == "accepted"]

    @cached_property
    def winners(self):
        return {message["model_id"]: message for message in self.accepted}

    @cached_property
    def fed(self):
        return ReferenceCollection(
            {i: message["root"] for i, message in self.winners.items()}
        )

    @cached_property
    def merged(self):
        return ReferenceCollection(self.stored.roots | self.fed.roots)

    @cached_property
    def probes(self):
        return {
            row["probe_id"]: geo.boxes(row["RootNode"])
            for row in self.table("probe_models")
        }
