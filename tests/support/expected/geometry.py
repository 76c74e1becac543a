import math
from collections import Counter
from itertools import combinations

import numpy as np

from tests.support import plain_geometry as geo
from tests.support.plain_data import connected_components, group_by


def model_boxes(data):
    for model_id, root in data.stored.roots.items():
        for box_no, box in geo.numbered_boxes(root).items():
            yield model_id, box_no, geo.get_field(
                root["ChildNode"][box_no], "Name", "name"
            ), *box


def box_volumes(data):
    for model_id, box_no, _, *box in model_boxes(data):
        yield model_id, box_no, geo.volume([box]), geo.volume([box]) / 1e9


def model_volume(data):
    for model_id, boxes in data.stored.boxes.items():
        yield model_id, len(boxes), geo.volume(boxes), geo.volume(boxes) / 1e9


def model_bounds(data):
    for model_id, boxes in data.stored.boxes.items():
        if boxes:
            yield model_id, *geo.hull(boxes), *geo.edge_lengths(geo.hull(boxes))


def model_net_volume(data):
    for model_id, boxes in data.stored.boxes.items():
        overlaps = [
            overlap for a, b in combinations(boxes, 2) if (overlap := geo.shared(a, b))
        ]
        yield model_id, geo.volume(boxes), geo.union_volume(boxes), len(overlaps), sum(
            overlaps
        )


def component_distances(data):
    for model_id, root in data.stored.roots.items():
        for (i, a), (j, b) in combinations(geo.numbered_boxes(root).items(), 2):
            yield model_id, i, j, math.dist(a[:3], b[:3])


def translate_models(data):
    for move, boxes, offset in _iter_moves(data):
        for box_no, box in boxes.items():
            yield move["move_id"], box_no, move["model_id"], *geo.translate(
                [box], offset
            )[0]


def rotate_models(data):
    def snap_or_truncate(value):
        return round(value) if abs(value - round(value)) <= 1e-6 else int(value)

    for move, boxes, _ in _iter_moves(data):
        if (
            not boxes
            or move["angle_deg"] is None
            or not math.isfinite(move["angle_deg"])
        ):
            continue
        angle = math.radians(math.fmod(move["angle_deg"], 360))
        cos, sin = math.cos(angle), math.sin(angle)
        pivot, bounds = (move["pivot_x"], move["pivot_y"]), geo.hull(boxes.values())
        px, py = (low if value is None else value for value, low in zip(pivot, bounds))
        for box_no, box in boxes.items():
            corners = []
            for x, y, z in (box[:3], box[3:]):
                u, v = x - px, y - py
                corners += [
                    px + snap_or_truncate(u * cos - v * sin),
                    py + snap_or_truncate(v * cos + u * sin),
                    z,
                ]
            yield move["move_id"], box_no, move["model_id"], *geo.normalize_corners(
                corners
            )


def hash_keys(data):
    for model_id, root in data.stored.roots.items():
        for component_no, component in enumerate(geo.components(root)):
            name = geo.get_field(component, "Name", "name")
            key = 0
            for byte in np.frombuffer((name or "").encode(), np.int8).tolist():
                key = int(math.fmod(5 * key + byte, 2353639))
            yield model_id, component_no, name, None if name is None else key


def hash_key_collisions(data):
    for key, rows in group_by(hash_keys(data), lambda row: row[3]).items():
        names = {row[2] for row in rows}
        if len(names) > 1:
            yield key, len(names), len(rows), len({row[0] for row in rows}), min(
                names
            ), max(names)


def quantity_takeoff(data):
    key_by_model = data.stored.key
    grains = {
        "key_name": lambda row: (key_by_model[row[0]], row[2]),
        "key": lambda row: (key_by_model[row[0]], None),
        "name": lambda row: (None, row[2]),
        "all": lambda row: (None, None),
    }
    for grain, key_func in grains.items():
        for group_key, rows in group_by(model_boxes(data), key_func).items():
            volume = geo.volume(row[3:] for row in rows)
            yield grain, *group_key, len(rows), len({row[0] for row in rows}), volume


def common_component_sizes(data):
    valid_rows = (
        row for row in model_boxes(data) if row[2] is not None and geo.volume([row[3:]])
    )
    for name, rows in group_by(valid_rows, lambda row: row[2]).items():
        size_counts = Counter(
            (max(x, y), min(x, y), z)
            for x, y, z in (geo.edge_lengths(r[3:]) for r in rows)
        )
        ranked = sorted((-n, size) for size, n in size_counts.items())
        for rank, (neg_count, size) in enumerate(ranked[:5], 1):
            yield name, rank, *size, -neg_count, -neg_count / len(rows)


def recurring_joints(data):
    joints = [
        (
            model_id,
            (
                *geo.edge_lengths(a),
                *geo.edge_lengths(b),
                *(b[axis] - a[axis] for axis in range(3)),
            ),
        )
        for model_id, boxes in data.stored.boxes.items()
        for a, b in combinations(sorted(box for box in boxes if geo.volume([box])), 2)
        if min(geo.overlap_lengths(a, b)) >= 0
    ]
    for pattern, occurrences in group_by(joints, lambda joint: joint[1]).items():
        if len(set(occurrences)) > 1:
            yield *pattern, len(set(occurrences)), len(occurrences)


def frequent_component_kits(data):
    def get_component_sizes(model_id):
        edges = map(geo.edge_lengths, data.stored.boxes[model_id])
        return frozenset((max(x, y), min(x, y), z) for x, y, z in edges if x * y * z)

    ids_by_sizes, closed_itemsets = (
        group_by(data.stored.ids, get_component_sizes),
        set(),
    )
    for sizes in ids_by_sizes:
        closed_itemsets |= {sizes & itemset for itemset in closed_itemsets} | {sizes}
    for kit in closed_itemsets:
        supporting_ids = [
            i for sizes, ids in ids_by_sizes.items() if kit <= sizes for i in ids
        ]
        if len(kit) > 1 and len(supporting_ids) >= 5:
            size_structs = [
                dict(zip(("long_mm", "short_mm", "height_mm"), size))
                for size in sorted(kit)
            ]
            yield size_structs, len(supporting_ids), min(supporting_ids)


def box_overlap_join(data):
    scene = _Scene(data)
    for a in scene.rows:
        for b in scene.touching(a[3:]):
            if a[0] < b[0] and (overlap := geo.shared(a[3:], b[3:])):
                yield a[0], a[1], b[0], b[1], overlap


def move_clash_check(data):
    scene = _Scene(data)

    def summarize_clashes(model_id, boxes):
        clashes = [
            (other[0], overlap)
            for box in boxes
            for other in scene.touching(box)
            if other[0] != model_id and (overlap := geo.shared(box, other[3:]))
        ]
        return len(dict(clashes)), sum(overlap for _, overlap in clashes)

    for move, boxes, offset in _iter_moves(data):
        model_id, moved_boxes = move["model_id"], geo.translate(boxes.values(), offset)
        before = summarize_clashes(model_id, boxes.values())
        after = summarize_clashes(model_id, moved_boxes)
        yield move["move_id"], model_id, *before, *after


def nearest_foreign_component(data):
    scene = _Scene(data)
    for row in scene.rows:
        sq_distances = ((scene.corners[:, :3] - row[3:6]).astype(float) ** 2).sum(
            axis=1
        )
        candidates = [
            (sq_distances[i], *scene.rows[i][:2])
            for i in np.flatnonzero(sq_distances <= 5000**2)
        ]
        nearest = min(
            (other for other in candidates if other[1] != row[0]), default=None
        )
        yield *row[:2], *(
            (*nearest[1:], math.sqrt(nearest[0])) if nearest else (None, None, None)
        )


def connected_structures(data):
    scene = _Scene(data)
    contacts = ((a[0], b[0]) for a in scene.rows for b in scene.touching(a[3:]))
    for members in connected_components(data.stored.ids, contacts):
        volume = sum(geo.volume(data.stored.boxes[i]) for i in members)
        for model_id in members:
            yield model_id, members[0], len(members), volume


class _Scene:
    """Brute-force spatial search over all boxes in the collection."""

    def __init__(self, data):
        self.rows = list(model_boxes(data))
        self.corners = np.array([row[3:] for row in self.rows], order="F").reshape(
            -1, 6
        )

    def touching(self, box):
        intersects = (self.corners[:, :3] <= box[3:]) & (self.corners[:, 3:] >= box[:3])
        return [self.rows[i] for i in np.flatnonzero(intersects.all(axis=1))]


def _iter_moves(data):
    for move in data.table("model_moves"):
        if move["model_id"] in data.stored.roots:
            boxes = geo.numbered_boxes(data.stored.roots[move["model_id"]])
            yield move, boxes, [move[name] or 0 for name in ("dx", "dy", "dz")]
