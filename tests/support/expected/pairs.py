import math
from collections import Counter

from tests.support import plain_geometry as geo


def align_pairs(data):
    for request, a, b in data.pairs("pair_requests"):
        for turn in geo.ALL_TURNS if a and b else ():
            fixed_bounds = geo.hull(a)
            rotated_bounds = geo.hull(
                geo.translate(geo.turn(geo.shape(b), turn), geo.hull(b)[:3])
            )
            offsets = (
                fixed_bounds[axis] - rotated_bounds[axis + 3] for axis in range(3)
            )
            spans = map(
                sum,
                zip(geo.edge_lengths(fixed_bounds), geo.edge_lengths(rotated_bounds)),
            )
            yield request["request_id"], turn, *offsets, *spans


def placement_grid(data):
    box_pair_counts = {
        row["request_id"]: len(a) * len(b) for row, a, b in data.pairs("pair_requests")
    }
    for request_id, turn, *lengths in align_pairs(data):
        shifts = [
            range(0, span + 1, step) for span, step in zip(lengths[3:], geo.GRID_STEPS)
        ]
        grid_size = math.prod(map(len, shifts))
        max_shifts = (axis[-1] for axis in shifts)
        yield request_id, turn, *map(
            len, shifts
        ), *max_shifts, grid_size, grid_size * box_pair_counts[request_id]


def placement_scores(data):
    for trial, a, b in data.pairs("placement_trials"):
        placement = [trial[name] for name in ("turn", "dx", "dy", "dz")]
        if None not in placement:
            overlap = geo.overlap(a, geo.place(a, b, *placement))
            yield trial["trial_id"], overlap, geo.score(overlap, a, b)


def pair_similarity(data):
    for request, a, b in data.pairs("pair_requests"):
        overlap = geo.best_overlap(a, b)
        yield *request.values(), geo.volume(a), geo.volume(b), overlap, geo.score(
            overlap, a, b
        )


def similar_pairs(data):
    request_counts = Counter(
        (row["id_a"], row["id_b"], a, b) for row, a, b in data.pairs("pair_requests")
    )
    for (id_a, id_b, a, b), n_requests in request_counts.items():
        if id_a != id_b and (overlap := geo.passing_overlap(a, b)):
            reverse_overlap = geo.best_overlap(b, a)
            scores = geo.score(overlap, a, b), geo.score(reverse_overlap, a, b)
            yield id_a, id_b, n_requests, *scores, reverse_overlap >= geo.min_passing_overlap(
                a, b
            )


def best_placements(data):
    for request, a, b in data.pairs("pair_requests"):
        if geo.volume(a) and geo.volume(b):
            best = geo.best_placement(geo.shape(a), geo.shape(b))
            yield request["request_id"], *best, geo.score(best[4], a, b)


def matching_placements(data):
    for request, a, b in data.pairs("pair_requests"):
        for turn in geo.ALL_TURNS if a and b else ():
            for placement in geo.sweep(
                a, b, turn, geo.GRID_STEPS, geo.min_passing_overlap(a, b)
            ).tolist():
                yield request["request_id"], turn, *placement, geo.score(
                    placement[3], a, b
                )


def pair_component_matches(data):
    placements = {row[0]: row[1:5] for row in best_placements(data)}
    for request, a, b in data.pairs("pair_requests"):
        if request["request_id"] not in placements:
            continue
        root_a, root_b = (
            data.stored.roots[request[id_col]] for id_col in ("id_a", "id_b")
        )
        placed_boxes = geo.place(a, b, *placements[request["request_id"]])
        for i, box_a in geo.numbered_boxes(root_a).items():
            overlaps = dict(
                zip(
                    geo.numbered_boxes(root_b),
                    (geo.shared(box_a, box_b) for box_b in placed_boxes),
                )
            )
            j = max(overlaps, key=overlaps.get)
            components = root_a["ChildNode"][i], root_b["ChildNode"][j]
            names = [
                geo.get_field(component, "Name", "name") for component in components
            ]
            same_name = None if None in names else names[0] == names[1]
            match = (j, overlaps[j], same_name) if overlaps[j] else (None, 0, None)
            yield request["request_id"], i, *match


def pair_similarity_gridless(data):
    for request, a, b in data.pairs("pair_requests"):
        gridless = geo.best_overlap(a, b, steps=(1, 1, 1))
        on_grid = geo.best_overlap(a, b)
        missed_by_grid = on_grid < geo.min_passing_overlap(a, b) <= gridless
        yield request["request_id"], gridless, geo.score(gridless, a, b), geo.score(
            on_grid, a, b
        ), missed_by_grid
