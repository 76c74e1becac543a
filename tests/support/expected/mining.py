from collections import Counter
from itertools import count

import numpy as np

from tests.support import plain_geometry as geo
from tests.support.plain_data import connected_components, group_by


def shape_catalog(data):
    for shape, ids in data.stored.users.items():
        n_keys = len({data.stored.key[i] for i in ids} - {None})
        yield ids[0], len(ids), n_keys, len(shape), geo.volume(
            shape
        ), *geo.edge_lengths(geo.hull(shape))


def congruent_model_groups(data):
    models = data.stored
    for shape, ids in models.users.items():
        rotations = {geo.shape(geo.turn(shape, turn)) for turn in geo.ALL_TURNS}
        members = [i for rotated in rotations for i in models.users.get(rotated, [])]
        representative = models.shape[min(members)]
        turn = next(
            t for t in geo.ALL_TURNS if geo.shape(geo.turn(representative, t)) == shape
        )
        for model_id in ids:
            yield model_id, ids[0], min(members), len(members), turn


def subassembly_usage(data):
    group_sizes = {
        group_id: size for _, _, group_id, size, _ in congruent_model_groups(data)
    }
    solids = {
        i: {box for box in data.stored.boxes[i] if geo.volume([box])}
        for i in group_sizes
    }

    def count_occurrences(part_boxes, assembly_boxes):
        rotations = (geo.turn(part_boxes, turn) for turn in geo.ALL_TURNS)
        placements = (
            frozenset(
                geo.translate(rotated, np.subtract(target[:3], rotated[0][:3]).tolist())
            )
            for rotated in rotations
            for target in assembly_boxes
            if geo.edge_lengths(target) == geo.edge_lengths(rotated[0])
        )
        return len(
            {placement for placement in placements if placement <= assembly_boxes}
        )

    occurrences = {
        (part, assembly): n
        for part in solids
        for assembly in solids
        if 2 <= len(solids[part]) < len(solids[assembly])
        and (n := count_occurrences(solids[part], solids[assembly]))
    }
    for (part, assembly), n in occurrences.items():
        is_direct = not any(
            (part, via) in occurrences and (via, assembly) in occurrences
            for via in solids
        )
        yield part, assembly, group_sizes[part], group_sizes[assembly], n, is_direct


def candidate_pair_counts(data):
    volumes = {i: geo.volume(boxes) for i, boxes in data.stored.boxes.items()}
    volume_counts = Counter(volumes.values())
    for volume, ids in group_by(volumes, volumes.get).items():
        other_counts = volume_counts - Counter([volume])
        n_candidates = sum(
            n
            for other, n in other_counts.items()
            if 25 * min(volume, other) > 16 * max(volume, other)
        )
        for model_id in ids:
            yield model_id, volume, other_counts.total(), other_counts.total() - other_counts[
                volume
            ], n_candidates


def model_weights(data):
    yield from ((i, weight) for i, weight in data.stored.weights().items() if weight)


def weights_within_key(data):
    models = data.stored
    adjacency = data.stored.partners()
    for key, rows in _rows_by_key(models).items():
        for row in rows:
            yield models.ids[row], key, len(rows) - 1, int(adjacency[row, rows].sum())


def similar_shape_pairs(data):
    ids_by_shape = data.stored.users
    for (a, b), overlap in data.stored.links(0.8, geo.ALL_TURNS).items():
        n_pairs = len(ids_by_shape[a]) * (len(ids_by_shape[b]) - (a == b))
        yield ids_by_shape[a][0], ids_by_shape[b][0], overlap, geo.score(
            overlap, a, b
        ), n_pairs


def nearest_shapes(data):
    ids_by_shape = data.stored.users
    links = data.stored.links(0.7, geo.ALL_TURNS)
    for a, ids in ids_by_shape.items():
        overlaps = {b: links[a, b] for b in ids_by_shape if a != b and (a, b) in links}
        yield from (
            (ids[0], *row) for row in _best_matches(a, overlaps, ids_by_shape, 5)
        )


def threshold_sweep(data):
    models = data.stored
    for percent in range(70, 100, 5):
        weights = models.weights(models.partners(percent / 100))
        keys = [
            models.key[i]
            for i in models.ids
            if weights[i] and models.key[i] is not None
        ]
        max_weight = max(weights.values(), default=0)
        yield percent, sum(weights.values()), max_weight, len(keys), len(set(keys))


def self_mismatched_shapes(data):
    for shape, ids in data.stored.users.items():
        if geo.volume(shape) and not geo.passing_overlap(shape, shape):
            score = geo.score(geo.best_overlap(shape, shape), shape, shape)
            yield ids[0], score, len(ids), len(ids) * (len(ids) - 1)


def top_recommendations_per_key(data):
    for key, rows in group_by(
        data.stored.recommendations(), lambda row: row[1]
    ).items():
        rows_by_shape = group_by(rows, lambda row: data.stored.shape[row[0]])
        for rank, duplicates in enumerate(list(rows_by_shape.values())[:10], 1):
            yield key, rank, duplicates[0][0], duplicates[0][2], len(duplicates)


def diverse_recommendations(data):
    shapes = data.stored.shape
    links = data.stored.links(0.8, geo.ALL_TURNS)

    def is_similar(a, b):
        return a == b or (a, b) in links or (b, a) in links

    for key, rows in group_by(
        data.stored.recommendations(), lambda row: row[1]
    ).items():
        suppressed_counts = {}
        for model_id, _, weight, _ in rows:
            match = next(
                (
                    entry
                    for entry in suppressed_counts
                    if is_similar(shapes[entry[0]], shapes[model_id])
                ),
                None,
            )
            if match:
                suppressed_counts[match] += 1
            else:
                suppressed_counts[model_id, weight] = 0
        for index, (entry, n_suppressed) in enumerate(suppressed_counts.items()):
            yield key, index, *entry, n_suppressed


def related_keys(data):
    rows_by_key = _rows_by_key(data.stored)
    adjacency = data.stored.partners()
    for key, rows in rows_by_key.items():
        match_counts = adjacency[rows].sum(axis=0)
        totals = {
            other_key: int(match_counts[other_rows].sum())
            for other_key, other_rows in rows_by_key.items()
        }
        ranked = sorted(
            (-n, other_key) for other_key, n in totals.items() if n and other_key != key
        )
        for rank, (_, other_key) in enumerate(ranked[:5], 1):
            yield key, rank, other_key, totals[other_key]


def infer_missing_keys(data):
    models = data.stored
    adjacency = data.stored.partners()
    keys = [models.key[i] for i in models.ids]
    inferred = {row: (None, None, None) for row, key in enumerate(keys) if key is None}
    for iteration in count(1):
        prev_keys = list(keys)
        for row in inferred:
            votes = Counter(
                prev_keys[neighbor] for neighbor in np.flatnonzero(adjacency[row])
            )
            del votes[None]
            if prev_keys[row] is None and votes:
                keys[row] = max(sorted(votes), key=votes.get)
                inferred[row] = keys[row], iteration, votes[keys[row]]
        if keys == prev_keys:
            break
    yield from ((models.ids[row], *result) for row, result in inferred.items())


def assembly_families(data):
    ids = data.stored.ids
    edges = ((ids[a], ids[b]) for a, b in np.argwhere(data.stored.partners()).tolist())
    for members in connected_components(ids, edges):
        yield from ((model_id, members[0], len(members)) for model_id in members)


def model_centrality(data):
    ids, (source, target) = data.stored.ids, np.nonzero(data.stored.partners())
    out_degree = np.bincount(source, minlength=len(ids))
    scores = np.ones(len(ids))
    for _ in range(20 if ids else 0):
        contributions = np.bincount(
            target, scores[source] / out_degree[source], len(ids)
        )
        scores = 0.15 + 0.85 * (
            contributions + scores[out_degree == 0].sum() / len(ids)
        )
    yield from zip(ids, out_degree.tolist(), scores.tolist())


def standard_shape_cover(data):
    ids_by_shape = data.stored.users
    cover_sets = {
        ids[0]: set(ids) for shape, ids in ids_by_shape.items() if geo.volume(shape)
    }
    for a, b in data.stored.links(0.8, geo.ALL_TURNS):
        cover_sets[ids_by_shape[a][0]] |= set(ids_by_shape[b])
    covered = set()
    for pick_no in range(1, 21):
        gains = {
            shape_id: len(ids - covered) for shape_id, ids in sorted(cover_sets.items())
        }
        if not any(gains.values()):
            break
        selected_id = max(gains, key=gains.get)
        covered |= cover_sets[selected_id]
        yield pick_no, selected_id, gains[selected_id], len(covered)


def probe_search(data):
    ids_by_shape = data.stored.users
    for probe_id, probe in data.probes.items():
        overlaps = {
            shape: overlap
            for shape in ids_by_shape
            if (overlap := geo.best_overlap(probe, shape))
        }
        yield from (
            (probe_id, *row) for row in _best_matches(probe, overlaps, ids_by_shape, 10)
        )


def probe_assignment(data):
    for shape, ids in group_by(data.stored.ids, data.stored.shape.get).items():
        scores = data.probe_scores(shape)
        ranked = sorted(
            (-round(score, 9), probe_id, score) for probe_id, score in scores.items()
        )
        for model_id in ids:
            yield model_id, len(scores), *(ranked[0][1:] if ranked else (None, None))


def probe_completions(data):
    def count_solids(boxes):
        return sum(geo.volume([box]) > 0 for box in boxes)

    for probe_id, probe in data.probes.items():
        min_overlap = 4 * geo.volume(probe) // 5 + 1
        ranked = sorted(
            (-len(ids), ids[0], overlap / geo.volume(probe))
            for shape, ids in data.stored.users.items()
            if count_solids(shape) > count_solids(probe)
            and (overlap := geo.best_overlap(probe, shape, at_least=min_overlap))
        )
        for rank, (neg_count, shape_id, coverage) in enumerate(ranked[:5], 1):
            yield probe_id, rank, shape_id, coverage, -neg_count


def _best_matches(query_shape, overlaps, ids_by_shape, limit):
    scores = [
        (geo.score(overlap, query_shape, shape), ids_by_shape[shape])
        for shape, overlap in overlaps.items()
    ]
    scores.sort(key=lambda match: (-round(match[0], 9), match[1][0]))
    return [
        (rank, ids[0], score, len(ids))
        for rank, (score, ids) in enumerate(scores[:limit], 1)
    ]


def _rows_by_key(models):
    groups = group_by(range(len(models.ids)), lambda row: models.key[models.ids[row]])
    return {key: rows for key, rows in groups.items() if key is not None}
