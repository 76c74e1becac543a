"""Tests for name harmonisation and the where-used table on handcrafted and random assemblies."""

import copy
import random
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from boxmine.operators.subassemblies import subassembly_usage
from boxmine.plans.maintenance import harmonise_names
from boxmine.sources.datasets import read_table
from tests.support import plain_geometry as geo
from tests.support.builders import component, frame, root
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.expected import collection, mining
from tests.support.plain_data import ReferenceCollection

POST = (0, 0, 0, 100, 100, 900)
BEAM = (0, 0, 900, 2000, 100, 1000)


def make_posts(*positions):
    return [geo.translate([POST], (1000 * x, 1000 * y, 0))[0] for x, y in positions]


def test_renaming_requires_strict_majority(spark, tmp_path):
    def make_model_at(x, post_name, beam_name):
        post, beam = geo.translate([POST, BEAM], (x, 0, 0))
        return root(x, None, component(beam, beam_name), component(post, post_name))

    unnamed = root(None, component(POST, ""), component(BEAM) | {"Name": None})
    names = ("post", "beam"), ("post", "beam"), ("Post", "girder"), (None, "girder")
    models = [(str(n), make_model_at(n, *pair)) for n, pair in enumerate(names)] + [
        ("4", unnamed)
    ]
    report = harmonise_names(
        frame(spark, "models", models + models[2:3] * 5), tmp_path / "new"
    )
    assert sorted(collect_rows(report.where("action != 'kept'"))) == [
        ("2", 2, "Post", "post", 3, "renamed"),
        ("3", 2, None, "post", 3, "filled"),
        ("4", 0, "", "post", 3, "filled"),
    ]


@pytest.mark.parametrize("data", ["awkward_data", "medium_data"])
def test_harmonisation_changes_only_names_and_is_idempotent(
    request, spark, tmp_path, data
):
    data = request.getfixturevalue(data)
    expected = copy.deepcopy(data.stored.roots)
    for model_id, box_no, name, new_name, *_ in collection.harmonise_component_names(
        data
    ):
        if new_name != name:
            components = expected[model_id]["ChildNode"]
            components[box_no] = components[box_no] | {"Name": {"name": new_name}}
    models = read_table(spark, data.folder, "models")
    harmonise_names(models, tmp_path / "once")
    written_rows = [
        tuple(row.values()) for row in pq.read_table(tmp_path / "once").to_pylist()
    ]
    assert_same_rows(written_rows, expected.items())
    harmonised_df = spark.read.parquet(str(tmp_path / "once"))
    assert harmonised_df.schema == models.schema
    assert (
        harmonise_names(harmonised_df, tmp_path / "twice")
        .where("action != 'kept'")
        .isEmpty()
    )


def test_symmetric_subassemblies_are_counted_once_per_box_set(spark):
    square = make_posts((0, 0), (1, 0), (0, 1), (1, 1))
    models = {
        "pair": root(1, *make_posts((0, 0), (1, 0))),
        "pair-turned": root(2, *make_posts((5, 5), (5, 6))),
        "pair-marked": root(1, *make_posts((0, 0), (1, 0), (1, 0)), (-70,) * 6),
        "corner": root(None, *square[:3]),
        "square": root(1, *square),
        "single": root(1, POST, POST),
    }
    assert sorted(
        collect_rows(subassembly_usage(frame(spark, "models", models.items())))
    ) == [
        ("corner", "square", 1, 1, 4, True),
        ("pair", "corner", 2, 1, 2, True),
        ("pair", "square", 2, 1, 4, False),
        ("pair-marked", "corner", 1, 1, 2, True),
        ("pair-marked", "square", 1, 1, 4, False),
    ]


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_usage_matches_reference_for_random_rotated_and_mirrored_subsets(
    request, session
):
    rng, models = random.Random(7), {}
    all_boxes = make_posts(*((x, y) for x in range(3) for y in range(2))) + [
        BEAM,
        *geo.turn([BEAM], 1),
    ]
    for n in range(300):
        boxes = geo.turn(
            rng.sample(all_boxes, rng.randint(1, len(all_boxes))), rng.randrange(4)
        )
        if n % 3 == 0:
            boxes = [
                geo.normalize_corners((-box[0], *box[1:3], -box[3], *box[4:]))
                for box in boxes
            ]
        models[f"m{n}"] = root(n, *geo.translate(boxes, (n, -7 * n, 3 * n)))
    usage_df = subassembly_usage(
        frame(request.getfixturevalue(session), "models", models.items())
    )
    expected = mining.subassembly_usage(
        SimpleNamespace(stored=ReferenceCollection(models))
    )
    assert_same_rows(collect_rows(usage_df), expected)
