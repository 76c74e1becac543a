"""A small dataset of edge cases. All data, including the malformed text, is synthetic."""

import json
import math
import random

from tests.support import plain_geometry as geo
from tests.support.builders import (
    body,
    component,
    make_message,
    make_topic_record,
    root,
)

CUBE = (0, 0, 0, 1000, 1000, 1000)
L_SHAPE = (
    (0, 0, 0, 2000, 200, 400),
    (0, 200, 0, 200, 1400, 400),
    (1800, 0, 400, 2000, 200, 900),
)

# "ab" and "b]" have the same hash.
NAMES = (
    "beam",
    "Beam",
    " beam",
    "",
    None,
    "梁",
    "ab",
    "b]",
    'a "quoted"\nname',
    "Träger",
)

INVALID_BODIES = {
    "empty": [None, "", " \t\r\n"],
    "malformed": [
        "\u00a0",
        '\ufeff{"RootNode": {}}',
        "upload failed",
        "null",
        "17",
        '"text"',
        "[]",
        '[{"RootNode": {}}]',
        '{"RootNode": {"KeyValue": 1',
        '{"RootNode": {}} and more',
        '{"RootNode": {}}{"RootNode": {}}',
        '{"RootNode": {}}, {"seal": "1"}]',
        '{"RootNode": {}}]',
        '{"RootNode": {},}',
        "{'RootNode': {}}",
        '{"RootNode": {"KeyValue": 01}}',
        '{"RootNode": {}, "extra": NaN}',
        '{"RootNode": {}, "extra": "line\nbreak"}',
    ],
    "invalid": [
        "{}",
        '{"RootNode": null}',
        '{"rootnode": {"KeyValue": 1}}',
        '{"RootNode": []}',
        '{"RootNode": ""}',
        '{"_id": 5, "RootNode": {}}',
        '{"_id": {"$oid": 5}, "RootNode": {}}',
        '{"_id": {"$oid": null}, "RootNode": {}}',
        '{"_id": {"oid": "a"}, "RootNode": {}}',
        '{"RootNode": {"KeyValue": 1.0}}',
        '{"RootNode": {"KeyValue": "1"}}',
        '{"RootNode": {"KeyValue": 2147483648}}',
        '{"RootNode": {"ChildNode": {}}}',
        '{"RootNode": {"ChildNode": [7]}}',
        '{"RootNode": {"ChildNode": [{"LowPt": {"x": "1"}}, {}]}}',
        '{"RootNode": {"ChildNode": [{"LowPt": {"x": ""}}]}}',
        '{"RootNode": {"ChildNode": [{"LowPt": {"x": true}}]}}',
        '{"RootNode": {"ChildNode": [{"Origin": {"x": "+INF"}}]}}',
        '{"RootNode": {"ChildNode": [{"YPRangle": {"yaw": "\\u002bInfinity"}}]}}',
        '{"RootNode": {"ChildNode": [{"IsSet": {"set": "true"}}]}}',
        '{"RootNode": {"ChildNode": [{}, {"Name": {"name": 5}}]}}',
        '{"RootNode": {"ChildNode": [{"Name": "beam"}]}}',
    ],
    "accepted": [
        '{"RootNode": {}}',
        '\n {"_id": null, "RootNode": {"ChildNode": null}}\r\n',
        '{"_id": "", "RootNode": {"ChildNode": [null, {}], "KeyValue": -2147483648}}',
        '{"_id": "{\\"$oid\\": \\"x\\"}", "RootNode": {}, "seal": [1], "_misfit": "no"}',
        '{"RootNode": {"ChildNode": [{"Name": {"name": "+INF"}}, {"Name": {"name": null}}]}}',
        '{"RootNode": {"ChildNode": [{"LowPt": {"x": "NaN", "y": "Infinity", "z": "-Infinity"}}]}}',
        '{"RootNode": {"KeyValue": 1, "keyvalue": "x", "ChildNode": [{"Name": {"name": null},'
        ' "LowPt": {"z": 0, "y": 0.0, "x": -0.0}, "HighPt": {"x": 1e3, "y": 1000, "z": 950.5}}]}}',
    ],
}


def edge_case_models():
    return {
        "cube": root(1, CUBE),
        "cube-twin": root(1, CUBE),
        "cube-below": root(-1, (-3000, -3000, -1000, -2000, -2000, 0)),
        "cube-low": root(1, (5000, 5000, 900, 6000, 6000, 0)),
        "cube-lower": root(None, (1000, 1000, 1000, 2000, 2000, 1640)),
        "cube-lowest": root(None, (0, 9000, 0, 1000, 10000, 440)),
        "cube-doubled": root(4, CUBE, CUBE),
        "cube-fractional": root(2, (-1.9, 0.5, 0, 1000.9, 1000, 1000), None),
        "cube-with-mark": root(2, CUBE, (-130, -70, 0, -130, -70, 0)),
        "deep-stack": root(4, *[(0, 0, 0, 400, 400, 400)] * 12),
        "off-grid": root(5, (0, 0, 0, 100, 200, 100), (300, 0, 0, 600, 200, 100)),
        "off-grid-part": root(5, (0, 0, 0, 300, 200, 100)),
        "thin": root(6, (0, 0, 0, 50, 50, 2000), (850, 650, 0, 900, 700, 2000)),
        "thin-twin": root(
            6, (9000, 0, 0, 9050, 50, 2000), (9850, 650, 0, 9900, 700, 2000)
        ),
        "thin-row": root(
            6,
            *(
                (850 * n, 650 * n, 7000, 850 * n + 50, 650 * n + 50, 9000)
                for n in range(3)
            ),
        ),
        "speck": root(None, (0,) * 6, (90, 90, 3, 95, 95, 5), (400, 400, 20) * 2),
        "site-slab": root(7, (-20000, -9000, -20, 20000, 9000, 10)),
        "far": root(2**31 - 1, (2**31 - 1001, 0, 0, 2**31 - 1, 1000, 1000)),
        "exactly-in-reach": root(7, (2**31 - 4001, -4000, 0, 2**31 - 3901, -3900, 100)),
        "flat": root(1, (0, 0, 1000, 1000, 1000, 1000)),
        "unusable": root(
            1,
            *(
                (0, 0, 0, 1, 1, z)
                for z in (None, math.nan, math.inf, -math.inf, 1e300, -(2**31))
            ),
            component(CUBE) | {"LowPt": None, "Name": None},
        ),
        "no-parts": root(1),
        "null-parts": {"ChildNode": None, "KeyValue": 1},
        "null-root": None,
    }


def generate_tables(seed=7):
    """Generate every table in the dataset as a list of tuples."""
    rng = random.Random(seed)
    models = edge_case_models() | {
        f"ell-{n:02d}": _random_l_shape(rng) for n in range(36)
    }
    ids = [*models, None, "unknown"]
    pairs = [(rng.choice(ids), rng.choice(ids)) for _ in range(60)] + [
        (i, i) for i in ids[::3]
    ]
    pairs += [("cube", other) for other in edge_case_models()]
    pairs += [
        ("off-grid", "off-grid-part"),
        ("off-grid-part", "off-grid"),
        ("speck", "thin"),
    ] * 2
    probes = [
        root(None, CUBE),
        root(None, CUBE),
        root(None, *L_SHAPE[:2]),
        root(None, L_SHAPE[0]),
    ]
    probes += [models["speck"], models["flat"], None]
    return {
        "models": [*models.items(), *list(models.items())[::4]],
        "model_feed": _generate_feed(rng, models),
        "topic_messages": _generate_topic_records(rng),
        "store_entries": _generate_store_entries(models),
        "pair_requests": [(2**33 + n, *pair) for n, pair in enumerate(pairs)],
        "placement_trials": [
            (n, *pair, *_random_placement(rng)) for n, pair in enumerate(pairs * 2)
        ],
        "model_moves": [
            (n, model_id, *_random_move(rng)) for n, model_id in enumerate(ids * 2)
        ],
        "probe_models": list(enumerate(probes)),
    }


def _random_l_shape(rng):
    extension = rng.choice([0, 0, 0, 200, 450, 1000, 1800])
    boxes = geo.turn(
        (L_SHAPE[0], (*L_SHAPE[1][:4], 1400 + extension, 400), L_SHAPE[2]),
        rng.randrange(4),
    )
    if rng.random() < 0.2:
        boxes = [(-b[0], b[1], b[2], -b[3], b[4], b[5]) for b in boxes]
    boxes = geo.translate(
        boxes, [rng.randrange(-4, 4) * 2000, rng.randrange(4) * 1400 + 20000, 0]
    )
    parts = [
        component(box, rng.choice(NAMES), rng.choice([True, False, None]))
        for box in boxes
    ]
    return root(
        rng.choice([3, 3, 3, None, 10, 9, 8, -8, 11, 12, 1]), *rng.sample(parts, 3)
    )


def _random_placement(rng):
    choices = [-200, 0, 400, 777, 1000, 1000, 1400, 2000] * 3 + [None]
    offsets = (rng.choice(choices) for _ in range(3))
    return rng.choice([0, 1, 2, 3, -1, 6, None]), *offsets


def _random_move(rng):
    offsets = (rng.choice([None, 0, 100, -1000, 2000]) for _ in range(3))
    angle = rng.choice(
        [0, 90, -90, 180, 450, 9e15, 30, 60, -135, 12.5, None, math.nan, math.inf]
    )
    return *offsets, angle, rng.choice([None, -500]), rng.choice([None, 10**9])


def _generate_feed(rng, models):
    bodies = [text for texts in INVALID_BODIES.values() for text in texts]
    bodies += [
        body(f"ell-{rng.randrange(30, 42)}", _random_l_shape(rng)) for _ in range(30)
    ]
    versions = [
        "cube",
        "cube",
        "cube-below",
        "cube-low",
        "no-parts",
        "null-parts",
        "thin",
    ]
    rows = [
        make_message(
            n,
            text,
            sent=rng.randrange(30) * 300,
            delay=rng.choice([1, 600, 600.000001, 90000]),
            sender=rng.choice(["desk-1", "desk-1", "工位", "", None]),
        )
        for n, text in enumerate(bodies)
    ]
    for n, name in enumerate(versions):
        rows.append(
            make_message(900 - n, body("cube-twin", models[name]), sent=n / 1e6)
        )
    rows += [make_message(1000, body("cube-below", root(77, CUBE)))]
    return rng.sample(rows + rows[::5], len(rows + rows[::5]))


def _generate_topic_records(rng):
    rows = [
        make_topic_record(
            n // 2,
            sent=rng.randrange(30) * 300 + rng.choice([0, 0, 0.000001, 170]),
            key=rng.choice(
                [b"desk-1", b"desk-1", "工位".encode(), b"", None, b"\xff", b"\xfe"]
            ),
            value=rng.choice(
                [b"refresh", b"", None, b"cut \xe6\x96", b"\xed\xa0\x80 "]
            ),
            topic=rng.choice(["order", "order", "order", "Order", "heartbeat"]),
            partition=n % 2,
        )
        for n in range(80)
    ]
    return rows + rows[::6]


def _generate_store_entries(models):
    def make_payload(name, weight):
        return json.dumps(
            {"WeightValue": weight, "ChildNode": models[name]["ChildNode"]}
        )

    invalid_payloads = [
        "plain text",
        "",
        make_payload("cube", 1)[:-9],
        make_payload("cube", 1) + " x",
        "[]",
    ]
    invalid_payloads += [
        make_payload("cube", weight) for weight in (None, 1.0, "1", 2**63)
    ]
    invalid_payloads += [
        make_payload("null-parts", 1),
        make_payload("cube", 1).replace('"beam"', "1"),
    ]
    entries = [("1", text) for text in invalid_payloads]
    entries += [("1", make_payload("cube", weight)) for weight in range(12, 3, -1)]
    entries += [
        (
            "1",
            make_payload("cube", 2)
            .replace('"x": 0.0', '"x": -0.0')
            .replace("1000.0", "1e3"),
        )
    ]
    entries += [
        ("1", make_payload(name, 2))
        for name in ("cube-low", "no-parts", "flat", "thin")
    ]
    entries += [
        ("6", make_payload("thin", 0)),
        ("-1", make_payload("cube-below", 2**63 - 1)),
    ]
    edge_case_keys = [
        "01",
        "-0",
        "9" * 30,
        "1\n",
        "+1",
        "-",
        "",
        "１",
        "plot-queue:7",
        "plot-queue:7",
    ]
    entries += [(key, make_payload("cube", 1)) for key in edge_case_keys]
    return [(3 * n - 20, *entry) for n, entry in enumerate(entries)]
