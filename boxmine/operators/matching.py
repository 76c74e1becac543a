"""Similarity join: find all shape pairs that pass a threshold without comparing every pair.

Four steps reduce the work, none of which can drop a match:

1. B is searched in every rotation, so rotated copies of a shape are deduplicated on the B side.
2. Each shape has a range of volumes and a range of floor areas within which a match is possible.
   Shapes are equi-joined on bands of both, and the bands are split into tiles across tasks.
3. Within that join, pairs whose cross-section profiles rule out sufficient overlap are pruned.
4. The remaining pairs are pipelined into the placement search, so no pair is ever shuffled.

See ``boxmine.functions.profiles`` for the bounds.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxmine.functions import profiles
from boxmine.functions.boxes import pack_boxes, poses
from boxmine.functions.profiles import could_overlap, as_non_nullable
from boxmine.functions.scores import exceeds_threshold, similarity
from boxmine.functions.sql import exprs, let, once
from boxmine.functions.sweep import SweepMode
from boxmine.operators.checkpoints import materialize, observe_metrics
from boxmine.operators.joins import TiledJoin, fits_broadcast, grid_join
from boxmine.operators.search import min_required_overlap, search_packed
from boxmine.rules import DEFAULT_RULE, MatchRule

VOLUME_BANDS_PER_DOUBLING = 4

# A shape is replicated to every band in its range, which only pays off if it saves many comparisons.
SHAPES_PER_AREA_BAND = 600
MOST_AREA_BANDS = 24

PROFILE_COLUMNS = {
    "volume": "bigint",
    "_profile": profiles.PROFILE_TYPE,
    "_floors": profiles.SLABS_TYPE,
    "_boxes": "binary",
    "_any_turn": "binary",
}

# A shape is broadcast once per band in its range. The worst case is every band, plus one copy.
_MOST_COPIES = 63 * VOLUME_BANDS_PER_DOUBLING + 2
_BYTES_BESIDE_BOXES = 512

_AREA_BITS = "log2(_floors[0].area / 2)"
_MEASURES = (
    "count(*) AS count",
    "coalesce(sum(length(_boxes)), 0) AS box_bytes",
    f"coalesce(avg({_AREA_BITS}), 0D) AS area_bits",
    f"coalesce(stddev_pop({_AREA_BITS}), 0D) AS area_spread",
)


@dataclass(frozen=True)
class Profiles:
    """Solid shapes with precomputed profiles. An instance can be reused across several joins.

    Attributes:
        box_bytes: Total size of the packed boxes.
        area_bits, area_spread: Mean and standard deviation of the floor areas on a log2 scale.
    """

    rows: DataFrame
    count: int
    box_bytes: int
    area_bits: float
    area_spread: float

    @classmethod
    def of(cls, shapes: "DataFrame | Profiles") -> "Profiles":
        """Compute profiles for distinct shapes, which must have ``boxes`` and ``volume`` columns."""
        if isinstance(shapes, Profiles):
            return shapes
        profiled = shapes.where("volume > 0").selectExpr(
            "* EXCEPT (boxes)",
            f"{profiles.shape_profile('boxes', 'volume')} AS _profile",
            f"{profiles.slabs('boxes', 'z')} AS _floors",
            f"{pack_boxes('boxes')} AS _boxes",
            f"{pack_boxes(f'array_min({poses("boxes")})')} AS _any_turn",
        )
        return cls.stored(profiled)

    @classmethod
    def stored(cls, rows: DataFrame) -> "Profiles":
        """Materialize rows that already have the ``PROFILE_COLUMNS`` and collect their metrics."""
        rows, metrics = observe_metrics(rows, *_MEASURES)
        return cls(materialize(rows), **metrics.get)

    def subset(self, transform: Callable[[DataFrame], DataFrame]) -> "Profiles":
        """Apply a filter or join to ``rows``, keeping any columns it adds."""
        return self.stored(transform(self.rows))

    def union(self, other: "Profiles") -> "Profiles":
        """Union with a disjoint set of shapes that has at least the same columns."""
        larger = max(self, other, key=lambda side: side.count)
        rows = self.rows.union(other.rows.select(self.rows.columns))
        box_bytes = self.box_bytes + other.box_bytes
        return replace(
            larger, rows=rows, count=self.count + other.count, box_bytes=box_bytes
        )

    def labels(self, within: Sequence[str] = ()) -> list[str]:
        """Return the caller's passthrough columns, which get a suffix in the join output."""
        return [
            name for name in self.rows.columns if name[0] != "_" and name not in within
        ]


@dataclass(frozen=True)
class Candidates:
    """Candidate shape pairs produced by the join, as input to the placement search.

    Attributes:
        pairs: Rows with the profiles ``a`` and ``b``. Each represents all rotated copies of its B.
    """

    pairs: DataFrame
    rule: MatchRule
    _carried: list[str]
    _columns: list[str]

    def where(self, condition: str) -> "Candidates":
        """Filter the candidates by a SQL condition."""
        return replace(self, pairs=self.pairs.where(condition))

    def with_column(self, name: str, value: str) -> "Candidates":
        """Add a column that is computed after the join and included in the output."""
        pairs = self.pairs.selectExpr("*", once(value, name))
        return Candidates(
            pairs, self.rule, [*self._carried, name], [*self._columns, name]
        )

    def hopeful(self) -> "Candidates":
        """Prune the candidates whose profiles show that they cannot satisfy the rule."""
        volume_filter = (
            "a.volume != b.volume" if self.rule.exclude == "equal_volume" else "true"
        )
        return self.where(
            f"{volume_filter} AND {could_overlap('a', 'b', self._needed)}"
        )

    def listed(self) -> DataFrame:
        """Return one row per pair, without running the placement search."""
        return self.pairs.selectExpr("*", "explode(twins) AS twin").selectExpr(
            *self._columns
        )

    def searched(self, target: str, goal: SweepMode = SweepMode.BEST) -> DataFrame:
        """Return the pairs that reach ``target``, with the ``overlap_mm3`` found in mode ``goal``."""
        matches = search_packed(self.pairs, self._carried, self.rule, goal, target)
        return matches.selectExpr("*", "explode(twins) AS twin").selectExpr(
            *self._columns, "overlap_mm3"
        )

    def similar(self) -> DataFrame:
        """Return the pairs that pass the threshold, with ``overlap_mm3`` and ``similarity``."""
        matches = self.searched(self._needed).where(
            exceeds_threshold(self.rule.threshold)
        )
        return matches.selectExpr("*", f"{similarity()} AS similarity")

    def linked(self) -> DataFrame:
        """Return the ``similar`` pairs without scores, so each search can stop at its first match."""
        matches = self.searched(self._needed, SweepMode.ENOUGH)
        return matches.where(exceeds_threshold(self.rule.threshold)).drop("overlap_mm3")

    @property
    def _needed(self) -> str:
        return min_required_overlap(self.rule.threshold, "a.volume", "b.volume")


def find_similar_shapes(
    shapes: DataFrame | Profiles,
    other_shapes: DataFrame | Profiles | None = None,
    rule: MatchRule = DEFAULT_RULE,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return every ordered pair (A from ``shapes``, B from ``other_shapes``) that passes the rule.

    ``other_shapes`` defaults to ``shapes``, in which case self-pairs are included. Only shapes with
    equal values in the ``within`` columns are compared. All other columns except the boxes are
    returned with the suffix ``_a`` or ``_b``, along with ``overlap_mm3`` and ``similarity``.
    """
    return (
        generate_candidate_pairs(shapes, other_shapes, rule, within).hopeful().similar()
    )


def find_shape_links(
    shapes: DataFrame | Profiles,
    other_shapes: DataFrame | Profiles | None = None,
    rule: MatchRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the same pairs as ``find_similar_shapes`` without scores, which is cheaper."""
    return generate_candidate_pairs(shapes, other_shapes, rule).hopeful().linked()


def find_new_links(
    stored: DataFrame, new: Profiles, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Return ``shape_a, shape_b`` for the similar pairs added by shapes not yet in the store.

    ``stored`` must have ``shape`` and the ``PROFILE_COLUMNS``. If the new shapes are small enough to
    broadcast, one scan finds the links in both directions, and no stored profile is shuffled or
    written. Otherwise, stored shapes of similar volume are matched to the new ones in a tiled join.
    """
    stored = stored.select("shape", *PROFILE_COLUMNS)
    link_cols = ["shape_a", "shape_b"]
    stored = stored.withColumn("_profile", F.expr(profiles.restore_profile("_profile")))
    n_bytes = new.box_bytes + new.count * _BYTES_BESIDE_BOXES
    if fits_broadcast(
        stored.sparkSession, _MOST_COPIES * new.count, _MOST_COPIES * n_bytes
    ):
        return (
            _find_broadcast_candidates(stored, new.rows.select(stored.columns), rule)
            .linked()
            .select(link_cols)
        )
    existing = Profiles.stored(filter_by_volume_band(stored, new, rule))
    outgoing_links = find_shape_links(new, existing.union(new), rule).select(link_cols)
    return outgoing_links.union(find_shape_links(existing, new, rule).select(link_cols))


def candidate_pairs(
    shapes: DataFrame | Profiles,
    other_shapes: DataFrame | Profiles | None = None,
    rule: MatchRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the pairs that ``find_similar_shapes`` has to search, a superset of the matches."""
    return generate_candidate_pairs(shapes, other_shapes, rule).hopeful().listed()


def generate_candidate_pairs(
    shapes: DataFrame | Profiles,
    other_shapes: DataFrame | Profiles | None = None,
    rule: MatchRule = DEFAULT_RULE,
    within: Sequence[str] = (),
) -> Candidates:
    """Return the pairs that match on the join keys, before pruning by profile."""
    left = Profiles.of(shapes)
    right = left if other_shapes is None else Profiles.of(other_shapes)
    band_keys = [_volume_key(rule)]
    n_bands = min(min(left.count, right.count) // SHAPES_PER_AREA_BAND, MOST_AREA_BANDS)
    if n_bands > 1 and rule.threshold > 0:
        ranges = (profiles.area_range(side, "_floors", rule.threshold) for side in "ab")
        band_keys.append(_BandJoinKey(_make_area_bucketizer(left, n_bands), *ranges))
    return _join(left, right, rule, band_keys, within)


def filter_by_volume_band(
    stored: DataFrame, shapes: Profiles, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Filter rows with ``PROFILE_COLUMNS`` to those that share a volume band with any of ``shapes``.

    No other row can match, either as A or as B. There are only a few hundred bands, so a plain
    filter is enough to prune most of a large store before it is joined with a small batch.
    """
    bounds = _band_range(
        _volume_band, *profiles.match_range("_profile", rule.threshold)
    )
    bands = shapes.rows.selectExpr(f"explode(sequence({bounds})) AS band")
    band_ids = bands.agg(*exprs("collect_set(band)")).first()[0]
    return stored.where(
        f"arrays_overlap(sequence({bounds}), array({', '.join(map(str, band_ids))}))"
    )


def find_covering_shapes(
    drafts: DataFrame | Profiles,
    shapes: DataFrame | Profiles,
    rule: MatchRule = DEFAULT_RULE,
) -> DataFrame:
    """Like ``find_similar_shapes``, but match on ``coverage``: overlap divided by draft volume."""
    target = min_required_overlap(rule.threshold, "a.volume", "a.volume")
    band_key = _BandJoinKey(
        _volume_band, *profiles.coverage_ranges("a", "b", rule.threshold)
    )
    candidates = _join(Profiles.of(drafts), Profiles.of(shapes), rule, [band_key])
    matches = candidates.where(could_overlap("a", "b", target)).searched(target)
    covering = matches.where(exceeds_threshold(rule.threshold, volume_b="volume_a"))
    return covering.selectExpr("*", "overlap_mm3 / volume_a AS coverage")


class _BandJoinKey(NamedTuple):
    """A range join key: a function that buckets values into bands, and each side's value range."""

    band: Callable[[str], str]
    left: tuple[str, str]
    right: tuple[str, str]

    def places(self, is_left: bool) -> str:
        """Build an array of join keys such that two overlapping ranges share exactly one key.

        Ranges match in the band where the later one starts. Each band has one key per side for the
        ranges that start in it; ranges that start in the same band match on the right side's key.
        """
        bounds = (
            f"array({_band_range(self.band, *(self.left if is_left else self.right))})"
        )
        if is_left:
            start_key = "2 * ends[0]"
            probe_keys = "sequence(2 * ends[0] + 1, 2 * ends[1] + 1, 2)"
        else:
            start_key = "2 * ends[0] + 1"
            probe_keys = (
                "array_remove(sequence(2 * ends[0], 2 * ends[1], 2), 2 * ends[0])"
            )
        return let("ends", bounds, f"array_append({probe_keys}, {start_key})")


def _band_range(to_band: Callable[[str], str], lower: str, upper: str) -> str:
    """Return SQL for the first and last band of a range, padded to allow for rounding error."""
    return f"{to_band(f'{lower} * (1 - 1E-9)')}, {to_band(f'{upper} * (1 + 1E-9)')}"


def _volume_key(rule: MatchRule) -> _BandJoinKey:
    return _BandJoinKey(
        _volume_band, *(profiles.match_range(side, rule.threshold) for side in "ab")
    )


def _volume_band(volume: str) -> str:
    return f"int({VOLUME_BANDS_PER_DOUBLING} * {_bits(volume)})"


def _make_area_bucketizer(shapes: Profiles, count: int) -> Callable[[str], str]:
    """Build a bucketizer with equal-width log2 area bands, clamping outliers to the outer bands."""
    width = max(5 * shapes.area_spread / count, 0.25)

    def to_band(area: str) -> str:
        position = f"({_bits(area)} - {shapes.area_bits}D) / {width}D + {count / 2}"
        return f"int(least(greatest({position}, 0), {count - 1}))"

    return to_band


def _bits(size: str) -> str:
    return f"least(log2(greatest({size}, 1)), 63)"


def _find_broadcast_candidates(
    stored: DataFrame, new_shapes: DataFrame, rule: MatchRule
) -> Candidates:
    """Broadcast the new shapes and return the pruned pairs among them and with the stored shapes.

    The bounds are symmetric, so a stored shape is checked once and searched in both directions.
    """

    def explode_join_keys(rows: DataFrame, side: str, *columns: str) -> DataFrame:
        rows = rows.selectExpr(f"{as_non_nullable('_profile')} AS {side}", *columns)
        rows = rows.selectExpr(
            "*", once(_volume_key(rule).places(side == "a"), "places")
        )
        return rows.selectExpr("* EXCEPT (places)", "explode(places) AS place")

    all_shapes = stored.selectExpr("*", "2 AS n_ways").union(
        new_shapes.selectExpr("*", "1")
    )
    fixed = explode_join_keys(
        all_shapes, "a", "_boxes AS fixed", "struct(shape, volume) AS own", "n_ways"
    )
    moving = explode_join_keys(
        new_shapes, "b", "_boxes AS moving", "struct(shape, volume) AS twin"
    )
    columns = _unpack_label_exprs(["shape", "volume"], ["shape", "volume"])
    candidates = Candidates(
        fixed.join(F.broadcast(moving), "place"), rule, ["own", "twins"], columns
    )
    forward = "struct(fixed, moving, a, b, own, twin)"
    reverse = "struct(moving AS fixed, fixed AS moving, b AS a, a AS b, twin AS own, own AS twin)"
    directed_pairs = candidates.hopeful().pairs.selectExpr(
        f"inline(slice(array({forward}, {reverse}), 1, n_ways))"
    )
    return replace(
        candidates,
        pairs=directed_pairs.selectExpr("* EXCEPT (twin)", "array(twin) AS twins"),
    )


def _unpack_label_exprs(
    left_cols: Sequence[str], right_cols: Sequence[str]
) -> list[str]:
    """Build select expressions that flatten each side's struct of passthrough columns."""
    return [
        *(f"own.{x} AS {x}_a" for x in left_cols),
        *(f"twin.{x} AS {x}_b" for x in right_cols),
    ]


def _join(
    left: Profiles,
    right: Profiles,
    rule: MatchRule,
    band_keys: list[_BandJoinKey],
    within: Sequence[str] = (),
) -> Candidates:
    """Join the shapes whose ranges share a band on every key."""
    left_struct, right_struct = (
        f"struct({', '.join(side.labels(within))})" for side in (left, right)
    )
    fixed = left.rows.selectExpr(
        *within,
        "_boxes AS fixed",
        f"{as_non_nullable('_profile')} AS a",
        "_floors",
        f"{left_struct} AS own",
    )
    boxes_col = "_any_turn" if len(rule.turns) == 4 else "_boxes"
    # A shape has at most four distinct rotations, so the collected lists stay small.
    moving = right.rows.groupBy(*within, *exprs(f"{boxes_col} AS moving")).agg(
        *exprs(
            f"{as_non_nullable('min(_profile)')} AS b",
            "first(_floors) AS _floors",
            f"sort_array(collect_list({right_struct})) AS twins",
        )
    )
    join_cols = [f"place_{index}" for index in range(len(band_keys))]
    for band_key, join_col in zip(band_keys, join_cols):
        fixed = fixed.selectExpr(
            "*", once(band_key.places(is_left=True), f"_{join_col}")
        )
        moving = moving.selectExpr(
            "*", once(band_key.places(is_left=False), f"_{join_col}")
        )
    for join_col in join_cols:
        explode_exprs = f"* EXCEPT (_{join_col})", f"explode(_{join_col}) AS {join_col}"
        fixed = fixed.selectExpr(*explode_exprs)
        moving = moving.selectExpr(*explode_exprs)
    fixed = fixed.drop("_floors")
    moving = moving.drop("_floors")
    if within:
        pairs = TiledJoin(fixed, moving, [*within, *join_cols]).rows()
    else:
        pairs = grid_join(
            fixed, moving, join_cols, (left.count, right.count), ("fixed", "moving")
        )
    columns = [*within, *_unpack_label_exprs(left.labels(within), right.labels(within))]
    return Candidates(pairs, rule, [*within, "own", "twins"], columns)
