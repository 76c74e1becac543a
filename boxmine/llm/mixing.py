"""Mix sources to target weights using only DataFrame operations.

A token budget is allocated top-down over a tree of domains, languages and sources. If a branch has
too little text, its shortfall is redistributed to its siblings first and then to other branches.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxmine.functions.sql import exprs
from boxmine.llm.texts import WORDS, filter_by_keys
from boxmine.operators.checkpoints import stage, stage_and_count
from boxmine.operators.joins import Dimension, lookup_join
from boxmine.operators.ranking import add_row_index

LEVELS = ("domain", "lang", "source")

# Rows with the same key are distinguished by copy_no, their row index within the key.
_DOCUMENT_KEY = f"struct(doc_id, {', '.join(LEVELS)})"


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mix. Weights are relative among siblings; 0 excludes a branch.

    Attributes:
        domains: Mapping from source to domain. Unlisted sources belong to the domain ``other``.
        default_weight: The weight of any unlisted domain, language or source.
        tokens: The token budget. Defaults to ``share`` times the token count of the corpus.
        max_epochs: The maximum number of times a document may be used.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        if min(self.default_weight, self.tokens or 0, self.share, *weights) < 0:
            raise ValueError("weights and budgets must not be negative")
        if self.max_epochs < 1:
            raise ValueError("max_epochs must be at least 1")

    @classmethod
    def from_json(cls, text: str) -> "Recipe":
        """Parse a recipe from a JSON object containing any subset of its fields."""
        return cls(**json.loads(text))

    @property
    def weights(self) -> dict[str, Mapping[str, float]]:
        """The configured weights, keyed by level."""
        return dict(
            zip(LEVELS, (self.domain_weights, self.lang_weights, self.source_weights))
        )


def mix_sources(
    docs: DataFrame, recipe: Recipe, tokens: str = f"size({WORDS})"
) -> DataFrame:
    """Return the sampled rows, once per use, with ``domain`` and ``epoch`` added or replaced.

    Each leaf of the tree takes its documents in a new seeded order every epoch, up to and including
    the document that reaches its quota. ``tokens`` is a SQL expression for document length and
    defaults to the word count. Sampling depends only on ids, leaves, lengths and the recipe, so the
    mix manifest can be built from metadata alone. Texts with a unique id are not sorted or shuffled.

    A null language or source is treated as an empty string. Documents with a zero or null token
    count use no budget and are sampled like any other, unless their leaf has no tokens and
    therefore no quota. Duplicate rows and rows with a duplicate or null id are counted and ordered
    individually. Empty input produces empty output.
    """
    keyed_docs = docs.select(
        F.struct("*").alias("doc"),
        "doc_id",
        _lookup_or_default("coalesce(source, '')", recipe.domains, "other").alias(
            "domain"
        ),
        *exprs(
            "coalesce(lang, '') AS lang",
            "coalesce(source, '') AS source",
            f"greatest(bigint({tokens}), 0) AS n_tokens",
            "0L AS copy_no",
        ),
    )
    sizes = stage(keyed_docs.drop("doc"))
    key_counts = sizes.groupBy(*exprs(f"{_DOCUMENT_KEY} AS identity")).count()
    duplicate_keys, n_duplicate_keys = stage_and_count(
        key_counts.where("count > 1").drop("count")
    )
    if n_duplicate_keys:
        keyed_docs = _number_copies(keyed_docs, duplicate_keys)
        sizes = stage(_number_copies(sizes, duplicate_keys))
    leaves = sizes.groupBy(*LEVELS).agg(
        *exprs("count(*) AS n_docs", "sum(n_tokens) AS n_tokens")
    )
    plan = Dimension(
        allocate_budget(stage(leaves), recipe)
        .where("quota > 0")
        .selectExpr(
            *LEVELS,
            "n_docs",
            "quota div n_tokens AS whole_epochs",
            "quota % n_tokens AS rest",
        ),
        LEVELS,
    )
    sample_hash = f"xxhash64({recipe.seed}L, whole_epochs, doc_id, copy_no)"
    cutoffs = _find_prefix_cutoffs(
        plan.attach(sizes).selectExpr("*", f"{sample_hash} AS lot")
    )
    plan_with_cutoffs = plan.table.join(cutoffs, list(LEVELS), "left")
    n_epochs = f"int(whole_epochs + if({sample_hash} <= last_lot, 1, 0))"
    sampled = lookup_join(
        keyed_docs.drop("n_tokens"), plan_with_cutoffs, LEVELS
    ).selectExpr(
        "doc", "domain", f"posexplode(array_repeat(true, {n_epochs})) AS (epoch, used)"
    )
    output_doc = (
        F.col("doc")
        .withField("domain", F.col("domain"))
        .withField("epoch", F.col("epoch"))
    )
    return sampled.select(output_doc.alias("doc")).select("doc.*")


def allocate_budget(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """Add a token ``quota`` to each row of ``domain, lang, source, n_tokens``.

    The quotas sum exactly to the budget, or to the total capacity of the corpus if that is smaller.
    """
    weights = {
        f"{level}_weight": _lookup_or_default(
            level, level_weights, recipe.default_weight
        ).cast("double")
        for level, level_weights in recipe.weights.items()
    }
    capacity = f"if(least({', '.join(weights)}) > 0, n_tokens * {recipe.max_epochs}, 0)"
    tree = leaves.withColumns(weights).selectExpr("*", f"{capacity} AS capacity")
    budget = recipe.tokens
    if budget is None:
        budget = int(recipe.share * (leaves.agg(F.sum("n_tokens")).first()[0] or 0))

    quotas = None
    for depth, level in enumerate(LEVELS):
        parent_cols = list(LEVELS[:depth])
        nodes = (
            tree.where("capacity > 0")
            .groupBy(*parent_cols, level)
            .agg(*exprs("sum(capacity) AS capacity", f"max({level}_weight) AS weight"))
        )
        nodes = (
            nodes.join(quotas, parent_cols)
            if parent_cols
            else nodes.withColumn("quota", F.lit(budget))
        )
        quotas = _allocate_quota(nodes, parent_cols, level)
    return leaves.join(quotas, list(LEVELS), "left").fillna({"quota": 0})


def _allocate_quota(
    children: DataFrame, parent_cols: Sequence[str], child_col: str
) -> DataFrame:
    """Split the parent's ``quota`` by ``weight``, capping each child at its ``capacity``.

    Children are ordered by capacity per unit of weight. A child is exhausted if its share of the
    remaining quota would reach its capacity. The others split the rest, using cumulative rounding.
    """
    partition_by = f"PARTITION BY {', '.join(parent_cols)}" if parent_cols else ""
    asc_window = f"{partition_by} ORDER BY capacity / weight, {child_col}"
    desc_window = f"{partition_by} ORDER BY capacity / weight DESC, {child_col} DESC"
    over_prefix = f"OVER ({asc_window} ROWS UNBOUNDED PRECEDING)"
    over_suffix = f"OVER ({desc_window} ROWS UNBOUNDED PRECEDING)"
    remaining_quota = f"quota - (sum(capacity) {over_prefix} - capacity)"
    return (
        children.selectExpr(
            "*",
            f"capacity * sum(weight) {over_suffix} <= ({remaining_quota}) * weight AS exhausted",
        )
        .selectExpr(
            "*",
            f"quota - sum(if(exhausted, capacity, 0)) OVER ({partition_by}) AS open_tokens",
            f"sum(if(exhausted, 0, weight)) {over_prefix} AS open_weight",
        )
        .selectExpr(
            "*",
            f"""coalesce(bigint(round(open_tokens * try_divide(
                open_weight, max(open_weight) OVER ({partition_by})))), 0) AS given""",
        )
        .selectExpr(
            *parent_cols,
            child_col,
            f"""if(exhausted, capacity,
                   least(given - lag(given, 1, 0) OVER ({asc_window}), capacity)) AS quota""",
        )
    )


def _number_copies(df: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Assign ``copy_no`` to the rows of each key in ``duplicate_keys``, shortest document first."""
    duplicates, n_duplicates = stage_and_count(
        filter_by_keys(df, _DOCUMENT_KEY, duplicate_keys, "semi").selectExpr(
            "* EXCEPT (copy_no)",
            f"{_DOCUMENT_KEY} AS identity",
            "xxhash64(string(struct(*))) AS content",
            "monotonically_increasing_id() AS row_no",
        )
    )
    order_cols = ["n_tokens", "content", "row_no"]
    numbered = add_row_index(
        duplicates, ["identity"], order_cols, "copy_no", n_duplicates
    )
    return filter_by_keys(df, _DOCUMENT_KEY, duplicate_keys, "anti").union(
        numbered.select(df.columns)
    )


def _find_prefix_cutoffs(docs: DataFrame) -> DataFrame:
    """Find ``last_lot`` per leaf: the hash (``lot``) where cumulative ``n_tokens`` reaches ``rest``.

    A leaf's hashes are split into about ``sqrt(n_docs)`` range buckets. Per-bucket token totals
    identify the bucket containing the cutoff, and only that bucket is sorted, so no task sorts more
    than about ``sqrt(n_docs)`` rows per leaf.
    """
    bucketed = docs.where("rest > 0").selectExpr(
        *LEVELS,
        "n_tokens",
        "rest",
        "lot",
        "shiftright(lot, 63 - int(log(4, n_docs))) AS stretch",
    )
    cutoff_buckets = _find_cumulative_cutoff(bucketed, "stretch")
    candidates = lookup_join(
        bucketed.drop("rest"), cutoff_buckets, [*LEVELS, "stretch"]
    )
    return _find_cumulative_cutoff(candidates, "lot").selectExpr(
        *LEVELS, "lot AS last_lot"
    )


def _find_cumulative_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value per leaf where cumulative ``n_tokens`` reaches ``rest``.

    In the result, ``rest`` is the quota remaining just before that value.
    """
    sums = df.groupBy(*LEVELS, "rest", order_col).agg(
        *exprs("sum(n_tokens) AS n_tokens")
    )
    window = f"PARTITION BY {', '.join(LEVELS)} ORDER BY {order_col} ROWS UNBOUNDED PRECEDING"
    remaining_quota = f"rest - (sum(n_tokens) OVER ({window}) - n_tokens) AS rest"
    with_remaining = sums.selectExpr(*LEVELS, order_col, "n_tokens", remaining_quota)
    return with_remaining.where("rest BETWEEN 1 AND n_tokens").drop("n_tokens")


def _lookup_or_default(
    key_expr: str, mapping: Mapping[str, object], default: object
) -> Column:
    if not mapping:
        return F.lit(default)
    map_col = F.create_map(
        *(F.lit(part) for entry in mapping.items() for part in entry)
    )
    return F.coalesce(F.try_element_at(map_col, F.expr(key_expr)), F.lit(default))
