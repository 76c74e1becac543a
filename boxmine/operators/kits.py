"""Frequent itemset mining over component sizes, to find candidates for standard kits of parts.

Only closed itemsets are mined: those to which no size can be added without reducing support. Five
copies of a floor with fifty sizes then yield one kit instead of 2^50 frequent itemsets. Kits are
enumerated by prefix-preserving closure extension (Uno, Asai, Uchida and Arimura, 2004), which
visits each one exactly once. All kits at one level are extended in the same Spark job.
"""

from functools import reduce

from pyspark.sql import DataFrame

from boxmine.functions.boxes import extract_boxes, edge_length, filter_solid_boxes
from boxmine.functions.sql import exprs, struct_of
from boxmine.operators.checkpoints import stage
from boxmine.operators.collection import select_per_model
from boxmine.operators.joins import Dimension, lookup_join

_X, _Y, _Z = (edge_length("box", axis) for axis in "xyz")
_SIZE = struct_of(
    {
        "long_mm": f"greatest({_X}, {_Y})",
        "short_mm": f"least({_X}, {_Y})",
        "height_mm": _Z,
    }
)
_SUPPORT_AGGREGATES = (
    "sum(n_models) AS n_models",
    "min(first_model_id) AS first_model_id",
)


def frequent_component_kits(models: DataFrame, min_support: int = 5) -> DataFrame:
    """Return ``sizes, n_models, first_model_id`` for each closed itemset of two or more sizes.

    A model contains a size if one of its solid boxes has that size, up to 90-degree rotation. At
    least ``min_support`` models must contain all sizes of a kit.
    """
    # Models grouped by ``kit`` and remaining sizes (``others``); ``ahead`` lists possible extensions.
    transactions = _frequent_sizes(models, min_support).selectExpr(
        "slice(sizes, 1, 0) AS kit",
        "sizes AS others",
        "sizes AS ahead",
        "* EXCEPT (sizes)",
    )
    levels = []
    while True:
        transactions = stage(
            transactions.groupBy("kit", "others", "ahead").agg(
                *exprs(*_SUPPORT_AGGREGATES)
            )
        )
        extensions = transactions.selectExpr(
            "* EXCEPT (ahead)", "explode(ahead) AS step"
        )
        closures = Dimension(_closures(extensions, min_support), ["kit", "step"])
        levels.append(closures.table)
        if closures.is_empty:
            break
        transactions = (
            closures.select("kit", "step", "sizes")
            .attach(extensions)
            .selectExpr(
                "sizes AS kit",
                "array_except(others, sizes) AS others",
                "filter(array_except(others, sizes), size -> size > step) AS ahead",
                "n_models",
                "first_model_id",
            )
        )
    kits = reduce(DataFrame.union, levels).where("size(sizes) > 1")
    return kits.select("sizes", "n_models", "first_model_id")


def _frequent_sizes(models: DataFrame, min_support: int) -> DataFrame:
    """Group models by their sorted ``sizes``, then drop the sizes below the minimum support."""
    sizes = f"sort_array(array_distinct(transform({filter_solid_boxes(extract_boxes('RootNode'))}, box -> {_SIZE})))"
    occurrences = stage(
        select_per_model(models, f"{sizes} AS sizes")
        .groupBy("sizes")
        .agg(*exprs("count(*) AS n_models", "min(model_id) AS first_model_id"))
    ).selectExpr("* EXCEPT (sizes)", "explode(sizes) AS size")
    frequent = (
        occurrences.groupBy("size")
        .agg(*exprs(*_SUPPORT_AGGREGATES))
        .where(f"n_models >= {min_support}")
    )
    return (
        lookup_join(occurrences, frequent.select("size"), ["size"])
        .groupBy("n_models", "first_model_id")
        .agg(*exprs("sort_array(collect_list(size)) AS sizes"))
    )


def _closures(extensions: DataFrame, min_support: int) -> DataFrame:
    """For each frequent ``kit`` and ``step``, return the ``sizes`` shared by all supporting models.

    A closure that adds a size smaller than ``step`` is dropped, as it is generated from that size.
    """
    cooccurrences = stage(
        extensions.selectExpr("* EXCEPT (others)", "explode(others) AS size")
        .groupBy("kit", "step", "size")
        .agg(*exprs(*_SUPPORT_AGGREGATES))
        .where(f"n_models >= {min_support}")
    )
    support_keys = ["kit", "step", "n_models", "first_model_id"]
    return (
        cooccurrences.join(
            cooccurrences.where("size = step").select(support_keys),
            support_keys,
            "semi",
        )
        .groupBy(support_keys)
        .agg(*exprs("collect_list(size) AS gained"))
        .where("array_min(gained) = step")
        .selectExpr(*support_keys, "sort_array(concat(kit, gained)) AS sizes")
    )
