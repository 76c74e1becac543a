"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve their input columns,
regardless of name. No stage truncates long texts, and empty input produces empty output.

Run it as ``spark-submit corpus_pipeline.py --data FOLDER --destination FOLDER``. With ``--work``,
an interrupted run resumes after its last completed stage.
"""

import argparse
import hashlib
import logging
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxmine.files import Folder
from boxmine.llm.decontamination import drop_contaminated
from boxmine.llm.mixing import Recipe, mix_sources
from boxmine.llm.perplexity import drop_low_quality
from boxmine.llm.queries import N_SHARDS, RECIPE, read_corpus_table, trusted_text_model
from boxmine.llm.sharding import shuffle_into_shards, write_shards
from boxmine.llm.simhash import drop_near_duplicates
from boxmine.operators.checkpoints import scratch_path, staging_scope, write_once
from boxmine.session import get_session

log = logging.getLogger("corpus_pipeline")

INPUTS = ("documents", "labels", "benchmark")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity under the trusted-text model exceeds their language's cutoff.

    Null and empty texts are dropped, and a null language is treated as a separate language.
    Documents exactly at the cutoff are kept. Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(docs, trusted_text_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Null ids sort last, and ties are broken by text hash. Duplicate rows are reduced to one.
    Null texts and texts without words form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(
    spark: SparkSession, docs: DataFrame, sf_dir: str, removes: str = "true"
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item.

    ``removes`` is a SQL predicate selecting which leaks drop a document (all by default). Null or
    blank texts and items never match. Duplicate rows are kept or dropped together; rows with a
    duplicate or null id are evaluated on their own text.
    """
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), removes=removes
    )


def mix(
    spark: SparkSession, docs: DataFrame, sf_dir: str, recipe: Recipe = RECIPE
) -> DataFrame:
    """Sample documents by the recipe's weights. A document sampled twice is returned twice.

    A null language or source is treated as an empty string, and a null text as zero tokens.
    Duplicate rows and rows with duplicate or null ids are sampled individually, so they cannot
    exceed the token budget.
    """
    packed = docs.select(
        "doc_id", "text", "lang", "source", F.struct("*").alias("original")
    )
    return mix_sources(packed, recipe).select("original.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents into shards of equal size.

    Adds ``shard`` and ``slot`` columns, replacing any existing ones. Nulls are treated as ordinary
    values, and each duplicate row gets its own position.
    """
    return shuffle_into_shards(docs, N_SHARDS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    work_dir: str | None = None,
    stages: Sequence[tuple[str, Callable]] | None = None,
    **stage_kwargs: dict,
) -> DataFrame:
    """Run the stages (all by default) on ``documents``, checkpointing each output to Parquet.

    ``stage_kwargs`` maps stage names to extra keyword arguments. A completed stage leaves only its
    output, under ``work_dir`` if set or ``spark.checkpoint.dir`` otherwise. Output in ``work_dir``
    is reused if the input paths and sizes, and the arguments of all stages so far, are unchanged.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    lineage = []
    if work_dir:
        inputs = (Folder(spark, f"{sf_dir}/{name}.parquet") for name in INPUTS)
        lineage += [(table.uri(), table.usage()) for table in inputs]
    work_dir = work_dir or scratch_path(spark, "pipeline")
    for name, stage_fn in STAGES if stages is None else stages:
        lineage.append((name, stage_kwargs.get(name, {})))
        path = f"{work_dir}/{name}-{hashlib.sha256(repr(lineage).encode()).hexdigest()[:12]}"
        docs = write_once(
            spark, path, partial(stage_fn, spark, docs, sf_dir, **lineage[-1][1])
        )
        _log_rows(name, docs)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Turn a folder of input tables into training shards, logging what each stage returns."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--destination", required=True, help="a new folder for the shards"
    )
    parser.add_argument(
        "--work", help="a shared folder for the stages' results, to resume from"
    )
    parser.add_argument(
        "--recipe", type=Path, help="a JSON file with the weights of the mix"
    )
    parser.add_argument(
        "--removes", default="true", help="leaks that count, as 'item_chars >= 20'"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)

    recipe = Recipe.from_json(args.recipe.read_text()) if args.recipe else RECIPE
    stage_kwargs = {
        "decontamination": {"removes": args.removes},
        "source_mixing": {"recipe": recipe},
    }
    spark, (name, final_stage) = get_session(), STAGES[-1]
    docs = run(spark, args.data, args.work, STAGES[:-1], **stage_kwargs)
    with staging_scope(spark):
        shards = final_stage(spark, docs, args.data)
        write_shards(shards, args.destination)
    _log_rows(name, spark.read.schema(shards.schema).parquet(args.destination))


def _log_rows(stage_name: str, result: DataFrame) -> None:
    if log.isEnabledFor(logging.INFO):
        log.info("%s returned %d rows", stage_name, result.count())


if __name__ == "__main__":
    main()
