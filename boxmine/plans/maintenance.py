"""Maintenance jobs for the stored collection and the published lists."""

from pyspark.sql import DataFrame

from boxmine import schema
from boxmine.operators.checkpoints import stage
from boxmine.operators.collection import (
    model_distinct,
    unusable_models,
    validate_models,
)
from boxmine.operators.lists import compact_entries, parse_entries
from boxmine.operators.names import (
    count_name_votes,
    report_name_changes,
    apply_name_votes,
)
from boxmine.sources.list_store import LIST_ENTRIES_SCHEMA, ListStore
from boxmine.sources.tables import Table

UNUSABLE_MODELS_SCHEMA = f"{schema.MODELS}, verdict string"


def deduplicate(models: DataFrame, path: str) -> DataFrame:
    """Write each distinct document in full, with ``n_copies``, and return the resulting table."""
    table = Table(models.sparkSession, path, f"{schema.MODELS}, n_copies bigint")
    table.replace(model_distinct(models))
    return table.read()


def quarantine_unusable(models: DataFrame, path: str) -> DataFrame:
    """Quarantine documents that can never be recommended; return a per-model validation report."""
    Table(models.sparkSession, path, UNUSABLE_MODELS_SCHEMA).replace(
        unusable_models(models)
    )
    return validate_models(models)


def harmonise_names(models: DataFrame, path: str) -> DataFrame:
    """Write the collection to a new directory with majority-vote names; return a per-box report.

    Idempotent: running it again on the output changes nothing.
    """
    votes = count_name_votes(models)
    apply_name_votes(models, votes).write.parquet(str(path))
    return report_name_changes(models, votes)


def compact_lists(store: ListStore, quarantine_path: str) -> DataFrame:
    """Compact the job's lists to one entry per assembly, and return the entries with ``n_merged``.

    Malformed entries are quarantined first, so an interrupted run cannot lose them.
    """
    entries = stage(parse_entries(store.read()))
    quarantine = Table(entries.sparkSession, quarantine_path, LIST_ENTRIES_SCHEMA)
    quarantine.append(
        entries.where("content IS NULL").drop("content").subtract(quarantine.read())
    )
    compacted = compact_entries(entries)
    store.replace(compacted)
    return compacted
