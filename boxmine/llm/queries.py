"""Corpus operators with production settings, each exposed as a function of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``conversations``
and ``embeddings``.
"""

import hashlib
from importlib.resources import files

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxmine.functions.sql import exprs
from boxmine.llm.chat import render_participant_views
from boxmine.llm.clustering import cluster_vectors
from boxmine.llm.decontamination import find_leaks
from boxmine.llm.jaccard import find_similar_groups
from boxmine.llm.language_id import identify_languages, train_language_model
from boxmine.llm.mixing import Recipe, mix_sources
from boxmine.llm.perplexity import NgramModel, classify_quality, train_model
from boxmine.llm.pii import find_personal_data
from boxmine.llm.quality_rules import apply_quality_rules
from boxmine.llm.quantization import quantize_vectors
from boxmine.llm.sharding import shuffle_into_shards
from boxmine.llm.simhash import near_duplicate_groups
from boxmine.llm.texts import WORDS, row_key, filter_by_keys
from boxmine.operators.checkpoints import stage
from boxmine.operators.joins import lookup_join

N_SHARDS = 40

RECIPE = Recipe.from_json(
    files(__package__).joinpath("example_recipe.json").read_text()
)

_HELD_OUT = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"
_COUNTED_KINDS = ("email", "ip", "card", "phone")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def trusted_text_model(spark: SparkSession, data_dir: str) -> NgramModel:
    """Train an n-gram model on documents labelled as high quality and not labelled as toxic."""
    labels = read_corpus_table(spark, data_dir, "labels")
    is_non_toxic = "toxic IS DISTINCT FROM 1" if "toxic" in labels.columns else "true"
    trusted_ids = labels.where(f"quality = 1 AND {is_non_toxic}").select("doc_id")
    return train_model(
        filter_by_keys(_read_documents(spark, data_dir), "doc_id", trusted_ids, "semi")
    )


def quality_by_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under the trusted-text model, and whether it is kept."""
    model = trusted_text_model(spark, data_dir)
    return classify_quality(_read_documents(spark, data_dir), model).drop("text_hash")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _read_documents(spark, data_dir)
    model = train_language_model(docs.where(f"NOT {_HELD_OUT}"))
    return identify_languages(docs, model).selectExpr(
        "doc_id", f"{_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one training example per participant."""
    return render_participant_views(read_corpus_table(spark, data_dir, "conversations"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return near_duplicate_groups(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mix manifest, with one row per occurrence of a document."""
    token_counts = _read_documents(spark, data_dir).selectExpr(
        "doc_id", "lang", "source", f"bigint(size({WORDS})) AS n_tokens"
    )
    mixed = mix_sources(stage(token_counts), RECIPE, tokens="n_tokens")
    return mixed.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest for the four main PII types."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return find_personal_data(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in _COUNTED_KINDS
        ),
        f"sha2({format_spans(f'filter(spans, s -> s.kind IN {_COUNTED_KINDS})')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle, with its size and checksum."""
    texts = _read_documents(spark, data_dir).selectExpr(
        "doc_id", "coalesce(text, '') AS text"
    )
    digests = texts.selectExpr(
        "doc_id", "octet_length(text) + 16L AS size", "crc32(text) AS text_crc32"
    )
    return shuffle_into_shards(stage(digests), N_SHARDS).selectExpr(
        *digests.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the match count and the closest item."""
    docs = _read_documents(spark, data_dir)
    leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark")).distinct()
    leak_stats = leaks.groupBy(*exprs(f"{row_key('doc_id', 'text_hash')} AS key")).agg(
        *exprs("count(*) AS n_items", "min(struct(distance, item_id)) AS closest")
    )
    keyed_docs = docs.selectExpr("doc_id", f"{row_key('doc_id', 'text')} AS key")
    return lookup_join(keyed_docs, leak_stats, ["key"], "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "closest.item_id",
        "closest.distance",
    )


def quality_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language reference, and ``kept`` flag."""
    return apply_quality_rules(_read_documents(spark, data_dir))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 8-byte code, error, per-label total error and codebook digest."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    result = quantize_vectors(
        embeddings, 8, n_entries=16, n_passes=6, scale=4096, keep=["label"]
    )
    codes = result.codes.selectExpr("*", "struct(label) AS kind")
    label_errors = codes.groupBy("kind").agg(*exprs("try_sum(error) AS label_error"))
    return lookup_join(codes, label_errors, ["kind"]).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{_sha256(result.codebooks)}' AS codebooks_sha256",
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and the minimum id in its similarity group."""
    return find_similar_groups(
        _read_documents(spark, data_dir), threshold=0.8, shingle_words=5
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign embeddings to 16 clusters, with squared distances and cluster and total inertia."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    result = cluster_vectors(
        embeddings, 64, n_clusters=16, n_passes=3, scale=64, seed=1
    )
    digests = F.lit(list(map(_sha256, result.centroids))).cast("array<string>")
    clusters = (
        result.members.groupBy("cluster")
        .agg(*exprs("try_sum(distance) AS cluster_inertia"))
        .selectExpr("*", "try_sum(cluster_inertia) OVER () AS inertia")
        .withColumn("centroid_sha256", digests[F.col("cluster")])
    )
    return lookup_join(result.members, clusters, ["cluster"]).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def _sha256(numbers: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, numbers.ravel())).encode()).hexdigest()


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
