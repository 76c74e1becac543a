"""Check that documents are recovered from flat token files regardless of block boundaries."""

import os
import random

import numpy as np
import pytest

from boxmine.llm.token_counts import document_token_counts, list_token_files
from tests.llm.corpus import sorted_tuples

# The same byte sequence also spans the boundary between the regular token ids 0x0100 and 0x0001.
SEPARATOR = 0x0101

DOC_LENGTHS_BY_FILE = {
    "mixed.bin": ([3, 0, 0, 1, 6, 7, 500, 2, 13], 0),
    "starts empty 100%.bin": ([0, 5], 0),
    "cut-off.bin": ([4], 30),
    "no-separator.bin": ([], 9),
    "empty.bin": ([], 0),
}


def write_token_files(folder, token_bytes):
    rng, expected = random.Random(0), []
    for name, (lengths, n_trailing) in DOC_LENGTHS_BY_FILE.items():
        tokens = []
        for doc_index, length in enumerate(lengths + [n_trailing] * bool(n_trailing)):
            expected.append(
                (name, doc_index, len(tokens), length, doc_index < len(lengths))
            )
            tokens += rng.choices([0x0100, 0x0001, 0, 65535], k=length)
            tokens += [SEPARATOR] * (doc_index < len(lengths))
        # Simulate truncation: one file ends partway through a token id.
        partial_token = b"\x01" * (name == "cut-off.bin")
        (folder / name).write_bytes(
            np.array(tokens, f"<u{token_bytes}").tobytes() + partial_token
        )
    return sorted_tuples(expected)


def collect_with_file_names(counts_df):
    return sorted_tuples(
        (row.path.rpartition("/")[2], *row[1:]) for row in counts_df.collect()
    )


@pytest.mark.parametrize(
    ("session", "token_bytes", "block_tokens"),
    [("spark", 2, 1), ("spark", 2, 2**22), ("cramped", 4, 7)],
)
def test_round_trip(request, tmp_path, session, token_bytes, block_tokens):
    expected = write_token_files(tmp_path, token_bytes)
    files_df = list_token_files(request.getfixturevalue(session), str(tmp_path))
    counts_df = document_token_counts(files_df, SEPARATOR, token_bytes, block_tokens)
    assert collect_with_file_names(counts_df) == expected


def test_ignores_nulls_duplicate_files_and_extra_columns(spark, tmp_path):
    expected = write_token_files(tmp_path, 2)
    files_df = list_token_files(spark, str(tmp_path))
    nulls_df = spark.createDataFrame(
        [(None, 8), ("missing.bin", None)], "path string, length long"
    )
    listing_df = (
        files_df.union(files_df)
        .union(nulls_df)
        .selectExpr("*", "'x' AS start", "'y' AS separators")
    )
    assert (
        collect_with_file_names(
            document_token_counts(listing_df, SEPARATOR, block_tokens=16)
        )
        == expected
    )


def test_paths_without_scheme_resolve_as_in_spark(spark, tmp_path):
    write_token_files(tmp_path, 2)
    local_path = f"{tmp_path}/mixed.bin"
    (file_info,) = list_token_files(spark, local_path).collect()
    working_dir = spark._jvm.System.getProperty("user.dir")
    path_variants = file_info.path, local_path, os.path.relpath(local_path, working_dir)
    files_df = spark.createDataFrame(
        [(path, file_info.length) for path in path_variants], ["path", "length"]
    )
    actual = (
        document_token_counts(files_df, SEPARATOR).groupBy("path").count().collect()
    )
    assert dict(actual) == {
        file_info.path: 9,
        f"file:{working_dir}/{path_variants[2]}": 9,
    }


def test_empty_input(spark):
    files_df = spark.createDataFrame([], "path string, length long")
    assert document_token_counts(files_df, SEPARATOR).collect() == []
