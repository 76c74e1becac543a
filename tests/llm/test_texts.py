"""Tests for the helpers that batch texts and broadcast models to Python workers."""

import pickle
import subprocess
import sys
from types import SimpleNamespace

import pyarrow as pa

from boxmine.llm import texts
from boxmine.llm.decontamination import ItemIndex, MatchTolerance


def test_slices_preserve_rows_and_exceed_size_limit_by_at_most_one_text(monkeypatch):
    monkeypatch.setattr(texts, "TEXT_BYTES_AT_ONCE", 10)
    column = ["abcd", None, "", "efgh", "x" * 35, "ij", "klmnopq", "r", None]
    batch = pa.record_batch({"text": column})
    slices = [
        part["text"].to_pylist()
        for part in texts.slice_batches(iter([batch[:0], batch]))
    ]
    assert [text for part in slices for text in part] == column
    assert all(sum(len(text or "") for text in part[1:]) < 10 for part in slices)


def test_broadcast_model_works_without_package_installed(tmp_path):
    session = SimpleNamespace(sparkContext=SimpleNamespace(broadcast=pickle.dumps))
    payload = texts.broadcast_with_code(
        session, ItemIndex({7: b"abc"}, MatchTolerance())
    )
    script = (
        "import pickle, sys; sys.modules['boxmine'] = None;"
        "print(*pickle.load(sys.stdin.buffer).matches(['x abc']))"
    )
    output = subprocess.check_output(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path
    )
    assert output == b"(0, 7, 3, 0)\n"
