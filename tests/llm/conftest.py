import sys

import pytest

from wardlens.llm import line_similarity


@pytest.fixture(autouse=True)
def python_on_executors(request, monkeypatch):
    """Enable Python workers unless the test module sets ``NATIVE`` to mark its operator as not needing them."""
    if "spark" in request.fixturenames and not getattr(request.module, "NATIVE", False):
        monkeypatch.setattr(
            request.getfixturevalue("spark").sparkContext, "pythonExec", sys.executable
        )


@pytest.fixture
def proposed_pairs(monkeypatch) -> list[int]:
    """Record the size of each batch of candidate line pairs sent for verification, including duplicates."""
    batch_sizes = []
    original_fn = line_similarity._dealt_out

    def record_batch_size(pairs, *args):
        batch_sizes.append(pairs.count())
        return original_fn(pairs, *args)

    monkeypatch.setattr(line_similarity, "_dealt_out", record_batch_size)
    return batch_sizes


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")
