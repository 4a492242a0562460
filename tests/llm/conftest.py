import pytest

from cartflow.llm import chunks, jaccard, suffixes


@pytest.fixture()
def many_chunks(monkeypatch):
    """Chunks, buckets and tiles so small that a few hundred short texts need several of each."""
    monkeypatch.setattr(chunks, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(chunks, "BUCKET_BYTES", 50_000)
    monkeypatch.setattr(suffixes, "CHUNK", 20_000)
    monkeypatch.setattr(jaccard, "TILE", 7)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: nulls in any column, empty texts, a repeated row, and columns named like those that operators use inside."""
    rows = [
        (1, "The quick brown fox jumps over the lazy dog. " * 30, "x", 7, "en"),
        (1, "The quick brown fox jumps over the lazy dog. " * 30, "x", 7, "en"),
        (2, None, None, None, None),
        (3, "", "y", 1, "en"),
        (None, "The quick brown fox jumps over the lazy dog. " * 30, "y", 1, None),
        (4, "a" * 100_000, "y", 1, "en"),
        (5, "\x00   1234 !?", "y", 1, "en"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, chunk string, id int, lang string")
