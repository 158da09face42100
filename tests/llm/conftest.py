"""Corpus fixtures for the LLM data tests."""

import pytest

from tests.llm import awkward_corpus


@pytest.fixture(scope="session")
def corpus() -> dict[str, list[dict]]:
    """Return the rows of the edge-case corpus, keyed by table name."""
    return {
        name: table.to_pylist() for name, table in awkward_corpus.build_tables().items()
    }


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory) -> str:
    return awkward_corpus.write(
        awkward_corpus.build_tables(), tmp_path_factory.mktemp("corpus")
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    tables = {
        name: table.slice(0, 0) for name, table in awkward_corpus.build_tables().items()
    }
    return awkward_corpus.write(tables, tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture
def docs(spark, corpus_dir):
    """Read the documents table of the edge-case corpus."""
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")
