"""A fixture that writes small tables the way the jobs read them."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder(spark, tmp_path):
    """Function that writes rows as the table ``name`` and returns the folder of all tables."""

    def write(name: str, rows: list[tuple], schema: str = DOCUMENTS) -> str:
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/tables/{name}.parquet")
        return f"{tmp_path}/tables"

    return write


def documents(texts: list[str | None], lang: str = "en", source: str = "web") -> list[tuple]:
    """Rows of ``DOCUMENTS``, numbered from 1."""
    return [(i, text, lang, source, None if text is None else len(text)) for i, text in enumerate(texts, 1)]
