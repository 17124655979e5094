import os
from pathlib import Path
from typing import NamedTuple
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    prose,
)

BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


class CorpusDataset(NamedTuple):
    """A dataset directory and the (id, text) rows of its documents and benchmark tables."""

    folder: str
    docs: list[tuple]
    items: list[tuple]


def _load_dataset(data_dir):
    def read_id_text_pairs(table_name):
        columns = pq.read_table(f"{data_dir}/{table_name}.parquet").columns
        return list(zip(columns[0].to_pylist(), columns[1].to_pylist()))

    return CorpusDataset(
        str(data_dir), read_id_text_pairs("documents"), read_id_text_pairs("benchmark")
    )


@pytest.fixture(scope="session")
def write_tables(tmp_path_factory):
    """Return a function that writes rows as a new dataset, adding columns with conflicting names."""

    def write_dataset(docs, items=(), labels=()):
        data_dir = tmp_path_factory.mktemp("corpus")
        schemas = {
            "documents": DOCUMENT_SCHEMA,
            "benchmark": BENCHMARK_SCHEMA,
            "labels": LABEL_SCHEMA,
        }
        for (name, schema), rows in zip(schemas.items(), (docs, items, labels)):
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            )
            for col_name in CONFLICTING_COLUMN_NAMES:
                table = table.append_column(
                    col_name, pa.array(["clash"] * len(rows), pa.string())
                )
            pq.write_table(table, data_dir / f"{name}.parquet")
        return _load_dataset(data_dir)

    return write_dataset


@pytest.fixture(scope="session")
def given():
    return _load_dataset(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd(write_tables):
    passage = " ".join(prose(3).split()[20:45])
    items = [
        (10, passage),
        (10, passage),
        (9, passage.upper()),
        (2, "two, words"),
        (3, "ONE"),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (6, "spam " * 40),
        (None, prose(4)[:200]),
        (7, "one two"),
    ]
    labels = [
        (100, 0, 0),
        (112, 0, None),
        (116, 1, 0),
        (116, 1, 1),
        (126, 1, 0),
        (125, 1, 0),
    ]
    labels += [(117, None, 0), (None, 1, 0), (999, 1, 0)]
    return write_tables(make_edge_case_rows(), items, labels)


@pytest.fixture(scope="session")
def empty(write_tables):
    return write_tables([])


@pytest.fixture(params=["given", "odd", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def pairs_written(monkeypatch):
    """Record the number of (left, right) pair or edge rows in each Parquet write during the test."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        files = Path(urlparse(path).path).rglob("*.parquet")
        pair_files = (
            file
            for file in files
            if {"left", "right"} <= set(pq.read_schema(file).names)
        )
        row_counts.append(sum(pq.read_metadata(file).num_rows for file in pair_files))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return row_counts
