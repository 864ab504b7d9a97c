"""Small test corpora and reference implementations for several operators."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq

from barloom.sources.tables import create_small_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows: Iterable[tuple]):
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    return create_small_table(spark, DOCUMENT_SCHEMA, records)


def load_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_documents_sql(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).fetchall()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, num_words: int) -> str:
    """Generate random-word sentences that pass the quality rules and are dissimilar across seeds."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices("bdfgklmnprsaeiou", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]
    tokens[2::5] = ["the"] * len(tokens[2::5])
    return " ".join(word + "." * (index % 9 == 8) for index, word in enumerate(tokens))


def connected_component_ids(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def sorted_tuples(data) -> list[tuple]:
    """Return the rows of a DataFrame or list as tuples, sorted by ``repr`` to be null-safe."""
    return sorted(
        map(tuple, data if isinstance(data, list) else data.collect()), key=repr
    )


def record_cell_rows(monkeypatch, module) -> list[int]:
    """Patch ``module.into_cells`` and return a list that records each call's output row count."""
    counts = []
    original_into_cells = module.into_cells

    def into_cells_spy(entries):
        cells = original_into_cells(entries)
        counts.append(cells.count())
        return cells

    monkeypatch.setattr(module, "into_cells", into_cells_spy)
    return counts


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def task_read_sizes(df) -> list[list[int]]:
    """Return bytes read per task for each AQE shuffle read in a completed query's final stage."""
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan().plan()]
    sizes = []
    for node in nodes:
        if node.nodeName() == "AQEShuffleRead":
            sizes.append(
                [spec.dataSize() for spec in _scala_seq_to_list(node.partitionSpecs())]
            )
        nodes += _scala_seq_to_list(node.children())
    return [
        [size if isinstance(size, int) else size.get() for size in read]
        for read in sizes
    ]


def _scala_seq_to_list(sequence) -> list:
    return [sequence.apply(index) for index in range(sequence.size())]
