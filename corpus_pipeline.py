"""Five-stage pipeline that turns raw documents into packed training sequences.

Cheap per-document filters run first to reduce the number of rows shuffled. Boilerplate is removed
before near-duplicate detection so that shared footers do not cause false matches. Each stage writes
its output under ``spark.checkpoint.dir`` for the next stage to read. That output is deleted once
the next stage completes, so there are never more than two copies of the corpus.

Like its underlying operator, every stage handles nulls, duplicate rows, very long texts, extra
columns and empty input. Stages that modify text recompute ``n_chars``, adding it if it is missing.
"""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from barloom.llm.boilerplate import remove_boilerplate
from barloom.llm.packing import PackingConfig, pack_documents, packed_sequences
from barloom.llm.quality_rules import filter_by_quality
from barloom.llm.queries import read_corpus
from barloom.llm.secret_scan import redact_secrets
from barloom.llm.simhash import drop_near_duplicates
from barloom.llm.vocabulary import resolve_tokenizer_path
from barloom.plans.parquet import write_parquet
from barloom.plans.scratch import scratch_path, written
from barloom.sources.files import TempFolder

_TOKENIZER = "word_bpe_49k.json"
_END_ID = 1
_LAYOUT = PackingConfig(length=2048)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each line found in ten or more sources, except from the first document containing it.

    This preserves one copy of widely republished text. Documents reduced to fewer than ten words
    are dropped, consistent with the quality rules.
    """
    stripped = remove_boilerplate(
        docs, min_sites=10, count_as=None, keep_first=True, min_words=10
    )
    return _recompute_n_chars(stripped)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each SimHash cluster and deduplicate identical rows."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded secrets with a placeholder. No documents are dropped."""
    return _recompute_n_chars(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return their chunks, with ids, packed into 2,048-token sequences."""
    return pack_documents(docs, resolve_tokenizer_path(_TOKENIZER), _END_ID, _LAYOUT)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each),
    ("secret_scans", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    return _run_stages(STAGES, spark, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline on a folder of tables, and write its padded sequences as Parquet."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    cleaned = _run_stages(STAGES[:-1], spark, args.data_dir)
    padded = packed_sequences(
        cleaned, resolve_tokenizer_path(_TOKENIZER), _END_ID, _LAYOUT
    )
    write_parquet(padded, args.output)


def _run_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read_corpus(spark, sf_dir)
    prev_stage_dir = None
    for name, stage in stages:
        stage_dir = TempFolder(spark, scratch_path(spark, "stage"))
        docs = written(stage(spark, docs, sf_dir), f"{stage_dir.path}/{name}")
        if prev_stage_dir is not None:
            prev_stage_dir.remove()
        prev_stage_dir = stage_dir
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


if __name__ == "__main__":
    main()
