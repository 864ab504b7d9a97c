"""Predefined corpus jobs over a directory of Parquet tables.

Each job applies one operator to a full table and returns per-row results. Texts and token ids are
reported as digests, so two runs or two versions of a corpus are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    broadcast,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    length,
    lit,
    nvl,
    sha2,
    size,
    transform,
)

from barloom.llm import bpe, toxicity
from barloom.llm.boilerplate import remove_boilerplate
from barloom.llm.clustering import cluster_vectors
from barloom.llm.collocations import find_collocations, get_top_phrases
from barloom.llm.columns import sanitize_text, split_words
from barloom.llm.embedding_dedup import find_near_duplicate_vectors
from barloom.llm.packing import PackingConfig, pack_documents
from barloom.llm.quality_rules import assess_quality
from barloom.llm.secret_scan import scan_secrets
from barloom.llm.sharding import assign_shards
from barloom.llm.simhash import cluster_near_duplicates
from barloom.llm.substring_dedup import remove_repeated_windows
from barloom.llm.vocabulary import resolve_tokenizer_path
from barloom.llm.warc import WebArchive
from barloom.plans.scratch import scratch_path


def cross_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in ten or more sources from each document."""
    return remove_boilerplate(read_corpus(spark, data_dir), min_sites=10).select(
        "doc_id", "source", "text", "n_removed_lines"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the plaintext ones."""

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter(plaintext_secrets, lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext_secrets = F.filter("secrets", lambda secret: secret["depth"] == 0)
    return scan_secrets(_read_texts(spark, data_dir), with_names=True).select(
        "doc_id",
        *map(count_kind, ("assign", "access", "hex")),
        sha2(format_spans(plaintext_secrets), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        (size("secrets") - size(plaintext_secrets)).cast("long").alias("n_wrapped"),
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by the SimHash of their four-word shingles, within Hamming distance 4."""
    clusters = cluster_near_duplicates(
        _read_texts(spark, data_dir), shingle_words=4, max_distance=4
    )
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and rule results, flagging short or repetitive text."""
    base_rules = array(lit("n_words"), lit("repeat_word_ratio"))
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assess_quality(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(f"quality.{field}" for field in count_fields),
        arrays_overlap("quality.failed_rules", base_rules).alias("base_failed"),
        "quality.kept",
        array_join("quality.failed_rules", ",").alias("failed_rules"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 24 shards balanced by row count and return their assignments.

    ``size`` is the byte size of the text plus its id. Adding a shard while keeping row counts equal
    would move most rows, so ``grown_shard`` is always null.
    """
    text_bytes = nvl(col("text"), lit("")).cast("binary")
    records = read_corpus(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(records, shards=24).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    tokenizer = resolve_tokenizer_path("word_bpe_49k.json")
    pieces = pack_documents(
        _read_texts(spark, data_dir),
        tokenizer,
        end_id=1,
        layout=PackingConfig(length=2048),
    )
    digest = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset"
    )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster same-label embeddings with a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with 20% of the labels held out."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _read_texts(spark, data_dir)
    model = toxicity.fit(docs, read_corpus(spark, data_dir, "labels").filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("clauses").cast("long").alias("n_clauses"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents and return word counts and text digests."""
    digest = sha2(array_join(split_words(sanitize_text()), " "), 256).alias(
        "kept_sha256"
    )
    deduplicated = remove_repeated_windows(
        _read_texts(spark, data_dir), window_words=13
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = resolve_tokenizer_path("byte_bpe_50k.json")
    encoded = bpe.encode(_read_texts(spark, data_dir), tokenizer).selectExpr(
        "doc_id",
        f"length(ids) div {bpe.ID_TYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "ids",
    )
    return bpe.decode(encoded, tokenizer).select(
        "doc_id", "n_tokens", "ids_sha256", sha2("text", 256).alias("decoded_sha256")
    )


def strongest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language (2 to 5 words, at least 100 occurrences)."""
    scored = find_collocations(read_corpus(spark, data_dir), min_count=100, longest=5)
    return get_top_phrases(scored.drop("cut"), count=2000)


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into 16 clusters in three iterations and return assignments and inertia."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    result = cluster_vectors(
        vectors, dimensions=64, clusters=16, rounds=3, scale=64, seed=1
    )
    [(inertia,)] = result.clusters.agg(F.sum("inertia")).collect()
    clusters = result.clusters.select(
        "cluster",
        col("inertia").try_cast("long").alias("cluster_inertia"),
        lit(inertia).try_cast("long").alias("inertia"),
        expr("sha2(array_join(centroid::array<string>, ','), 256) AS centroid_sha256"),
    )
    members = result.members.join(broadcast(clusters), "cluster")
    return members.select("vec_id", "cluster", "distance", *clusters.columns[1:])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files and read back each page's record."""
    archive = WebArchive(spark, scratch_path(spark, "warc"))
    archive.write(read_corpus(spark, data_dir, "pages"), min_revisit_bytes=100)
    return archive.records().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir).select("doc_id", "text")
