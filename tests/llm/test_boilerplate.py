import random
from collections import defaultdict
from importlib.resources import files

from pyspark.sql.functions import lit

from barloom.llm import boilerplate
from barloom.llm.boilerplate import find_boilerplate_lines, remove_boilerplate
from barloom.llm.queries import cross_site_lines
from barloom.plans.session import session_settings
from tests.llm.helpers import (
    documents,
    get_executed_plan,
    run_documents_sql,
    task_read_sizes,
    sorted_tuples,
)


def test_job_matches_reference_sql(spark, data_dir):
    sql = (files("barloom.llm") / "sql/cross_site_lines.sql").read_text()
    actual = sorted_tuples(cross_site_lines(spark, data_dir))
    assert actual == sorted_tuples(run_documents_sql(sql, data_dir))
    assert any(row[-1] for row in actual)


def test_counts_distinct_sites_and_preserves_edge_case_rows(spark):
    rows = [
        (1, "menu\nown\n\nfooter", "a"),
        (2, " footer\r\nmenu\nfooter", "a"),
        (3, "footer", "b"),
        (3, "footer", "b"),
        (3, "menu\nother\nfooter\n", "b"),
        (None, "footer\n\nlast", "c"),
        (5, "menu\nfooter", None),
        (6, None, "c"),
        (7, "", "c"),
        (8, "footer\nx\n" * 50_000, "c"),
    ]
    docs = documents(spark, rows).withColumns(
        {"key": lit(1), "drops": lit(2), "row": lit(3)}
    )
    cleaned = remove_boilerplate(
        docs.withColumn("n_removed_lines", lit("old")), min_sites=3
    )
    assert cleaned.columns == [*docs.columns, "n_removed_lines"]
    assert sorted_tuples(
        cleaned.select("doc_id", "text", "n_removed_lines", "drops")
    ) == sorted_tuples(
        [
            (1, "menu\nown\n", 1, 2),
            (2, "menu", 2, 2),
            (3, "", 1, 2),
            (3, "", 1, 2),
            (3, "menu\nother\n", 1, 2),
            (None, "\nlast", 1, 2),
            (5, "menu", 1, 2),
            (6, None, 0, 2),
            (7, "", 0, 2),
            (8, "x\n" * 50_000, 50_000, 2),
        ]
    )


def test_keep_first_preserves_shared_lines_in_first_document(spark):
    duplicates = [(n, "lead\nbody\nfooter", f"site{n}") for n in (None, 2, 3, 4)]
    docs = documents(spark, [(1, "own\nfooter", None), *duplicates])
    cleaned = remove_boilerplate(docs, min_sites=3, keep_first=True)
    assert sorted_tuples(cleaned.select("doc_id", "text")) == sorted_tuples(
        [(1, "own\nfooter"), (2, "lead\nbody"), (3, ""), (4, ""), (None, "")]
    )


def test_counts_near_threshold_are_exact_with_low_precision_sketch(spark):
    # Line n appears on n sites. A 256-register sketch is off by several sites at counts near 100.
    rows = [
        (site, "\n".join(map(str, range(site, 201))), f"s{site}")
        for site in range(1, 201)
    ]
    actual = find_boilerplate_lines(
        documents(spark, rows), min_sites=100, sketch_bits=8
    ).collect()
    assert len(actual) == 101
    assert {*range(100, 111)} <= {row.sites for row in actual if row.exact}
    assert any(not row.exact for row in actual)


def test_matches_reference_on_random_documents_and_applies_min_words(spark):
    rng = random.Random(0)
    sites_by_line = defaultdict(set)
    lines = ["", " ", *(f"{' ' * (n % 2)}line {n // 2}" for n in range(160))]
    rows = [
        (
            n,
            "\n".join(rng.choices(lines, range(len(lines), 0, -1), k=n % 7)),
            f"s{n % 30}",
        )
        for n in range(300)
    ]
    for _, text, site in rows:
        for line in filter(str.strip, text.split("\n")):
            sites_by_line[line.strip()].add(site)
    expected = []
    for n, text, _ in rows:
        cleaned = "\n".join(
            line for line in text.split("\n") if len(sites_by_line[line.strip()]) < 10
        )
        expected += [(n, cleaned)] * (cleaned == text or len(cleaned.split()) >= 4)
    actual = remove_boilerplate(documents(spark, rows), min_words=4)
    assert 50 < len(expected) < 250 and sorted_tuples(
        actual.select("doc_id", "text")
    ) == sorted_tuples(expected)


def test_skew_join_splits_hot_key_when_broadcast_is_disabled(spark, monkeypatch):
    plans, max_task_fractions = [], []

    def record_plan_and_write(df, write=boilerplate.written):
        df.collect()
        plans.append(get_executed_plan(df))
        if "LeftSemi" in plans[-1]:
            sizes = max(task_read_sizes(df), key=sum)
            max_task_fractions.append(max(sizes) / sum(sizes))
        return write(df)

    monkeypatch.setattr(boilerplate, "written", record_plan_and_write)
    docs = spark.range(0, 6000, numPartitions=8).selectExpr(
        "id AS doc_id",
        r"'menu' || if(id < 500, '\nline ' || id % 50, '') AS text",
        "id AS source",
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }
    with session_settings(spark, skew_join_conf):
        assert find_boilerplate_lines(docs).count() == 51
    [semi_join_plan] = [plan for plan in plans if "LeftSemi" in plan]
    assert "skew=true" in semi_join_plan and max(max_task_fractions) < 0.25


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(documents(spark, [])).collect() == []
