"""Collocation extraction: find phrases whose words co-occur far more often than by chance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from barloom.llm.phrase_graph import count_phrases, build_phrase_graph
from barloom.plans.joins import lookup_join
from barloom.plans.ranks import with_rank
from barloom.plans.scratch import written


def find_collocations(
    docs: DataFrame, min_count: int = 100, longest: int = 5, absorb_percent: int = 100
) -> DataFrame:
    """Score phrases of 2 to ``longest`` words that occur at least ``min_count`` times per ``lang``.

    See `build_phrase_graph` for how text is split, and `score_phrases` for the output.

    A null ``lang`` is treated as ``und``. Null or empty text has no words, and long text is not
    truncated. Duplicate rows each count, extra columns are ignored, and empty input gives no rows.
    """
    counts = count_phrases(build_phrase_graph(docs, longest), min_count, longest)
    return score_phrases(counts, absorb_percent)


def score_phrases(counts: DataFrame, absorb_percent: int = 100) -> DataFrame:
    """Score each phrase from `count_phrases` by its minimum lift over all two-way splits.

    A phrase that occurs ``a`` times among ``n`` words is split into two parts, which occur ``l``
    and ``r`` times. Its ``score`` is the minimum ``1000 * a * n // (l * r)`` over all splits, in
    exact arithmetic, and ``cut`` is the number of words before the first split with that score. A
    phrase is dropped if one longer phrase covers at least ``absorb_percent`` of its occurrences.
    """
    splits = (
        counts.filter("words > 1")
        .selectExpr(
            "*", "split(phrase, ' ') AS parts", "explode(sequence(1, words - 1)) AS cut"
        )
        .selectExpr(
            "lang",
            "phrase",
            "count AS a",
            "cut",
            "array_join(slice(parts, 1, cut), ' ') AS head",
            "array_join(slice(parts, cut + 1, words), ' ') AS tail",
        )
    )
    # The most frequent longer phrase containing a given phrase has it as a prefix or suffix.
    subphrases = splits.selectExpr("lang", "explode(array(head, tail)) AS phrase", "a")
    max_containing_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("a").alias("within")
    )

    for part_col, count_col in (("head", "l"), ("tail", "r")):
        part_counts = counts.selectExpr(
            "lang", f"phrase AS {part_col}", f"count AS {count_col}"
        )
        # Materialize so that Spark can split a join skewed by a word that ends many phrases.
        splits = written(splits.join(part_counts, ["lang", part_col]))
    splits = lookup_join(
        splits, counts.filter("words = 0").selectExpr("lang", "count AS n"), ["lang"]
    )
    score_sql = "1000 * a::decimal(19, 0) * n div (l::decimal(19, 0) * r)"
    min_scores = splits.groupBy("lang", "phrase", "a", "n").agg(
        expr(f"min(struct({score_sql} AS score, cut, l, r)) AS weakest")
    )
    return (
        min_scores.join(max_containing_counts, ["lang", "phrase"], "left")
        .filter(f"within IS NULL OR 100 * within < {absorb_percent} * a")
        .select("*", "weakest.*")
        .select("lang", "phrase", "a", "l", "r", "n", "score", "cut")
    )


def get_top_phrases(scored: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` phrases per ``lang``, with a 1-based ``rank``.

    Phrases are ordered by descending score, then descending ``a``, then byte order. Ranking is
    spread across tasks even when one language has most of the phrases.
    """
    with_sort_keys = scored.withColumns(
        {"weakness": -col("score"), "rarity": -col("a")}
    )
    ranked = with_rank(with_sort_keys, ["lang"], ["weakness", "rarity", "phrase"])
    return ranked.filter(col("rank") <= count).select(
        "lang", "rank", *scored.drop("lang").columns
    )
