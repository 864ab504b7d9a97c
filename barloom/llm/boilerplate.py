"""Removal of lines that recur across many sites, such as cookie notices and licence footers.

The threshold applies to distinct sites, not occurrences: a line that one site repeats on a million
pages is kept. Only built-in Spark functions are used.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    md5,
    nvl,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from barloom.llm.columns import ASCII_WHITESPACE, document_key, let, split_words
from barloom.plans.scratch import written

# Estimates within this many standard errors of the threshold are verified with an exact count.
_SKETCH_ERROR_MARGIN = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    site: Column | str = "source",
    sketch_bits: int = 12,
    count_as: str | None = "n_removed_lines",
    keep_first: bool = False,
    min_words: int = 0,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` distinct sites from every ``text``.

    Lines are split on ``\\n`` and compared after trimming whitespace. Blank lines are kept. All
    columns are preserved, and the number of removed lines is written to the ``count_as`` column,
    overwriting any column of that name. With ``keep_first``, a line is kept in the document with
    the lowest non-null ``doc_id`` that contains it, so a widely syndicated article is not lost
    entirely. A row is dropped only if it has lines removed and fewer than ``min_words`` words left.

    Null text stays null, long text is not truncated, and text that is entirely boilerplate becomes
    empty. Null sites are not counted, but their documents are still cleaned. Duplicate rows are
    kept and do not affect site counts. Empty input produces empty output.
    """
    lines = written(_explode_line_hashes(docs, site))
    lines_to_drop = lines.join(
        _find_frequent_lines(lines, min_sites, sketch_bits), "line_hash"
    )
    if keep_first:
        lines_to_drop = lines_to_drop.filter("(key.doc_id = first_id) IS NOT TRUE")
    # Each group holds only one document's line numbers; the text itself is shuffled at most once.
    drops_by_doc = lines_to_drop.groupBy("key").agg(
        collect_set("line_no").alias("drops")
    )
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    cleaned_text = when(isnull("drops"), col("row.text")).otherwise(
        let(split("row.text", "\n"), lambda lines: _drop_lines(lines, col("drops")))
    )
    row = col("row").withField("text", cleaned_text)
    if count_as:
        row = row.withField(count_as, nvl(array_size("drops"), lit(0)).cast("long"))
    result = keyed_docs.join(drops_by_doc, "key", "left").select(
        row.alias("row"), "drops"
    )
    if min_words:
        has_min_words = (
            size(split_words(col("row.text"), most=min_words + 2)) >= min_words
        )
        result = result.filter(isnull("drops") | has_min_words)
    return result.select("row.*")


def find_boilerplate_lines(
    docs: DataFrame,
    min_sites: int = 10,
    site: Column | str = "source",
    sketch_bits: int = 12,
) -> DataFrame:
    """Return the lines that `remove_boilerplate` removes, identified by their MD5 ``line_hash``.

    ``sites`` is an exact count if ``exact`` is true, and otherwise an estimate well above the
    threshold. ``first_id`` is the lowest ``doc_id`` that contains the line.
    """
    return _find_frequent_lines(
        written(_explode_line_hashes(docs, site)), min_sites, sketch_bits
    )


def _explode_line_hashes(docs: DataFrame, site: Column | str) -> DataFrame:
    # Compute the key in a separate select from the explode to avoid rehashing the text per line.
    keyed_docs = docs.select(
        document_key().alias("key"),
        when(isnotnull(site), xxhash64(site)).alias("site"),
        "text",
    )
    exploded = keyed_docs.select(
        "key", "site", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    trimmed_line = btrim("line", lit(ASCII_WHITESPACE))
    return exploded.filter(trimmed_line != "").select(
        "key", "site", "line_no", unhex(md5(trimmed_line)).alias("line_hash")
    )


def _find_frequent_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Find frequent lines using HyperLogLog site estimates, with exact counts near the threshold.

    Sketches have a fixed size and merge map-side, so a line on every page does not become a hot
    key. A borderline line has about ``min_sites`` sites, which bounds its exact count. The join
    that selects those lines reads one row per line and site, and is materialized so that Spark can
    split it.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be at least 1")
    margin = ceil(_SKETCH_ERROR_MARGIN * 1.04 * 2 ** (-sketch_bits / 2) * min_sites) + 1
    site_count = col("sites")
    first_id = F.min("key.doc_id").alias("first_id")
    approx_counts = written(
        lines.groupBy("line_hash")
        .agg(
            hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("sites"),
            first_id,
        )
        .filter(site_count >= min_sites - margin)
    )
    above_margin = approx_counts.filter(site_count > min_sites + margin)
    borderline = approx_counts.filter(site_count <= min_sites + margin)
    line_sites = lines.groupBy("line_hash", "site").agg(first_id)
    exact_counts = (
        written(line_sites.join(borderline, "line_hash", "left_semi"))
        .groupBy("line_hash")
        .agg(count("site").alias("sites"), F.min("first_id").alias("first_id"))
        .filter(site_count >= min_sites)
    )
    return written(
        above_margin.withColumn("exact", lit(False)).union(
            exact_counts.withColumn("exact", lit(True))
        )
    )


def _drop_lines(lines: Column, drops: Column) -> Column:
    retained_line_nos = array_except(sequence(lit(0), size(lines) - 1), drops)
    return array_join(
        transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
    )
