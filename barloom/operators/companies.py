"""Entity resolution: track companies across symbol changes by fuzzy matching listing names."""

from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    md5,
    nvl,
    regexp_extract_all,
    struct,
    to_json,
    translate,
)

from barloom.functions.aggregates import merged_span, span
from barloom.functions.clock import market_day
from barloom.functions.symbols import base_symbol, is_delisted
from barloom.model import BAR_TYPE_KEYS, HOLDER_COLUMNS
from barloom.plans.joins import interval_join, lookup_join
from barloom.plans.scratch import written
from barloom.plans.similarity import cluster_similar_sets
from barloom.plans.windows import ticker_window

# Corporate suffixes, which do not help identify a company.
COMPANY_STOP_WORDS = ("inc", "corp", "ltd", "holdings", "group")


def link_companies(
    listings: DataFrame, min_similarity: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Assign each distinct stock listing to a company, regardless of tickers and dates.

    Two listings match if the Jaccard similarity of their name trigrams is at least
    ``min_similarity``, and a company is a connected component of matches. An empty normalized name
    matches nothing. ``company_id`` is a hash of the company's lexicographically smallest name, so
    it is stable until a smaller name is added. ``first_ticker`` has the earliest start date and
    ``latest_ticker`` the latest end date, with ties broken by the smallest ticker. ``symbols``
    counts the company's distinct tickers.
    """
    columns = ["ticker", *HOLDER_COLUMNS]
    stocks = listings.filter("asset_type = 'stock'").select(columns).distinct()
    stocks = written(
        stocks.withColumn("name", normalize_company_name(col("full_name")))
    )
    trigrams = "transform(sequence(1, length(name)), at -> substring(' ' || name || ' ', at, 3))"
    names = stocks.filter("name != ''").select("name").distinct()
    names = written(
        names.selectExpr("name", f"sort_array(array_distinct({trigrams})) AS tokens")
    )
    names = written(
        names.join(cluster_similar_sets(names, min_similarity), "tokens").drop("tokens")
    )
    company_ids = names.groupBy("group").agg(md5(F.min("name")).alias("company_id"))
    ids_by_name = lookup_join(names, company_ids, ["group"]).drop("group")

    fallback_id = md5(to_json(struct(*columns)))
    linked = lookup_join(stocks, ids_by_name, ["name"], "left")
    linked = written(
        linked.select(*columns, nvl("company_id", fallback_id).alias("company_id"))
    )
    companies = linked.groupBy("company_id").agg(
        expr("min(struct(start_date, ticker)).ticker AS first_ticker"),
        expr(
            "min(struct(-unix_date(end_date) AS age, ticker)).ticker AS latest_ticker"
        ),
        count_distinct("ticker").alias("symbols"),
    )
    return lookup_join(linked, companies, ["company_id"])


def normalize_company_name(name: Column) -> Column:
    """Lowercase ASCII letters, tokenize, drop ``COMPANY_STOP_WORDS`` and join with single spaces."""
    lowercased = translate(name, ascii_uppercase, ascii_lowercase)
    words = regexp_extract_all(lowercased, lit(r"[a-z0-9[^\x00-\x7F]]+"), 0)
    return array_join(
        F.filter(words, lambda word: ~word.isin(*COMPANY_STOP_WORDS)), " "
    )


def with_company(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Join each stock bar to every company from `link_companies` listed under its symbol that day.

    Delisted tickers match delisted listings, and other tickers match active ones. Adds
    ``company_id`` and ``latest_ticker``, and drops bars with no matching listing.
    """
    join_keys = ["symbol", "is_delisted"]
    company_columns = ["company_id", "latest_ticker"]
    # A company's listings of a symbol may overlap, so trim each to start after the earlier ones end.
    listing_window = ticker_window("is_delisted", "company_id").orderBy(
        "start_date", "end_date"
    )
    max_previous_end = F.max("end_date").over(
        listing_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = companies.filter("start_date <= end_date").select(
        col("ticker").alias("symbol"),
        "is_delisted",
        *company_columns,
        greatest("start_date", max_previous_end + 1).alias("valid_from"),
        col("end_date").alias("valid_to"),
    )
    ticker = col("ticker")
    stocks = bars.filter("asset_type = 'stock'").withColumns(
        {"symbol": base_symbol(ticker), "is_delisted": is_delisted(ticker)}
    )
    intervals = intervals.filter("valid_from <= valid_to")
    return interval_join(stocks, intervals, join_keys, market_day()).drop(*join_keys)


def compute_company_spans(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the span and number of distinct ``tickers`` per company and bar type."""
    group_keys = ["company_id", "latest_ticker", *BAR_TYPE_KEYS]
    ticker_spans = (
        with_company(bars, companies).groupBy(*group_keys, "ticker").agg(*span())
    )
    return ticker_spans.groupBy(group_keys).agg(
        *merged_span(), count("*").alias("tickers")
    )
