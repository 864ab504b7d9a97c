"""Score document toxicity by matching clauses against a weighted grammar.

The default grammar needs no labels. Given labelled data, `fit` learns a corpus-specific insult
lexicon, in any language, and fits the pattern weights.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import lru_cache
from itertools import groupby
from math import log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    explode,
    expr,
    get,
    inline,
    lit,
    lower,
    nvl,
    octet_length,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from barloom.llm.batches import map_column
from barloom.llm.columns import let, sanitize_text
from barloom.llm.toxic_grammar import (
    END,
    INSULT,
    LEXICON,
    PATTERN_WEIGHTS,
    QUOTE,
    THREAT,
    WORD,
    build_grammar,
)
from barloom.plans.scratch import written

_TOKEN = re.compile(r"""[^\W\d_]+|['’]t\b|[.!?;\n"“”„«»]""")
# An opening quote must not follow a letter or digit, and must be closed on the same line.
_QUOTATION = re.compile(r"""(?<!\w)(?:["“„](?!\s)|[«»])[^"“”„«»\n]*["“”«»]""")
_STEM_LENGTHS = range(4, 9)
# Longer texts have more chance matches, so evidence is divided by sqrt(length in these units).
_TOKENS_PER_UNIT = 100

# Assumed fraction of an insult's occurrences that are in toxic texts. The prior log odds are low
# because few words are insults.
_TOXIC_SHARE_OF_INSULTS = 0.9
_INSULT_LOG_ODDS = -7.0
_MIN_CONFIDENCE = 0.25
_PRIOR_PRECISION = 0.5

_CLAUSES_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "weight": pa.float64()})
)


@dataclass(frozen=True)
class ToxicityModel:
    """Pattern weights and bias in log odds, plus additional insults mapped to their confidence.

    An insult ending in ``*`` matches any word with that prefix.
    """

    weights: Mapping[str, float] = field(default_factory=PATTERN_WEIGHTS.copy)
    bias: float = -3.0
    insults: Mapping[str, float] = field(default_factory=dict)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Replace ``text`` with a toxicity ``score`` from 0 to 1 and two explanatory columns.

    ``clauses`` holds the span (in code points) and weight of each matched clause, and ``evidence``
    the length-normalised count of each pattern. Only the text is used. A null or empty text has no
    clauses and is scored on the bias alone; long texts are not truncated. Rows are scored
    independently, so duplicates are preserved and empty input gives empty output. Other columns
    pass through unless their names collide with the three output columns.
    """
    weights = np.array([model.weights[pattern] for pattern in PATTERN_WEIGHTS])

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        matcher = _GrammarMatcher(model.insults)
        evidence = np.zeros((len(texts), len(weights)))
        weighted_clauses = []
        for row, text in enumerate(texts.to_pylist()):
            clauses, num_tokens = matcher.read(text)
            weighted_clauses.append(
                [(start, end, counts @ weights) for start, end, counts in clauses]
            )
            length_units = 1 + num_tokens / _TOKENS_PER_UNIT
            evidence[row] = sum(counts for *_, counts in clauses) / sqrt(length_units)
        return [
            pa.array(_logistic(model.bias + evidence @ weights)),
            pa.array(weighted_clauses, _CLAUSES_TYPE),
            pa.StructArray.from_arrays(list(evidence.T.copy()), list(PATTERN_WEIGHTS)),
        ]

    schema = (
        "score double, clauses array<struct<start: long, end: long, weight: double>>, "
        f"evidence struct<{', '.join(f'{pattern}: double' for pattern in PATTERN_WEIGHTS)}>"
    )
    return map_column(
        docs.withColumn("text", sanitize_text()), "text", score_batch, schema, 32 << 20
    )


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 30_000) -> ToxicityModel:
    """Fit a model to ``labels`` ``(doc_id, toxic)``, sampling up to ``max_rows`` documents by hash.

    ``max_rows`` bounds how much data is broadcast and collected. Null ids and labels are ignored,
    and conflicting labels resolve to toxic. Documents are deduplicated by id, keeping the text that
    sorts first. Returns the default model unless the sample has text from both toxic and clean
    documents.
    """
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_rows)
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    grouped_docs = texts.join(broadcast(doc_labels), "doc_id").groupBy(
        "doc_id", "toxic"
    )
    sample = written(grouped_docs.agg(F.min("text").alias("text")))

    class_bytes = dict(
        sample.groupBy("toxic").agg(F.sum(octet_length("text"))).collect()
    )
    if not (class_bytes.get(True) and class_bytes.get(False)):
        return ToxicityModel()
    model = ToxicityModel(
        insults=_learn_insult_lexicon(
            sample, class_bytes[True] / sum(class_bytes.values())
        )
    )
    training_df = score_toxicity(sample, model).select("doc_id", "toxic", "evidence.*")
    _, is_toxic, *evidence = map(
        np.asarray, training_df.toArrow().sort_by("doc_id").columns
    )
    features = np.column_stack([np.ones(len(is_toxic)), *evidence])
    prior = np.array([model.bias, *PATTERN_WEIGHTS.values()])
    # A pattern absent from the training data keeps its prior weight. Rescale the prior so that this
    # weight outweighs the fitted bias as it did the default bias.
    prior *= max(_fit_logistic_regression(features, is_toxic, prior)[0] / model.bias, 1)
    bias, *weights = _fit_logistic_regression(features, is_toxic, prior).tolist()
    return replace(model, bias=bias, weights=dict(zip(PATTERN_WEIGHTS, weights)))


class _GrammarMatcher:
    """Maps the tokens of a text to symbols and matches them against the grammar."""

    def __init__(self, insults: Mapping[str, float]):
        self._grammar = build_grammar()

        @lru_cache(maxsize=1 << 18)
        def classify_token(token: str) -> tuple[int, float]:
            word = token.lower()
            if word in LEXICON:
                return LEXICON[word], 1.0
            if word[: _STEM_LENGTHS[0]] not in insult_prefixes:
                return WORD, 1.0
            terms = [word, *(f"{word[:length]}*" for length in _STEM_LENGTHS)]
            confidence = max(insults.get(term, 0.0) for term in terms)
            return (INSULT, confidence) if confidence else (WORD, 1.0)

        insult_prefixes = {term[: _STEM_LENGTHS[0]] for term in insults}
        self._entry = classify_token

    def read(self, text: str) -> tuple[list[tuple[int, int, np.ndarray]], int]:
        """Return the span and pattern counts of each matched clause, and the total token count."""
        entries = list(map(self._entry, _TOKEN.findall(text)))
        has_abusive_token = any(
            symbol in (INSULT, THREAT) for symbol, _ in set(entries)
        )
        return (list(self._clauses(text, entries)) if has_abusive_token else []), len(
            entries
        )

    def _clauses(
        self, text: str, entries: list[tuple[int, float]]
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        spans = [token.span() for token in _TOKEN.finditer(text)]
        paired_quotes = {
            pos for m in _QUOTATION.finditer(text) for pos in (m.start(), m.end() - 1)
        }
        symbols = [
            WORD if symbol == QUOTE and start not in paired_quotes else symbol
            for (symbol, _), (start, _) in zip(entries, spans)
        ]
        boundaries = [
            -1,
            *(i for i, symbol in enumerate(symbols) if symbol == END),
            len(symbols),
        ]
        path = self._grammar.run(symbols)
        for clause_idx, matches in groupby(
            path, lambda match: bisect_left(boundaries, match[0])
        ):
            pattern_counts = dict.fromkeys(PATTERN_WEIGHTS, 0.0)
            for token_idx, pattern in matches:
                pattern_counts[pattern] += entries[token_idx][1]
            first = spans[boundaries[clause_idx - 1] + 1]
            last = spans[boundaries[clause_idx] - 1]
            yield first[0], last[1], np.array([*pattern_counts.values()])


def _learn_insult_lexicon(sample: DataFrame, toxic_share: float) -> dict[str, float]:
    """Return the words and stems significantly overrepresented in toxic texts, with confidences.

    In toxic texts, a word counts at most once per document and once per context (the previous and
    next word). Otherwise a few duplicates of one text would make its rare words look like insults.
    """

    def add_context_hashes(words: Column) -> Column:
        def build_occurrence(word: Column, index: Column) -> Column:
            context = xxhash64(get(words, index - 1), get(words, index + 1))
            return struct(word.alias("word"), context.alias("context"))

        return transform(words, build_occurrence)

    words = regexp_extract_all(lower("text"), lit(r"\p{L}+"), 0)
    stems = (
        f"if(length(word) >= {n}, left(word, {n}) || '*', NULL)" for n in _STEM_LENGTHS
    )
    term = expr(f"explode(array_compact(array(word, {', '.join(stems)})))")
    toxic_counts = (
        sample.filter("toxic")
        .select("doc_id", inline(let(words, add_context_hashes)))
        .groupBy("word", "context")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("word")
        .agg(count_distinct("doc_id").alias("uses"), F.min("doc_id"), F.max("doc_id"))
        .toDF("word", "uses", "first_doc", "last_doc")
        .withColumn("term", term)
        .groupBy("term")
        .agg(
            F.sum("uses").alias("toxic"),
            expr("min(first_doc) < max(last_doc) AS several_docs"),
            expr("count(*) > 1 AS several_words"),
        )
        .filter("several_docs AND (several_words OR NOT endswith(term, '*'))")
    )
    clean_counts = (
        sample.filter("NOT toxic")
        .select(explode(words).alias("word"))
        .groupBy("word")
        .count()
    )
    clean_counts = (
        clean_counts.withColumn("term", term)
        .groupBy("term")
        .agg(F.sum("count").alias("clean"))
    )

    insult_toxic_share = toxic_share + (1 - toxic_share) * _TOXIC_SHARE_OF_INSULTS
    log_odds = (
        _INSULT_LOG_ODDS
        + col("toxic") * log(insult_toxic_share / toxic_share)
        + nvl("clean", lit(0)) * log((1 - insult_toxic_share) / (1 - toxic_share))
    )
    scored = toxic_counts.join(clean_counts, "term", "left").select(
        "term", log_odds.alias("log_odds")
    )
    likely_insults = scored.filter(
        col("log_odds") >= log(_MIN_CONFIDENCE / (1 - _MIN_CONFIDENCE))
    )
    return {
        term: float(_logistic(log_odds)) for term, log_odds in likely_insults.collect()
    }


def _logistic(log_odds: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with a Gaussian prior, using Newton's method with step halving."""

    def compute_loss(weights: np.ndarray) -> float:
        log_loss = np.logaddexp(0, np.where(labels, -1, 1) * (features @ weights)).sum()
        return log_loss + _PRIOR_PRECISION * np.square(weights - prior).sum() / 2

    weights, step = prior, np.inf
    while np.abs(step).max() > 1e-6:
        scores = _logistic(features @ weights)
        gradient = features.T @ (scores - labels) + _PRIOR_PRECISION * (weights - prior)
        hessian = (features.T * (scores * (1 - scores))) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_PRECISION * np.eye(len(prior)), gradient
        )
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
    return weights
