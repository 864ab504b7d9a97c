"""Judging documents by a table of thresholds, compiled into one expression of built-in functions.

The measures follow those of Rae et al., "Scaling Language Models" (2021). There is no shuffle and
no Python on the executors, and the time for a text grows no faster than sorting its words.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat_ws,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from barloom.llm.columns import let, sanitize_text, split_words

# The most common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the be is are was to of and a in that have it for not on with as by this
    der die das den und ist nicht ein eine zu von mit auf für im sich
    le la les de des du et un une est que qui en dans pour pas
    el los las del y es se por con para una no
    """.split())

_REPEAT_WINDOW = 5


class QualityRule(NamedTuple):
    """A document of ``from_words`` or more words fails if ``measure`` is outside these bounds."""

    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


RULES = (
    QualityRule("n_words", least=10),
    QualityRule("mean_word_length", least=2, most=12),
    QualityRule("symbol_ratio", most=0.2),
    QualityRule("stop_word_ratio", least=0.02, from_words=50),
    QualityRule("shouted_word_ratio", most=0.5),
    QualityRule("repeat_word_ratio", most=0.2),
    QualityRule("dup_line_ratio", most=0.5),
    QualityRule("bullet_line_ratio", most=0.9, from_words=50),
    QualityRule("ellipsis_line_ratio", most=0.5, from_words=50),
)

# Each ratio as the count that is divided and the count that divides it.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "shouted_word_ratio": ("n_shouted_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
COUNTS = tuple(
    dict.fromkeys(count for pair in RATIOS.values() for count in reversed(pair))
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the struct ``quality``: every count in `COUNTS`, ``failed_rules`` and ``kept``.

    Words lie between ASCII blanks. Lines end at ``\\n`` and count only if they have a word.
    ``n_symbols`` counts the characters ``#*$%&|<>``, ``n_dup_lines`` the lines equal to an earlier
    one, and ``n_repeat_words`` the words inside any five-word window that the text has twice.

    A null text is an empty one. A value on a bound passes, and so does a ratio to a count of zero.
    Rows are judged one by one, so repeats fare alike. A column named ``quality`` is replaced.
    A very long text is judged whole, and an empty table stays empty.
    """

    def verdict(counts: Column) -> Column:
        failures = [when(_violates_rule(rule, counts), rule.measure) for rule in rules]
        failed = array_compact(array(*failures).cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    counts = let(sanitize_text(), lambda text: _compute_text_counts(text, stop_words))
    return docs.withColumn("quality", let(counts, verdict))


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that `assess` keeps, with their columns as they were."""
    rows = docs.select("text", struct("*").alias("row"))
    return (
        assess_quality(rows, rules, stop_words).filter("quality.kept").select("row.*")
    )


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    if rule.measure in RATIOS:
        value = try_divide(*(counts[name] for name in RATIOS[rule.measure]))
    elif rule.measure in COUNTS:
        value = counts[rule.measure]
    else:
        raise ValueError(f"{rule.measure!r} is none of {', '.join([*COUNTS, *RATIOS])}")
    outside = (value < lit(rule.least)) | (value > lit(rule.most))
    return outside & (counts["n_words"] >= rule.from_words)


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    spellings = sorted(
        {s for word in stop_words for s in (word, word.capitalize(), word.upper())}
    )

    def count(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(spellings))),
            "n_shouted_words": _count_matches(words, r"^\p{Lu}{2}\P{Ll}*+$"),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": _count_matches(lines, r"^\s*+[-*•‣◦]\s"),
            "n_ellipsis_lines": _count_matches(lines, r"(\.\.\.|…)\s*+$"),
        }
        return struct(*(counts[name].cast("long").alias(name) for name in COUNTS))

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        split_words(text), lambda words: let(lines, lambda lines: count(words, lines))
    )


def _count_matches(strings: Column, pattern: str) -> Column:
    return size(F.filter(strings, lambda string: string.rlike(pattern)))


def _count_repeated_words(words: Column) -> Column:
    """Sort the windows so that equal ones are neighbours, and measure the union of their spans.

    Most texts repeat no window, which their hashes prove without any sorting.
    """
    starts = sequence(lit(0), size(words) - _REPEAT_WINDOW)

    def window(start: Column) -> list[Column]:
        return [words[start + step] for step in range(_REPEAT_WINDOW)]

    def spelled(start: Column) -> Column:
        return struct(
            concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    def twins(windows: Column) -> Column:
        def has_twin(own: Column, place: Column) -> Column:
            before, after = (get(windows, place + step)["words"] for step in (-1, 1))
            return (own["words"] == before) | (own["words"] == after)

        return sort_array(F.filter(windows, has_twin)["start"])

    def covered(repeats: Column) -> Column:
        def own_words(start: Column, place: Column) -> Column:
            return F.least(get(repeats, place + 1) - start, lit(_REPEAT_WINDOW))

        return aggregate(transform(repeats, own_words), lit(0), lambda a, b: a + b)

    hashes = transform(starts, lambda start: xxhash64(*window(start)))
    return (
        when(size(words) <= _REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) > size(words) - _REPEAT_WINDOW, 0)
        .otherwise(let(let(sort_array(transform(starts, spelled)), twins), covered))
    )
