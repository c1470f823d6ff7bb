"""Quality rules: a table of thresholds, compiled into one projection of built-in functions.

Each rule bounds one measure of the text, or the ratio of two. All measures and rules form a single
expression per row, so the job is one scan with no shuffle and no Python in its tasks.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycurves.llm.texts import bind_once, text_or_empty, split_words

PHRASE_WORDS = 3

# The commonest function words of English, French, German and Spanish.
STOP_WORDS = """
    a and are as at be by for from have in is it not of on or that the this to was with
    au avec ce dans de des du en est et il la le les ne par pas pour que qui sur un une
    auf das dem den der die ein eine es für im ist mit nicht sich sie und von zu
    al como con del el las lo los no para por se su una y
""".split()


@dataclass(frozen=True)
class QualityRule:
    """A text breaks the rule if `measure`, divided by `per` if given, lies outside the bounds."""

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def broken(self, measures: Column) -> Column:
        """A value on a bound passes, and so does the ratio of zero to zero."""
        value = measures[self.measure]
        unit = measures[self.per] if self.per else F.lit(1)
        too_low = F.lit(False) if self.least is None else value < unit * self.least
        too_high = F.lit(False) if self.most is None else value > unit * self.most
        return too_low | too_high


RULES = (
    QualityRule("length", "n_words", least=50),
    QualityRule("word_length", "word_chars", per="n_words", least=3, most=10),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("letters", "n_letters", per="word_chars", least=0.6),
    QualityRule("capitals", "n_capitals", per="n_letters", most=0.4),
    QualityRule("stop_words", "n_stop_words", per="n_words", least=0.04),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", most=0.5),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.4),
    QualityRule("line_length", "n_words", per="n_lines", least=3),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Each row's `doc_id`, the measures of its whole text, its `broken_rules`, and `kept`.

    A null text counts as empty: all its measures are 0. Every row is judged on its own, whatever
    its id, and other columns are ignored.
    """
    return docs.select(
        "doc_id", F.inline(F.array(_build_assessment(rules, stop_words)))
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that break no rule, unchanged and with all their columns."""
    return docs.where(_build_assessment(rules, stop_words)["kept"])


def _build_assessment(
    rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    def judged(measures: Column) -> Column:
        names = F.array(*(F.when(rule.broken(measures), rule.name) for rule in rules))
        broken = F.array_compact(names.cast("array<string>"))
        return measures.withField("broken_rules", broken).withField(
            "kept", F.size(broken) == 0
        )

    text = text_or_empty()
    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    measures = bind_once(
        F.struct(split_words(text).alias("words"), worded_lines.alias("lines")),
        lambda split: _compute_measures(
            text, split["words"], split["lines"], stop_words
        ),
    )
    return bind_once(measures, judged)


def _compute_measures(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def characters(pattern: str) -> Column:
        return F.length(F.array_join(F.regexp_extract_all(text, F.lit(pattern), 0), ""))

    def lines_like(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    spellings = sorted({*stop_words, *(word.capitalize() for word in stop_words)})
    word_chars = F.length(F.concat_ws("", words))
    measures = {
        "n_words": F.size(words),
        "word_chars": word_chars,
        "n_symbols": characters("[#*$%&|<>]+"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_phrase_words(words),
        "n_letters": word_chars - characters(r"[^\p{L}\s\p{M}]+"),
        "n_capitals": characters(r"\p{Lu}+"),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(spellings))),
        "n_lines": F.size(lines),
        "n_bullet_lines": lines_like(r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
    }
    return F.struct(
        *(value.cast("long").alias(name) for name, value in measures.items())
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_phrase_words(words: Column) -> Column:
    """How many words lie in a phrase that the text holds twice or more.

    Sorting numbers that hold a phrase's hash and its place rules out most phrases cheaply. The
    rest are compared by their words, so the count is exact.
    """

    def hash_and_place(word: Column, place: Column) -> Column:
        phrase = F.hash(word, *(words[place + step] for step in range(1, PHRASE_WORDS)))
        return F.shiftleft(phrase.cast("long"), 32) + place

    def phrase_and_place(key: Column) -> Column:
        place = key.bitwiseAND(0x7FFFFFFF).cast("int")
        phrase = F.concat_ws(
            " ", *(words[place + step] for step in range(PHRASE_WORDS))
        )
        return F.struct(phrase.alias("phrase"), place.alias("place"))

    def covered(places: Column) -> Column:
        added = F.transform(
            places,
            lambda place, i: F.least(place - F.get(places, i - 1), F.lit(PHRASE_WORDS)),
        )
        return F.aggregate(added, F.lit(0), lambda total, more: total + more)

    openers = F.slice(
        words, 1, F.greatest(F.size(words) - (PHRASE_WORDS - 1), F.lit(0))
    )
    suspects = _items_with_duplicate_key(
        F.transform(openers, hash_and_place), lambda key: F.shiftright(key, 32)
    )
    repeats = _items_with_duplicate_key(
        F.transform(suspects, phrase_and_place), lambda found: found["phrase"]
    )
    return bind_once(F.sort_array(repeats["place"]), covered)


def _items_with_duplicate_key(
    items: Column, leading_key: Callable[[Column], Column]
) -> Column:
    """The items whose key, by which they sort first, another item has too."""

    def beside_an_equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: (leading_key(item) == leading_key(F.get(ordered, i - 1)))
            | (leading_key(item) == leading_key(F.get(ordered, i + 1))),
        )

    return bind_once(F.sort_array(items), beside_an_equal)
