"""Finding credentials in texts, also those that only show as several parts together.

Some patterns are secrets wherever they stand. Others are weak: a user name, a host or a random
string is harmless alone. An interval join reports a weak part only if a complementary part lies
anywhere in the same paragraph: an identifier or endpoint for a secret, and a secret for those.

All of it is built-in functions. The joins move places in texts, once per distinct text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skycurves.llm.texts import bind_once, text_digest, text_or_empty
from skycurves.scaling.frames import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
SCOPE_END = "scope_end"


@dataclass(frozen=True)
class SecretDetector:
    """A part is group `group` of a match of `pattern`, if it has `least` characters or more.

    The group must end where the match ends. Parts are what is linked and redacted. The span that
    is reported is the part too or, with `whole_match`, all of the match.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    least: int = 1
    weak: bool = True
    whole_match: bool = False


def _assignment_pattern(names: str, value: str = "[A-Za-z0-9+/_.=-]+") -> str:
    return rf"""(?i:{names})["']? *+[:=] *+["']?({value})"""


_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_ACCOUNT_NAMES = "user(?:_?name)?|login|(?:client|app|account|key)_?(?:id|name|sid)"
_BASE64 = "[A-Za-z0-9+/_-]"

# Parts that start at the same place are listed in this order.
DETECTORS = (
    SecretDetector(
        "assign",
        SECRET,
        _assignment_pattern(_SECRET_NAMES),
        1,
        6,
        weak=False,
        whole_match=True,
    ),
    SecretDetector("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", weak=False),
    SecretDetector("hex", SECRET, "[0-9a-f]{24,}", weak=False),
    SecretDetector(
        "passcode",
        SECRET,
        _assignment_pattern("pass(?:word|wd)?|pwd|key", r"""[^\s"',;]+"""),
        1,
        4,
    ),
    SecretDetector("url_password", SECRET, r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1),
    SecretDetector(
        "opaque",
        SECRET,
        rf"(?<!{_BASE64})(?={_BASE64}{{32}})[A-Za-z+/_-]*+\d{_BASE64}*=*",
    ),
    SecretDetector(
        "account",
        IDENTIFIER,
        _assignment_pattern(_ACCOUNT_NAMES, "[A-Za-z0-9@_.+-]+"),
        1,
        3,
    ),
    SecretDetector(
        "host",
        ENDPOINT,
        _assignment_pattern("host(?:name)?|server", "[A-Za-z0-9_.:-]+"),
        1,
        3,
    ),
    SecretDetector("url", ENDPOINT, r"://(?:[^\s/@]++@)?([A-Za-z0-9_.:-]+)", 1),
)

_BLANK_LINE = SecretDetector("blank_line", SCOPE_END, r"\n[ \t\r]*+\n")


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[SecretDetector] = DETECTORS,
    reach: int | None = None,
) -> DataFrame:
    """Each row's `doc_id` and `spans`: the `kind`, `start` and `end` of what its text gives away.

    Places count code points from 0, and ends are exclusive. Spans are ordered by start and then as
    their detectors are; those of different kinds may overlap. A null or empty text has none. Every
    row gets the spans of its own text, whatever its id, and other columns are ignored. An `assign`
    span runs from the name that is assigned to, to the end of the value.

    Parts link across their whole paragraph, unless `reach` gives the most characters between them.
    """
    found = F.struct(
        "start", "detector", F.struct("kind", "start", "end").alias("span")
    )
    spans = (
        _find_reported_parts(docs, detectors, reach)
        .withColumn("start", F.col("end") - F.col("span_length"))
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list(found))["span"].alias("spans"))
    )
    return (
        docs.select("doc_id", text_digest().alias("digest"))
        .join(spans, "digest", "left")
        .select("doc_id", F.coalesce("spans", F.array()).alias("spans"))
    )


def redact_secrets(
    docs: DataFrame,
    detectors: Sequence[SecretDetector] = DETECTORS,
    reach: int | None = None,
    marker: str = "[REDACTED]",
) -> DataFrame:
    """All rows and columns, with `marker` in `text` for each run of characters in reported parts.

    An assignment loses its value and keeps its name. Texts without spans, null ones too, stay as
    they are.
    """
    earlier = Window.partitionBy("digest").orderBy("start", "detector")
    hidden_to = F.max("end_byte").over(
        earlier.rowsBetween(Window.unboundedPreceding, -1)
    )
    clear_from = F.coalesce("hidden_to", F.lit(0))
    gap = F.struct(
        clear_from.alias("start"), (F.col("start_byte") - clear_from).alias("length")
    )
    opens_run = F.col("hidden_to").isNull() | (F.col("start_byte") > F.col("hidden_to"))
    cuts = (
        _find_reported_parts(docs, detectors, reach)
        .withColumn("hidden_to", hidden_to)
        .groupBy("digest")
        .agg(
            F.sort_array(F.collect_list(F.when(opens_run, gap))).alias("gaps"),
            F.max("end_byte").alias("tail"),
        )
    )

    # Cutting by characters would scan the text from its start for every gap.
    def around_markers(encoded: Column) -> Column:
        kept = F.transform(
            "gaps", lambda gap: F.substr(encoded, gap["start"] + 1, gap["length"])
        )
        tail = F.substr(encoded, F.col("tail") + 1)
        return F.concat_ws(marker, kept.cast("array<string>"), tail.cast("string"))

    text = F.col("row.text")
    redacted = bind_once(text.cast("binary"), around_markers)
    updated = F.col("row").withField(
        "text", F.when(F.isnull("tail"), text).otherwise(redacted)
    )
    return (
        docs.select(F.struct("*").alias("row"), text_digest().alias("digest"))
        .join(cuts, "digest", "left")
        .select(updated.alias("row"))
        .select("row.*")
    )


def _find_reported_parts(
    docs: DataFrame, detectors: Sequence[SecretDetector], reach: int | None
) -> DataFrame:
    """The strong parts, and the weak ones that have a complementary part."""
    parts = materialize(_extract_parts(docs, [*detectors, _BLANK_LINE]))
    linked = (
        _link_parts_in_paragraph(parts)
        if reach is None
        else _link_parts_by_distance(parts, reach)
    )
    return parts.where("NOT weak").unionByName(linked)


def _link_parts_in_paragraph(parts: DataFrame) -> DataFrame:
    """The weak parts with a complementary part wholly before or after them in their paragraph.

    The earliest end and the latest start of the other side decide that, so no pairs are formed.
    """
    sides = parts.groupBy(
        "digest", "scope", (F.col("role") != SECRET).alias("for_secret")
    ).agg(F.min("end").alias("first_end"), F.max("start").alias("last_start"))
    complements = F.expr(
        f"""a.digest = b.digest AND a.scope = b.scope AND (a.role = '{SECRET}') = b.for_secret
        AND (b.first_end <= a.start OR a.end <= b.last_start)"""
    )
    return (
        parts.where("weak").alias("a").join(sides.alias("b"), complements, "left_semi")
    )


def _link_parts_by_distance(parts: DataFrame, reach: int) -> DataFrame:
    """The weak parts within reach of a complementary part in their paragraph.

    The join's key holds a stretch of the text, so a part meets only the few parts around it.
    """

    def in_stretches(parts: DataFrame, margin: int) -> DataFrame:
        first = F.floor((F.col("start") - margin) / (reach + 1))
        last = F.floor((F.col("end") + margin) / (reach + 1))
        return parts.withColumn("stretch", F.explode(F.sequence(first, last)))

    complements = F.expr(
        f"""a.digest = b.digest AND a.scope = b.scope AND a.stretch = b.stretch
        AND (a.role = '{SECRET}') != (b.role = '{SECRET}')
        AND greatest(a.start - b.end, b.start - a.end) BETWEEN 0 AND {reach:d}"""
    )
    candidates = in_stretches(parts.where("weak"), reach).alias("a")
    linked = candidates.join(
        in_stretches(parts, 0).alias("b"), complements, "left_semi"
    )
    return linked.drop("stretch").distinct()


def _extract_parts(docs: DataFrame, detectors: Sequence[SecretDetector]) -> DataFrame:
    """The parts of every distinct text, each with its place and the number of its paragraph.

    A weak part inside a strong one says nothing new, and is left out.
    """
    matches = F.concat(
        *(_extract_matches(number, each) for number, each in enumerate(detectors))
    )
    of_kind = Window.partitionBy("digest", "detector").orderBy("pos")
    in_text = Window.partitionBy("digest").orderBy("start")
    return (
        docs.select(text_digest().alias("digest"), text_or_empty().alias("text"))
        .select("digest", F.posexplode(matches))
        .select("digest", "pos", "col.*")
        .distinct()
        .repartition("digest")
        .withColumn("end", F.sum("advance").over(of_kind))
        .withColumn("end_byte", F.sum("advance_bytes").over(of_kind))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("start_byte", F.col("end_byte") - F.col("bytes"))
        .where("long_enough")
        .withColumn("scope", F.count_if(F.col("role") == SCOPE_END).over(in_text))
        .withColumn("strong_to", F.max(F.expr("if(weak, 0, end)")).over(in_text))
        .where((F.col("role") != SCOPE_END) & F.expr("NOT weak OR end > strong_to"))
        .drop(
            "pos",
            "advance",
            "advance_bytes",
            "length",
            "bytes",
            "long_enough",
            "strong_to",
        )
    )


def _extract_matches(number: int, detector: SecretDetector) -> Column:
    """A detector's matches in `text`, each with how far its end lies beyond the previous end."""
    pattern = F.lit(detector.pattern)

    def described(found: Column, before: Column, part: Column) -> Column:
        return F.struct(
            F.lit(number).alias("detector"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.role).alias("role"),
            F.lit(detector.weak).alias("weak"),
            (F.length(before) + F.length(found)).alias("advance"),
            (F.octet_length(before) + F.octet_length(found)).alias("advance_bytes"),
            F.length(part).alias("length"),
            F.length(found if detector.whole_match else part).alias("span_length"),
            F.octet_length(part).alias("bytes"),
            (F.length(part) >= detector.least).alias("long_enough"),
        )

    def placed(matches: Column) -> Column:
        around = F.arrays_zip(
            matches.alias("found"),
            F.slice(F.split("text", pattern), 1, F.size(matches)).alias("before"),
            F.regexp_extract_all("text", pattern, detector.group).alias("part"),
        )
        parts = F.transform(
            around, lambda at: described(at["found"], at["before"], at["part"])
        )
        return F.when(F.size(matches) > 0, parts).otherwise(F.array())

    return bind_once(F.regexp_extract_all("text", pattern, 0), placed)
