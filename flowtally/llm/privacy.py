"""Finding and masking personal data, and the terms that would give it away, with built-in functions only.

Patterns find the protected entities: e-mail addresses, IP addresses, card numbers and phone numbers. Masking them
is not enough if a rare name beside one leads straight back to it. So, after Sánchez and Batet (2016), the corpus
tells what share of an entity's information a term discloses::

    disclosure = PMI(entity; term) / IC(entity) = log(p(entity | term) / p(entity)) / -log(p(entity))

It is 1 for a term that occurs only with the entity, and 0 for one that is independent of it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.arrays import array_sum, let, array_scan
from flowtally.llm.columns import (
    PASSTHROUGH_PREFIX,
    find_all,
    fingerprint,
    restore_columns,
    stash_columns,
    clean_text,
)
from flowtally.plans.lookup import LookupTable
from flowtally.plans.reuse import materialize, with_column_no_pushdown
from flowtally.plans.skew import splittable_join

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
# The term under which an entity's own sightings are counted.
ENTITY_SENTINEL_TERM = ""
REMOVED, GENERALISED = "revealing", "suggestive"
SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class DisclosurePolicy:
    """When a term counts as disclosing an entity.

    The two co-occur in a document that holds both, and must do so in ``min_texts`` different texts. One is the
    cautious choice, since most people are named only once; more spares rare words that stand there by chance.
    A single text would tie all of its rare words to the entity, so it suffices only for a term that lies within
    ``context_chars`` code points of the entity, whatever stands between them.
    """

    generalise_at: float = 0.8
    remove_at: float = 0.95
    context_chars: int = 200
    min_texts: int = 1


@dataclass(frozen=True)
class Detector:
    """Matches of ``pattern`` that pass ``is_valid``. Texts without the string ``needs`` aren't searched."""

    pattern: str
    needs: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(address: Column) -> Column:
    return F.forall(F.split(address, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (1 + place % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = array_sum(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    )
    return F.when(F.length(_extract_digits(value)).between(13, 19), checksum % 10 == 0)


# Possessive repeats, and look-behinds that let a match begin only where a run does, change no match. They keep the
# search linear, and off the stack, on runs of millions of letters or digits.
DETECTORS = {
    "email": Detector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        F.isnotnull,
    ),
    "ip": Detector(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", _has_valid_octets
    ),
    "card": Detector(r"[0-9](?:[\x20-]?[0-9])++", "", _is_card_number),
    "phone": Detector(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "+",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
}
KINDS = [*DETECTORS, REMOVED, GENERALISED]


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Every row of ``docs`` with ``spans`` and ``sanitised_text``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and they are ordered as ``KINDS``,
    then by start. Spans of different entity kinds may overlap. A term that discloses an entity is marked throughout
    each text in which the two co-occur, so texts without personal data stay as they are. In ``sanitised_text`` an
    entity becomes its kind in brackets, a revealing term ``[removed]``, and a suggestive one only its class:
    ``[name]``, ``[number]`` or ``[word]``.

    A null text is empty. Only the text matters, so ids may be null, and repeated rows get the same result.
    """
    rows = stash_columns(
        docs,
        text_key=fingerprint(clean_text()),
        entities=_as_spans(_detect_entities(clean_text())),
    )
    rows = splittable_join(rows, _find_term_spans(docs, policy), ["text_key"], "left")
    spans = F.when(F.isnull("terms"), F.col("entities")).otherwise(
        _merge_spans(F.col("entities"), F.col("terms"))
    )
    rows = with_column_no_pushdown(rows, "spans", spans)
    return restore_columns(
        rows,
        spans=F.col("spans"),
        sanitised_text=_mask_spans(
            clean_text(f"{PASSTHROUGH_PREFIX}text"), F.col("spans")
        ),
    )


def find_disclosing_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """``text_key``, ``term`` and ``disclosure`` for each text and each term in it that reaches a threshold.

    Probabilities are shares of all rows of ``docs``. An entity that every row holds has nothing to disclose.
    """
    texts = materialize(_texts_with_entities(docs))
    nearby = materialize(_find_nearby_cooccurrences(texts, policy.context_chars))
    anywhere = materialize(
        _find_document_cooccurrences(
            texts, nearby.filter(F.col("term") == ENTITY_SENTINEL_TERM)
        )
    )
    # A pair that shares several texts may be counted both ways. The count over whole texts is no less, so it prevails.
    sightings = nearby.withColumn("is_near", F.lit(True)).unionByName(
        anywhere.withColumn("is_near", F.lit(False))
    )
    counts = F.sum("copies").alias("with_both"), F.count("*").alias("texts")
    is_attested = (F.col("texts") >= policy.min_texts) & (
        F.col("is_near") | (F.col("texts") > 1)
    )
    pairs = materialize(
        sightings.groupBy("entity", "term", "is_near").agg(*counts).filter(is_attested)
    )
    entities = pairs.filter(F.col("term") == ENTITY_SENTINEL_TERM).select(
        "entity", F.col("with_both").alias("with_entity")
    )
    terms = docs.select(
        F.explode(F.array_distinct(find_all(clean_text(), TERM_PATTERN))).alias("term")
    )
    terms = terms.groupBy("term").agg(F.count("*").alias("with_term"))

    information = F.log(F.lit(docs.count()) / F.col("with_entity"))
    mutual_information = information + F.log(F.col("with_both") / F.col("with_term"))
    risky = (
        splittable_join(splittable_join(pairs, entities, ["entity"]), terms, ["term"])
        .select(
            "entity",
            "term",
            F.try_divide(mutual_information, information).alias("disclosure"),
        )
        .filter(F.col("disclosure") >= policy.generalise_at)
    )
    in_texts = splittable_join(sightings, risky, ["entity", "term"])
    return in_texts.groupBy("text_key", "term").agg(
        F.max("disclosure").alias("disclosure")
    )


def _find_matches(text: Column, pattern: str, kind: str) -> Column:
    """The leftmost matches as spans, each with its ``value``."""

    def located(values: Column, gaps: Column) -> Column:
        def span(end: Column, nth: Column) -> Column:
            fields = {
                "kind": F.lit(kind),
                "start": end - F.length(values[nth]),
                "end": end,
                "value": values[nth],
            }
            return F.struct(*(field.alias(name) for name, field in fields.items()))

        strides = F.transform(
            values, lambda value, nth: F.length(gaps[nth]) + F.length(value)
        )
        return F.transform(array_scan(strides, add), span)

    def unless_none(values: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: located(values, gaps))
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(find_all(text, pattern), unless_none)


def _detect_entities(text: Column) -> Column:
    def of_kind(text: Column, kind: str, detector: Detector) -> Column:
        valid = F.filter(
            _find_matches(text, detector.pattern, kind),
            lambda match: detector.is_valid(match["value"]),
        )
        return F.when(text.contains(detector.needs), valid).otherwise(F.array())

    return let(
        text,
        lambda bound: F.concat(
            *(of_kind(bound, *entry) for entry in DETECTORS.items())
        ),
    )


def _as_spans(matches: Column) -> Column:
    return F.transform(
        matches, lambda match: F.struct(match["kind"], match["start"], match["end"])
    ).cast(SPANS_TYPE)


def _slice_text(characters: Column, start: Column, end: Column) -> Column:
    """A stretch of a text, cut from its characters since each ``substring`` would count from the beginning."""
    stretch = F.transform(F.sequence(start, end - 1), lambda at: F.get(characters, at))
    return F.when(start < end, F.concat_ws("", stretch))


def _extract_terms_between(characters: Column, start: Column, end: Column) -> Column:
    """The terms that lie wholly between two offsets. One more character on each side shows which run on."""
    stretch = _slice_text(characters, start - 1, end + 1)
    padded = F.concat_ws(
        "", F.when(start <= 0, " "), stretch, F.when(end >= F.size(characters), " ")
    )
    return find_all(
        F.regexp_replace(padded, rf"\A{TERM_PATTERN}|{TERM_PATTERN}\z", ""),
        TERM_PATTERN,
    )


def _texts_with_entities(docs: DataFrame) -> DataFrame:
    """``text_key``, ``text`` and the number of ``copies`` of each different text that holds an entity."""
    texts = docs.select(clean_text().alias("text")).filter(
        F.size(_detect_entities(F.col("text"))) > 0
    )
    return (
        texts.groupBy("text")
        .agg(F.count("*").alias("copies"))
        .withColumn("text_key", fingerprint(F.col("text")))
    )


def _find_nearby_cooccurrences(texts: DataFrame, reach: int) -> DataFrame:
    """``text_key``, ``copies``, ``entity`` and ``term`` for each entity and the terms within ``reach`` of it."""

    def labelled_terms(characters: Column, match: Column) -> Column:
        nearby = _extract_terms_between(
            characters, match["start"] - reach, match["end"] + reach
        )
        terms = F.array_append(F.array_distinct(nearby), ENTITY_SENTINEL_TERM)
        name = F.when(
            match["kind"].isin("card", "phone"), _extract_digits(match["value"])
        ).otherwise(F.lower(match["value"]))
        entity = F.hex(F.xxhash64(match["kind"], name))
        return let(
            entity,
            lambda label: F.transform(
                terms, lambda term: F.concat_ws(" ", label, term)
            ),
        )

    def around_entities(characters: Column) -> Column:
        return F.flatten(
            F.transform(
                _detect_entities(F.col("text")),
                lambda match: labelled_terms(characters, match),
            )
        )

    labelled = F.array_distinct(let(F.split("text", ""), around_entities))
    seen = texts.select("text_key", "copies", F.explode(labelled).alias("pair"))
    entity = F.substring_index("pair", " ", 1).alias("entity")
    term = F.substring_index("pair", " ", -1).alias("term")
    return seen.select("text_key", "copies", entity, term)


def _find_document_cooccurrences(texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """The same for the entities that several texts hold, with all terms of those texts.

    Entities that occur in just the same texts have the same counts, so one stands for all. Otherwise two versions
    of a directory would pair its every address with its every name.
    """
    company = [F.bit_xor(F.xxhash64(F.lit(seed), "text_key")) for seed in range(2)]
    entities = mentions.groupBy("entity").agg(
        F.array(*company).alias("company"), F.count("*").alias("texts")
    )
    delegates = (
        entities.filter(F.col("texts") > 1)
        .groupBy("company")
        .agg(F.min("entity").alias("entity"))
    )
    held = splittable_join(
        mentions.select("text_key", "entity"), delegates.select("entity"), ["entity"]
    )
    term = F.explode(F.array_distinct(find_all(F.col("text"), TERM_PATTERN))).alias(
        "term"
    )
    return splittable_join(
        held, texts.select("text_key", "copies", term).hint("merge"), ["text_key"]
    )


def _find_term_spans(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """``text_key`` and ``terms``: the spans of every occurrence of that text's disclosing terms."""
    disclosing = LookupTable(find_disclosing_terms(docs, policy), ["text_key"])
    texts = docs.select(
        fingerprint(clean_text()).alias("text_key"), clean_text().alias("text")
    )
    affected = disclosing.join(texts, "left_semi").distinct()
    places = affected.select(
        "text_key", F.inline(_find_matches(F.col("text"), TERM_PATTERN, "term"))
    )
    marked = places.select("text_key", F.col("value").alias("term"), "start", "end")
    kind = (
        F.when(F.col("disclosure") >= policy.remove_at, REMOVED)
        .otherwise(GENERALISED)
        .alias("kind")
    )
    spans = F.collect_list(F.struct(kind, "start", "end")).cast(SPANS_TYPE)
    return (
        marked.join(disclosing.table, ["text_key", "term"])
        .groupBy("text_key")
        .agg(spans.alias("terms"))
    )


def _sort_spans(spans: Column) -> Column:
    """The spans by start, longest first, each with how far the text is ``covered`` by those before it."""

    def sortable(span: Column) -> Column:
        return F.struct(span["start"], -span["end"], span.alias("span"))

    def with_cover(ordered: Column, ends: Column) -> Column:
        covered = F.slice(F.array_prepend(ends, 0), 1, F.size(ends))
        return F.zip_with(
            ordered, covered, lambda span, end: span.withField("covered", end)
        )

    return let(
        F.sort_array(F.transform(spans, sortable))["span"],
        lambda ordered: let(
            array_scan(ordered["end"], F.greatest),
            lambda ends: with_cover(ordered, ends),
        ),
    )


def _merge_spans(entities: Column, terms: Column) -> Column:
    """The entities' spans, followed by those of the terms that aren't part of an entity."""

    def is_own_term(span: Column) -> Column:
        return span["kind"].isin(REMOVED, GENERALISED) & (span["end"] > span["covered"])

    return F.concat(
        entities,
        F.sort_array(
            _as_spans(F.filter(_sort_spans(F.concat(entities, terms)), is_own_term))
        ),
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    def rebuilt(characters: Column) -> Column:
        def up_to_end_of(span: Column) -> Column:
            initial = characters[span["start"]]
            term_class = F.when(initial.rlike(r"\p{Lu}"), "name").when(
                initial.rlike(r"\p{N}"), "number"
            )
            label = F.when(span["kind"] == GENERALISED, term_class.otherwise("word"))
            label = label.when(span["kind"] == REMOVED, "removed").otherwise(
                span["kind"]
            )
            mask = F.when(
                span["end"] > span["covered"], F.concat(F.lit("["), label, F.lit("]"))
            )
            return F.concat_ws(
                "", _slice_text(characters, span["covered"], span["start"]), mask
            )

        rest = F.substr(text, F.array_max(spans["end"]) + 1)
        return F.concat_ws("", F.transform(_sort_spans(spans), up_to_end_of), rest)

    return F.when(F.size(spans) > 0, let(F.split(text, ""), rebuilt)).otherwise(text)
