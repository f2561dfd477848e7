"""Validate, parse and serialize monitoring records as UTF-8 JSON objects using Spark's built-in JSON functions."""

from functools import partial, reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.arrays import let, array_scan
from flowtally.plans.reuse import with_column_no_pushdown
from flowtally.schemas import RECORD_SCHEMA, RECORD_FIELDS, TEXT_FIELDS

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Matches a line that could be a serialized JSON object, array, boolean or number.
NON_STRING_JSON = r'(?dm)^(?:[\[{].*[\]}]|true|false|"?-?Infinity"?|-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?)$'
STRING = r'"(?:[^"\\]++|\\.)*+"'
# Matches the text between commas, ignoring commas inside string literals.
JSON_FRAGMENT_PATTERN = rf'(?:{STRING}|[^",]++)++'


class JsonFormat:
    """Payload format with one JSON object per message. Missing, null and unknown fields are allowed.

    An invalid payload is tagged with the first matching reason: ``empty``, ``not_utf8``, ``not_object`` (malformed,
    or not exactly one object) or ``bad_field`` (a known field has the wrong type or is out of range).
    """

    def parse(self, envelopes: DataFrame) -> DataFrame:
        text = F.col("payload").cast("string")
        parsed = F.col("_parsed")
        record = F.get(parsed["objects"], 1)
        reason = (
            F.when(F.coalesce(F.length("payload"), F.lit(0)) == 0, "empty")
            .when(~F.is_valid_utf8(text), "not_utf8")
            .when(
                _is_single_object(parsed, text),
                F.when(_has_non_string_field(record, text), "bad_field"),
            )
            .when(_is_single_object(_parse_with_sentinels(text), text), "bad_field")
            .otherwise("not_object")
        )
        parsed_df = with_column_no_pushdown(
            envelopes, "_parsed", _parse_with_sentinels(text, RECORD_SCHEMA)
        )
        return parsed_df.withColumns(
            {
                "record": record,
                "extras": _extract_extra_fields(record, text),
                "reason": reason,
            }
        ).drop("_parsed")

    def parse_unchecked(self) -> Column:
        return F.from_json(F.col("payload").cast("string"), RECORD_SCHEMA)

    def serialize(self, extras: Column) -> Column:
        record_json = F.to_json(F.struct(*RECORD_FIELDS))
        merged_json = F.concat(
            F.lit("{"), extras, F.lit(","), F.substr(record_json, F.lit(2))
        )
        return (
            F.when(extras.contains(":"), merged_json)
            .otherwise(record_json)
            .cast("binary")
        )


JSON = JsonFormat()


def _parse_with_sentinels(text: Column, *field_ddls: str) -> Column:
    """Parse ``text`` as the middle element of an array, between two sentinel objects containing its hash.

    ``from_json`` ignores anything after the first value. Both sentinels are parsed intact only if the text is
    exactly one value. A payload can't forge them, since it would have to contain its own hash.
    """
    sentinel = F.hash(text).cast("string")
    wrapped_json = F.concat(
        F.lit('{"objects":[{"_seal":'),
        sentinel,
        F.lit("},"),
        text,
        F.lit(',{"_seal":'),
        sentinel,
        F.lit("}]}"),
    )
    fields = ", ".join([*field_ddls, "_seal string"])
    return F.from_json(
        wrapped_json,
        f"objects array<struct<{fields}>>, error string",
        STRICT_JSON_OPTIONS,
    )


def _is_single_object(parsed: Column, text: Column) -> Column:
    objects = parsed["objects"]
    sentinel = F.hash(text).cast("string")
    has_sentinels = (
        (F.size(objects) == 3)
        & (F.get(objects, 0)["_seal"] == sentinel)
        & (F.get(objects, 2)["_seal"] == sentinel)
    )
    return parsed["error"].isNull() & has_sentinels & F.get(objects, 1).isNotNull()


def _has_non_string_field(record: Column, text: Column) -> Column:
    """Check whether any string field holds a non-string JSON value.

    Spark coerces any JSON value into a string field, so ``17`` and ``"17"`` are indistinguishable in ``record``.
    Only the rare payloads with such an ambiguous value are reparsed as variants to check their types.
    """

    def has_type_mismatch(variants: Column) -> Column:
        is_string = {
            name: F.schema_of_variant(variants[name]).eqNullSafe("STRING")
            for name in TEXT_FIELDS
        }
        return reduce(
            or_, (record[name].isNotNull() & ~is_string[name] for name in TEXT_FIELDS)
        )

    is_ambiguous = F.concat_ws("\n", *(record[name] for name in TEXT_FIELDS)).rlike(
        NON_STRING_JSON
    )
    variant_record = F.from_json(
        text, ", ".join(f"{name} variant" for name in TEXT_FIELDS)
    )
    return is_ambiguous & F.exists(F.array(variant_record), has_type_mismatch)


def _extract_extra_fields(record: Column, text: Column) -> Column:
    """Extract the fields that are not in the record schema, verbatim and without the enclosing braces.

    A payload with fewer commas than non-null record fields has no extras. Other payloads are split on commas. A
    fragment that begins at nesting depth 0 starts a new field; any other is kept or dropped with the field it continues.
    """

    def get_depth_delta(fragment: Column) -> Column:
        brackets = F.regexp_replace(fragment, rf"{STRING}|[^\"\[\]{{}}]++", "")
        return let(
            brackets,
            lambda chars: 2 * F.regexp_count(chars, F.lit(r"[\[{]")) - F.length(chars),
        )

    def concat_unknown_fields(fragments: Column, depths: Column) -> Column:
        def parse_field_start(fragment: Column, index: Column) -> Column:
            name = F.from_json(
                F.concat(F.lit("["), F.regexp_extract(fragment, STRING, 0), F.lit("]")),
                "array<string>",
            )
            return F.when(
                F.coalesce(F.get(depths, index - 1), F.lit(0)) == 0,
                F.struct(index, F.get(name, 0).alias("name")),
            )

        names = array_scan(F.transform(fragments, parse_field_start), F.greatest)[
            "name"
        ]
        return F.concat_ws(
            ",",
            F.zip_with(
                fragments,
                names,
                lambda fragment, name: F.when(~name.isin(RECORD_FIELDS), fragment),
            ),
        )

    field_count = reduce(
        add, (record[name].isNotNull().cast("int") for name in RECORD_FIELDS)
    )
    comma_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(",")))
    json_fragments = F.regexp_extract_all(
        F.regexp_extract(text, r"(?s)\A\s*\{(.*)\}", 1), F.lit(JSON_FRAGMENT_PATTERN), 0
    )
    extras = let(
        json_fragments,
        lambda fragments: let(
            array_scan(F.transform(fragments, get_depth_delta), add),
            partial(concat_unknown_fields, fragments),
        ),
    )
    return F.when(comma_count >= field_count, extras)
