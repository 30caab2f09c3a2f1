"""Parsing and formatting for the two line formats: ``stars,text`` reviews and LIBSVM vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_prepend,
    arrays_zip,
    coalesce,
    concat,
    concat_ws,
    greatest,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    when,
    zip_with,
)

from starcast.functions.arrays import bind

REVIEW_HEADER = "stars,text"
RATINGS = (1, 2, 3, 4, 5)

# A label and any number of index:value pairs. Possessive quantifiers keep matching linear-time.
_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_VECTOR_LINE = rf"\A *+{_DECIMAL}(?: ++[0-9]++:{_DECIMAL})*+ *+\z"


def is_review_line(line: Column) -> Column:
    """Check whether a line starts with a digit from 1 to 5 followed by a comma."""
    prefixes = [f"{stars}," for stars in RATINGS]
    return coalesce(left(line, lit(2)).isin(prefixes), lit(False))


def review_line_status(line: Column, line_no: Column) -> Column:
    """Classify a line as ``ok``, ``blank``, ``header``, ``no_comma`` or ``bad_rating``."""
    return (
        when(is_review_line(line), "ok")
        .when(line.isNull() | (trim(line) == ""), "blank")
        .when((line_no == 1) & (line == REVIEW_HEADER), "header")
        .when(~line.contains(","), "no_comma")
        .otherwise("bad_rating")
    )


def is_malformed(status: Column) -> Column:
    """Check whether a status is a format error; headers and skipped LIBSVM lines are not."""
    return ~status.isin("ok", "header", "skipped")


def parse_review_fields(line: Column) -> dict[str, Column]:
    """Parse ``stars`` and the full ``text``, or nulls for an invalid line. Quotes are preserved."""
    return {
        "stars": when(is_review_line(line), left(line, lit(1)).cast("int")),
        "text": when(is_review_line(line), substr(line, lit(3))),
    }


def first_field(text: Column) -> Column:
    """Return the text before the first comma, as a naive comma-splitting reader would."""
    return substring_index(text, ",", 1)


def format_review_line(stars: Column, text: Column) -> Column:
    """Format a review as a single line, replacing line breaks in the text with spaces."""
    single_line = regexp_replace(coalesce(text, lit("")), r"[\r\n]", " ")
    return concat(stars.cast("string"), lit(","), single_line)


def parse_vector_line(line: Column) -> Column:
    """Parse a LIBSVM line into ``struct<status, label, features>``.

    The status is ``skipped`` for blank lines and comments, ``ok`` if all numbers are finite and
    the indexes are strictly increasing positive 32-bit integers, and ``malformed`` otherwise.
    The label and features are null unless the status is ``ok``.
    """
    content = trim(coalesce(line, lit("")))
    fallback_status = _unparsed_line_status(content)
    parsed_fields = struct(
        substring_index(content, " ", 1).cast("double").alias("label"),
        regexp_extract_all(content, lit(" ([0-9]++)"))
        .cast("array<double>")
        .alias("indexes"),
        regexp_extract_all(content, lit(":([^ ]++)"))
        .cast("array<double>")
        .alias("values"),
    )

    def validate(parsed: Column) -> Column:
        label = parsed["label"]
        indexes = parsed["indexes"]
        values = parsed["values"]
        padded_indexes = concat(array(lit(0.0)), indexes, array(lit(2.0**31)))
        max_abs = greatest(F.abs(label), array_max(values), -array_min(values))
        is_valid = (max_abs < float("inf")) & (
            padded_indexes == array_distinct(sort_array(padded_indexes))
        )
        features = arrays_zip(
            indexes.cast("array<int>").alias("feature"), values.alias("weight")
        )
        return when(
            is_valid,
            struct(
                lit("ok").alias("status"),
                label.alias("label"),
                features.alias("features"),
            ),
        ).otherwise(
            struct(
                fallback_status.alias("status"),
                lit(None).alias("label"),
                lit(None).alias("features"),
            )
        )

    return bind(when(line.rlike(_VECTOR_LINE), parsed_fields), validate)


def convert_legacy_line(line: Column) -> Column:
    """Convert a line with zero-based, unsorted indexes, returning ``struct<status, converted>``.

    The statuses are the same as in ``parse_vector_line``. An ``ok`` line is converted by
    incrementing each index and sorting the pairs; labels and values keep their original formatting.
    """
    content = trim(coalesce(line, lit("")))
    label = substring_index(content, " ", 1)
    indexes = regexp_extract_all(content, lit(" ([0-9]++)")).cast("array<double>")
    values = regexp_extract_all(content, lit(":([^ ]++)"))

    def format_pair(pair: Column) -> Column:
        return concat_ws(":", pair["index"].cast("int") + 1, pair["value"])

    def convert_pairs(pairs: Column) -> Column:
        numbers = array_prepend(pairs["value"], label).try_cast("array<double>")
        is_finite = greatest(array_max(numbers), -array_min(numbers)) < float("inf")
        valid_indexes = array_distinct(
            F.filter(pairs["index"], lambda index: index < 2**31 - 1)
        )
        is_valid = is_finite & (size(valid_indexes) == size(pairs))
        return when(is_valid, concat_ws(" ", label, transform(pairs, format_pair)))

    def add_status(converted_line: Column) -> Column:
        status = when(converted_line.isNotNull(), "ok").otherwise(
            _unparsed_line_status(content)
        )
        return struct(status.alias("status"), converted_line.alias("converted"))

    sorted_pairs = sort_array(arrays_zip(indexes.alias("index"), values.alias("value")))
    return bind(
        when(line.rlike(_VECTOR_LINE), bind(sorted_pairs, convert_pairs)), add_status
    )


def _unparsed_line_status(content: Column) -> Column:
    return when((content == "") | content.startswith("#"), "skipped").otherwise(
        "malformed"
    )


def format_vector_line(label: Column, features: Column) -> Column:
    """Format a LIBSVM line whose numbers round-trip exactly; an empty vector emits only the label."""
    indexes, values = (
        features[name].cast("array<string>") for name in ("feature", "weight")
    )
    pairs = zip_with(
        indexes, values, lambda index, value: concat(index, lit(":"), value)
    )
    return concat_ws(" ", label.cast("string"), pairs)
