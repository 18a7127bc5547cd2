"""String normalisation: missing-value markers, whitespace, letter case and coded values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that spreadsheets and export tools write for missing values in delimited files.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# All Unicode whitespace characters; U+3000 has the highest code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3000 + 1))))

_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def null_if_missing(text: Column) -> Column:
    """Return null where the untrimmed string exactly matches a missing-value marker."""
    return F.when(~text.isin(*MISSING_MARKERS), text)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` removes only spaces."""
    # Trimming with a large character set is slow; checking if it is needed is ten times cheaper.
    last_byte = F.substring(text.cast("binary"), -1, 1)
    can_skip_trim = text.between("!", "~") & last_byte.between(b"!", b"~")
    return F.when(can_skip_trim, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def title_case(text: Column) -> Column:
    """Capitalise every run of cased letters: "o'vex mc-TAV" becomes "O'Vex Mc-Tav"."""
    # `initcap` only starts a word after a space, so temporarily insert one before each run.
    # U+0149 is the only letter whose capitalised form begins with an uncased character.
    spaced = F.regexp_replace(text, f"{_CASED}+", " $0")
    return F.regexp_replace(F.initcap(spaced), f" (?={_CASED}|\u02bcN)", "")


def capitalize(text: Column) -> Column:
    """Capitalise the first character and lowercase the rest."""
    first = F.substring(text, 1, 1)
    return F.concat(
        F.initcap(first), F.substr(F.lower(text), F.length(F.lower(first)) + 1)
    )


def field_value(field: Column) -> Column:
    """Extract the value of a `key=value` log field, up to any second "="; null if it has no "="."""
    value = F.substring_index(F.substring_index(field, "=", 2), "=", -1)
    return text_where(field.contains("="), value)


def text_where(condition: Column, text: Column) -> Column:
    """Return `text` where `condition` is true, else null. `text` must be non-null on those rows.

    Spark pushes a downstream IS NOT NULL filter down to the scan with a copy of the whole
    expression. This form lets it simplify that copy to `condition`, so `text` is evaluated once.
    """
    return F.when(condition, F.coalesce(text, F.lit("")))


def map_values(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up coded values in `mapping`, returning null for unmapped values."""
    literals = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*literals).cast("map<string,string>"), text)
