"""Parse raw strings into typed values. Malformed input becomes null instead of failing the job."""

from rentyield.functions.expressions import text

# Tokens that represent a missing value in the CSV exports.
MISSING_TOKENS = ("", "N/A", "n/a", "NA", "NULL", "null", "NaN", "nan")

ZIP_LENGTH = 5


def _cast_if_matches(value: str, pattern: str, data_type: str) -> str:
    # Java's `$` also matches before a trailing newline; `\z` does not.
    return rf"if({value} RLIKE r'^ *(?:{pattern}) *\z', try_cast({value} AS {data_type}), NULL)"


def money(value: str) -> str:
    """Parse a currency string, e.g. ``$1,250.00`` to 1250.0. Zero and negative amounts are preserved."""
    return _cast_if_matches(
        f"replace(replace({value}, '$'), ',')", r"-?[0-9]+(?:\.[0-9]+)?", "DOUBLE"
    )


def strip_zip_suffix(value: str) -> str:
    """Strip the ZIP+4 suffix, e.g. ``10025-3456`` to ``10025``."""
    return f"left({value}, {ZIP_LENGTH})"


def zip_join_key(value: str) -> str:
    """Normalize a zip code to an integer join key, so 07030 matches 7030. Cardinality is at most 100,000."""
    return _cast_if_matches(strip_zip_suffix(value), "[0-9]+", "BIGINT")


def without_nan(value: str) -> str:
    """Cast to double and replace NaN with null. Spark would otherwise order NaN above every number."""
    return f"nanvl(double({value}), NULL)"


def positive_or_null(value: str) -> str:
    """Replace zero and negative values with null."""
    return f"nullif(greatest({value}, 0), 0)"


def parse_csv_field(value: str, data_type: str) -> str:
    """Parse a CSV field as a ``string``, ``boolean``, ``bigint`` or ``double``."""
    return {
        "string": f"if({value} IN ({', '.join(map(text, MISSING_TOKENS))}), NULL, {value})",
        "boolean": f"CASE lower({value}) WHEN 'true' THEN true WHEN 'false' THEN false END",
        "bigint": _cast_if_matches(value, "[-+]?[0-9]+", "BIGINT"),
        "double": _cast_if_matches(
            value,
            r"[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?",
            "DOUBLE",
        ),
    }[data_type]
