"""Column expressions for WARC records, stored as `headers` (ordered `name`/`value` structs) and a binary `block`."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    conv,
    get,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha1,
    substring,
    to_json,
    translate,
)

from tillroll.llm.expressions import let, named_struct

# The base-32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def get_header(name: str, headers: Column | str = "headers") -> Column:
    """Return the first value of the header `name` (case-insensitive), or null if it is missing."""
    return get(
        F.filter(headers, lambda field: lower(field["name"]) == name.lower()), 0
    )["value"]


def digest(data: Column) -> Column:
    """Compute the conventional WARC digest: 'sha1:' followed by the Base32-encoded hash."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        )
        return translate(concat(*groups), _SPARK_DIGITS, _BASE32_DIGITS)

    return concat(lit("sha1:"), let(sha1(data), hex_to_base32))


def make_record_id(*parts: Column) -> Column:
    """Generate a deterministic, name-based UUID from `parts`, so record IDs are stable across reruns."""
    name_hash = sha1(to_json(array(*(part.cast("string") for part in parts))))
    return regexp_replace(
        name_hash, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-5$3-8$4-$5>"
    )


def build_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Build a struct of `headers` and `block`, adding the block's digest and length and omitting null fields.

    Line breaks in values are replaced with spaces to prevent header injection.
    """

    def build_struct(data: Column) -> Column:
        values = {
            **fields,
            "WARC-Block-Digest": digest(data),
            "Content-Length": length(data).cast("string"),
        }
        sanitized = {
            name: regexp_replace(value, "[\r\n]", " ") for name, value in values.items()
        }
        headers = array(
            *(
                named_struct(name=lit(name), value=value)
                for name, value in sanitized.items()
            )
        )
        return named_struct(
            headers=F.filter(headers, lambda field: field["value"].isNotNull()),
            block=data,
        )

    return let(coalesce(block.cast("binary"), lit(b"")), build_struct)
