"""Tests for reading CSV exports. The malformed lines are synthetic test data."""

import csv
import gzip
import io
import random
import re
from contextlib import suppress
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.helpers import (
    arrow_rows,
    make_sales_table,
    assert_same_rows,
    assert_same_table,
    collect_column,
    rows_from_columns,
    settings,
    stop_before_commit,
)
from tillroll.plans.ingest import clean_csv_sales
from tillroll.sources import tables
from tillroll.sources.csv_exports import HiddenExports, read_exports
from tillroll.sources.schemas import EXPORTED_SALE_SCHEMA

HEADER = ",".join(EXPORTED_SALE_SCHEMA.names)
VALID_LINE = "1,2,2024-03-09 14:05:00,12.50,Card,3,5,Avon,Online,34,Male,10,Mug,North,No,4,0,2,true"


def make_csv_line(**overrides):
    return ",".join(
        {
            **dict(zip(EXPORTED_SALE_SCHEMA.names, VALID_LINE.split(","))),
            **overrides,
        }.values()
    )


def to_csv_bytes(sales, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(
        [EXPORTED_SALE_SCHEMA.names, *arrow_rows(sales)]
    )
    return buffer.getvalue().encode()


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(1)
    tokens = [
        '"',
        '""',
        ",",
        " ",
        "\t",
        "\\",
        "#",
        "'",
        "\0",
        "\r",
        "null",
        "a",
        "\N{HERB}",
        "\N{LINE SEPARATOR}",
    ]
    names = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(3000)]
    rows = [
        *rows_from_columns(product_name=[*names, '",' * 20_000]),
        dict.fromkeys(EXPORTED_SALE_SCHEMA.names),
    ]
    sales = make_sales_table(
        [*rows, {"transaction_date": "2024-09-29 02:30:00"}], EXPORTED_SALE_SCHEMA
    )
    (tmp_path / "old").mkdir()
    (tmp_path / "plain.csv").write_bytes(
        to_csv_bytes(sales[:1000], lineterminator="\n")
    )
    (tmp_path / "marked.csv").write_bytes(
        "\N{BYTE ORDER MARK}".encode() + to_csv_bytes(sales[1000:2000])
    )
    (tmp_path / "old" / "quoted.csv.gz").write_bytes(
        gzip.compress(to_csv_bytes(sales[2000:], quoting=csv.QUOTE_ALL))
    )

    exports = read_exports(spark, str(tmp_path))
    assert exports.rejected.collect() == []
    assert_same_table(exports.sales.toArrow(), sales)


def test_rejects_bad_lines_without_affecting_adjacent_lines(spark, tmp_path):
    malformed = [
        " ",
        VALID_LINE + ",",
        VALID_LINE.rpartition(",")[0],
        *(
            make_csv_line(product_name=text)
            for text in ['"open', 'bare"quote', '"closed"early', ' "padded"']
        ),
    ]
    invalid = [
        *(
            make_csv_line(transaction_amount=text)
            for text in ['"1,204.50"', "1e3", " 12", "12.", "99999999.995"]
        ),
        *(
            make_csv_line(transaction_date=text)
            for text in ["2023-02-29 10:00:00", "2024-03-09", "2024-03-09T14:05:00"]
        ),
        *(
            make_csv_line(quantity=text)
            for text in ["3.0", "2147483648", "\N{FULLWIDTH DIGIT ONE}"]
        ),
        make_csv_line(is_promotional="yes"),
    ]
    good_line = make_csv_line(
        transaction_amount='"-012.505"', quantity="+3", is_promotional="FALSE"
    )
    lines = [
        line
        for bad_line in [*malformed, *invalid, "", HEADER]
        for line in (bad_line, good_line)
    ]
    (tmp_path / "export.csv").write_text("\n".join(lines), encoding="utf-8")

    exports = read_exports(spark, str(tmp_path))
    accepted = exports.sales.select("transaction_amount", "quantity", "is_promotional")
    assert_same_rows(
        accepted.collect(), [(Decimal("-12.51"), 3, False)] * (len(lines) // 2)
    )
    reasons = {
        **dict.fromkeys(malformed, "malformed_line"),
        **dict.fromkeys(invalid, "invalid_value"),
    }
    assert_same_rows(
        exports.rejected.collect(),
        [(f"file:{tmp_path}/export.csv", *row) for row in reasons.items()],
    )


def reference_parse_field(text, data_type):
    """Parse a field in pure Python, raising ValueError if it is invalid."""
    type_name = data_type.typeName()
    if not text or type_name == "string":
        return text or None
    if type_name == "boolean":
        return bool(["false", "true"].index(text.lower()))
    if type_name == "timestamp_ntz":
        value = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        is_valid = str(value) == text
    elif not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        is_valid = False
    elif type_name == "decimal":
        # Add 0 to normalize negative zero, which Spark decimals cannot represent.
        value = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0
        is_valid = abs(value) < 10 ** (data_type.precision - 2)
    else:
        value = int(text)
        is_valid = (~value if value < 0 else value).bit_length() < (
            64 if type_name == "long" else 32
        )
    if not is_valid:
        raise ValueError(text)
    return value


def test_fuzzed_lines_match_reference_parser_across_partitions(spark, tmp_path):
    rng = random.Random(2)
    lines, expected = [], []
    for _ in range(20_000):
        line = rng.choice(
            [VALID_LINE, ",".join(f'"{text}"' for text in VALID_LINE.split(","))]
        )
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(line))
            line = (
                line[:pos]
                + rng.choice([*'",.+- 09eT:', "", '""', "9" * 9])
                + line[pos + rng.randrange(3) :]
            )
        lines.append(line)
        fields = re.findall(r'("(?:[^"]|"")*"|[^",]*),', line + ",")
        unquoted = [
            field[1:-1].replace('""', '"') if field.startswith('"') else field
            for field in fields
        ]
        with suppress(ValueError):
            values = [
                reference_parse_field(text, field.dataType)
                for text, field in zip(unquoted, EXPORTED_SALE_SCHEMA, strict=True)
            ]
            expected += [values] if ",".join(fields) == line else []
    (tmp_path / "export.csv").write_text("\n".join(lines))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200k"}):
        exports = read_exports(spark, str(tmp_path))
    assert_same_rows(exports.sales.collect(), expected)
    assert 1000 < len(expected) == len(lines) - exports.rejected.count()


def test_cleaning_deduplicates_across_files_and_retry_is_idempotent(
    spark, tmp_path, monkeypatch
):
    exports_dir, cleaned_dir, quarantine_dir = (
        str(tmp_path / name) for name in ("exports", "cleaned", "quarantine")
    )
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "a.csv").write_text(
        "\n".join([HEADER, VALID_LINE, make_csv_line(transaction_id="2")])
    )
    (tmp_path / "exports" / "b.csv").write_text(
        "\n".join([VALID_LINE, make_csv_line(transaction_id="2", quantity="?")])
    )

    with stop_before_commit(monkeypatch, "cleaned"):
        clean_csv_sales(spark, exports_dir, cleaned_dir, quarantine_dir)
    assert collect_column(
        clean_csv_sales(spark, exports_dir, cleaned_dir, quarantine_dir),
        "transaction_id",
    ) == [2]
    assert tables.read_table(spark, quarantine_dir).count() == 1


def test_hidden_export_file_raises_error_with_path(spark, tmp_path):
    (tmp_path / "march").mkdir()
    for name in ("a.csv", "_SUCCESS", "march/.DS_Store"):
        (tmp_path / name).write_text(VALID_LINE)
    assert read_exports(spark, str(tmp_path)).sales.count() == 1

    (tmp_path / "march" / "_b.csv").write_text(VALID_LINE)
    with pytest.raises(HiddenExports, match="march/_b.csv$"):
        read_exports(spark, str(tmp_path))
