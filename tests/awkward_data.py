"""A small edge-case dataset: nulls in every column, hot keys, ties, bucket boundaries and extreme values.

All data is synthetic, including the deliberately malformed strings.
"""

import random
from datetime import datetime, timedelta

from tests.helpers import write_parquet
from tillroll.queries import dataset
from tillroll.sources import schemas

_EDGE_CASE_TEXTS = [
    "",
    " ",
    "Unknown",
    "unknown ",
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "Cafe",
    "two\N{NO-BREAK SPACE}words",
    "Two  Words",
    # These two sort differently by code point and by UTF-16 code unit.
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{HERB}",
]
_PRODUCT_LINES = [
    [f"{line} {i}" for i in range(5)] for line in ("Mug", "Lamp", "Boot", "Rake")
]
_RAW_STRING_VALUES = {
    "transaction_date": [
        "2024-02-29",
        " 2024-03-09T14:05:00 ",
        "2023-02-29",
        "2024-03-09 24:00:00",
        "9/3/24",
        "",
    ],
    "transaction_amount": [
        "12.505",
        "-12.505",
        "+7",
        "99999999.995",
        "1e3",
        "12.",
        "NaN",
        "  ",
    ],
    "discount_percent": ["999.994", "999.995", "12.50%", "-0", "20"],
    "customer_age": ["034", "34.00", "2.5", "2147483648", "-1", "?"],
    "is_promotional": ["YES", "no", "1", " 0 ", "t", "maybe"],
}


def _random_sale(rng, index):
    def with_outliers(typical, *outliers):
        return rng.choice(outliers) if rng.random() < 0.08 else typical

    def random_text(*choices):
        return with_outliers(rng.choice(choices), *_EDGE_CASE_TEXTS)

    basket_id = index // 4
    in_skewed_basket = rng.random() < 1 / 3
    product = (
        f"Part {rng.randrange(250)}"
        if in_skewed_basket
        else random_text(*_PRODUCT_LINES[basket_id % 4])
    )
    sale = {
        "transaction_id": with_outliers(index, 0, index - 1, -index, 2**63 - 1 - index),
        "customer_id": 1000 if rng.random() < 1 / 3 else int(rng.expovariate(1 / 60)),
        "transaction_date": with_outliers(
            datetime(2023, 1, 1) + timedelta(hours=rng.randrange(17544)), "2000-01-01"
        ),
        "transaction_amount": with_outliers(
            rng.randrange(1, 300) * 167 / 100, 0, -20, "99999999.99", "-99999999.99"
        ),
        "payment_method": random_text("Card", "Cash", "card"),
        "quantity": with_outliers(rng.randint(1, 6), 0, -3, 2**31 - 1),
        "discount_percent": with_outliers(
            rng.choice([0, 0, 10, 19.99, 20, 30, 40, 50, 50.01]),
            -5,
            100,
            999.99,
            -999.99,
        ),
        "city": random_text("Avon", "Brill", "avon"),
        "store_type": random_text("Online", "In-Store"),
        "customer_age": with_outliers(
            rng.choice([17, 18, 25, 26, 35, 36, 45, 46, 60, 61]), -1, 999
        ),
        "customer_gender": random_text("Female", "Male"),
        "loyalty_points": with_outliers(rng.randrange(50), -50, 2**31 - 1),
        "product_name": with_outliers(
            product, "long " * 800, f"Part {rng.randrange(250)}"
        ),
        "region": random_text("North", "South"),
        "returned": random_text("Yes", "No", "No", "yes"),
        "feedback_score": with_outliers(rng.randint(1, 5), 0, 10),
        "shipping_cost": with_outliers(
            rng.choice([0, 49.99, 50, 100, 100.01]), -15, "99999999.99"
        ),
        "delivery_time_days": with_outliers(rng.randrange(9), -1, 400),
        "is_promotional": rng.random() < 0.2,
        "basket_id": -1 if in_skewed_basket else basket_id,
    }
    return {
        name: None if rng.random() < 0.06 else value for name, value in sale.items()
    }


def write_edge_case_dataset(data_dir):
    rng = random.Random(7)
    null_row = dict.fromkeys(schemas.RAW_SALE_SCHEMA.names)
    sales = [_random_sale(rng, i) for i in range(2500)]
    write_parquet(
        data_dir / dataset.RAW_SALES,
        [*sales, *rng.sample(sales, 80), null_row, null_row],
    )

    untyped_sales = [
        {**sale, name: text}
        for name, texts in _RAW_STRING_VALUES.items()
        for text, sale in zip(texts, sales)
    ]
    write_parquet(
        data_dir / dataset.UNTYPED_SALES,
        [*untyped_sales, *sales[:200], null_row],
        schemas.UNTYPED_SALE_SCHEMA,
    )

    feed_sales = [*(_random_sale(rng, i) for i in range(2450, 3100)), null_row]
    messages = [{**sale, "message_id": i - 5} for i, sale in enumerate(feed_sales)]
    deliveries = [*messages, *rng.sample(messages, 40), *[messages[9]] * 300]
    write_parquet(
        data_dir / dataset.FEED,
        rng.sample(deliveries, len(deliveries)),
        schemas.FEED_MESSAGE_SCHEMA,
    )

    corrections = [
        {
            **_random_sale(rng, rng.randrange(2400, 2550)),
            "issued_at": f"2025-01-0{rng.randint(1, 3)}",
        }
        for _ in feed_sales
    ]
    write_parquet(
        data_dir / dataset.CORRECTIONS, corrections, schemas.CORRECTION_SCHEMA
    )
    return str(data_dir)


def write_empty_dataset(data_dir):
    write_parquet(data_dir / dataset.RAW_SALES, [])
    write_parquet(data_dir / dataset.UNTYPED_SALES, [], schemas.UNTYPED_SALE_SCHEMA)
    write_parquet(data_dir / dataset.FEED, [], schemas.FEED_MESSAGE_SCHEMA)
    write_parquet(data_dir / dataset.CORRECTIONS, [], schemas.CORRECTION_SCHEMA)
    return str(data_dir)
