"""A synthetic edge-case dataset with boundary values, malformed fields and conflicting records."""

import math
import random
from pathlib import Path

from staywise.schema import (
    ADDONS,
    EXTRACT_FIELDS,
    KNOWN_VALUES,
    PROFILE_TYPES,
    WAREHOUSE_COLUMNS,
)
from tests.support import (
    make_extract_row,
    append_to_table,
    write_deployed_model,
    write_warehouse,
    make_request,
    make_subscriber,
    update,
)

EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        " Yes",
        "Yes\N{NO-BREAK SPACE}",
        "\N{IDEOGRAPHIC SPACE}Yes\t",
        "yes",
        "it's",
        "a\\b",
    ),
    *(
        "${spark.master}",
        "\N{TELEPHONE RECEIVER}",
        "\N{FULLWIDTH LATIN CAPITAL LETTER Y}es",
    ),
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "0",
        "-0",
        "-0.01",
        "1",
        " 1 ",
        "\t1",
        "1\n",
        "007",
        "+1",
        "1.",
        ".5",
        "1e2",
        "\u0661",
        "n/a",
    ),
    *(
        "1.005",
        "1.004999",
        "2.50",
        "9999999.995",
        "10000000",
        "999999999",
        "1000000000",
        "1,5",
        "1 2",
        "1.2.3",
    ),
]
TENURES = [-1, 0, 1, 5, 6, 11, 12, 13, 16, 24, 25, 32, 48, 49, 120, 121]
MONTHLY_CHARGES = [
    "-1.00",
    "0.00",
    "0.01",
    "34.99",
    "35.00",
    "60.00",
    "80.00",
    "80.01",
    "85.00",
    "105.00",
    "500.00",
    "500.01",
]
TOTAL_CHARGES = [
    None,
    "-0.03",
    "0.00",
    "0.01",
    "0.02",
    "0.06",
    "100.10",
    "2500.00",
    "99999999.99",
]


def build(output_dir: Path, model_source: str) -> str:
    """Write every table to ``output_dir`` and copy the deployed model from ``model_source``."""
    rng = random.Random(7)
    customer_ids = [f"c{i}" for i in range(900)] + [
        "",
        " c1",
        "C1",
        "\u00e9",
        "\U0001f4de",
        "\uffff",
    ]
    write_warehouse(
        output_dir,
        [_random_subscriber(rng, customer_id) for customer_id in customer_ids],
    )

    def random_customer_id() -> str | None:
        return rng.choice(
            [
                rng.choice(customer_ids),
                rng.choice(customer_ids),
                "c1",
                "c1",
                None,
                f"new{rng.randrange(50)}",
            ]
        )

    extract_rows = [
        _random_extract_row(rng, row_id, random_customer_id()) for row_id in range(1500)
    ]
    append_to_table(
        output_dir,
        "subscriber_extract",
        extract_rows
        + [row | {"row_id": -1 - row["row_id"]} for row in extract_rows[:50]],
    )
    lines = (
        {"line_id": line_id, "file_name": "made-up.csv", "line": _random_csv_line(rng)}
        for line_id in range(400)
    )
    append_to_table(output_dir, "extract_lines", lines)
    update_types = ["label"] * 4 + ["revoke", "erase", "Label", None]
    labels = ["Yes", "Yes", "No", "No", "yes", None]
    updates = [
        update(
            n,
            random_customer_id(),
            rng.randrange(5),
            rng.choice(update_types),
            rng.choice(labels),
        )
        for n in range(900)
    ]
    append_to_table(output_dir, "status_updates", updates + updates[:100])
    requests = [
        _random_request(rng, request_id, random_customer_id())
        for request_id in range(900)
    ]
    append_to_table(output_dir, "score_requests", requests + requests[:100])
    append_to_table(output_dir, "backtest_scores", _random_backtest_scores(rng))
    return write_deployed_model(output_dir, model_source)


def _random_profile(rng: random.Random) -> dict:
    text_fields = {
        field: rng.choice(KNOWN_VALUES[field])
        for field in PROFILE_TYPES
        if field in KNOWN_VALUES
    }
    if rng.random() < 0.3:
        text_fields[
            rng.choice([*ADDONS, "payment_method", "multiple_lines", "contract"])
        ] = rng.choice(EDGE_CASE_STRINGS)
    senior_flags = [0, 0, 0, 0, 0, 0, 1, 2]
    numeric_choices = {
        "tenure": TENURES,
        "senior_citizen": senior_flags,
        "monthly_charges": MONTHLY_CHARGES,
        "total_charges": TOTAL_CHARGES,
    }
    return text_fields | {
        field: rng.choice(values) for field, values in numeric_choices.items()
    }


def _random_subscriber(rng: random.Random, customer_id: str) -> dict:
    absent_from = [table for table in WAREHOUSE_COLUMNS if rng.random() < 0.04]
    profile = {} if rng.random() < 1 / 3 else _random_profile(rng)
    return make_subscriber(
        customer_id, rng.choice(["Yes", "No", "No"]), absent_from=absent_from, **profile
    )


def _random_extract_row(
    rng: random.Random, row_id: int, customer_id: str | None
) -> dict:
    numeric_override = {
        rng.choice(
            ["tenure", "seniorcitizen", "monthlycharges", "totalcharges"]
        ): rng.choice(EDGE_CASE_NUMBERS)
    }
    text_override = {
        rng.choice(list(EXTRACT_FIELDS.values())): rng.choice(
            [None, *EDGE_CASE_STRINGS]
        )
    }
    return make_extract_row(
        row_id,
        customer_id,
        rng.randrange(4),
        **rng.choice([numeric_override, numeric_override, text_override, {}]),
    )


def _random_request(
    rng: random.Random, request_id: int, customer_id: str | None
) -> dict:
    profile = {
        field: None if rng.random() < 0.1 else value
        for field, value in _random_profile(rng).items()
    }
    return make_request(
        request_id,
        customer_id,
        rng.choice([-500_000.5, -0.001, 0, 23.999, 24, 60]),
        **profile,
    )


def _random_csv_line(rng: random.Random) -> str:
    valid_fields = [
        "a",
        "",
        " ",
        '""',
        '"a,b"',
        '"say ""hi"""',
        '""""',
        "\u00e9\u2028",
        "customerID",
        '"customerID"',
        '","',
    ]
    fields = [
        rng.choice(valid_fields)
        for _ in range(rng.choice([0, 1, 20, 21, 21, 21, 21, 22]))
    ]
    if fields and rng.random() < 0.3:
        fields[rng.randrange(len(fields))] = rng.choice(
            ['"open', 'mid"dle', '"a"b', ' "a"', '"a""']
        )
    return (
        rng.choice(["", "", "\ufeff", "\ufeff\ufeff"])
        + ",".join(fields)
        + rng.choice(["", "\r"])
    )


def _random_backtest_scores(rng: random.Random) -> list[dict]:
    def random_boundary_score() -> float:
        boundary = (
            rng.randrange(1001) / 1000
            if rng.random() < 0.5
            else rng.randrange(101) / 100
        )
        return rng.choice(
            [boundary, math.nextafter(boundary, 0), math.nextafter(boundary, 1)]
        )

    models = {
        "limits": (random_boundary_score, range(6), (0, 1)),
        "bunched": (lambda: 0.5 + rng.random() * 1e-12, range(6), (0, 1, 2)),
        "constant": (lambda: rng.choice([0.0, -0.0]), range(6), (0, 1)),
        "broken": (
            lambda: rng.choice([None, math.nan, -0.1, 1.1, math.inf]),
            range(6),
            (0, 1),
        ),
        "test only": (rng.random, [0], (0, 1)),
        "train only": (rng.random, [1, 7], (0, 1)),
        "no churners": (rng.random, range(6), (0,)),
        "all churners": (rng.random, range(6), (1,)),
    }
    return [
        {
            "customer_id": f"past{i}",
            "model_name": name,
            "fold": rng.choice(folds),
            "score": score_fn(),
            "churn_flag": rng.choice(flags),
            "monthly_charges": rng.choice(MONTHLY_CHARGES[:6]),
        }
        for name, (score_fn, folds, flags) in models.items()
        for i in range(600)
    ]
