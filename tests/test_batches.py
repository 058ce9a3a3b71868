"""Tests for JSON batch parsing (compared with Python's JSON parser), scoring and summaries.

The request bodies are synthetic, and many are intentionally malformed.
"""

import json
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from staywise.operators.requests import DEFAULTS
from staywise.plans import scoring
from staywise.schema import KNOWN_VALUES, REQUEST_TYPES
from staywise.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    at,
    collect_by_key,
    append_to_table,
    write_deployed_model,
    collect_rows,
    read_parquet_rows,
)

LIMITS = {
    "tenure": 120,
    "senior_citizen": 1,
    "monthly_charges": 500,
    "total_charges": Decimal("99999999.99499"),
}
VALID_CUSTOMER_JSON = '{"tenure": 3, "monthly_charges": 20}'
FIELD_VALUES = [
    *(
        "0",
        "1",
        "-0.0",
        "9.0",
        "9.5",
        "120",
        "121",
        "500",
        "500.004",
        "-0.004",
        "1.005",
        "2.675",
        "1e2",
        "12E-1",
    ),
    *("1e400", "1e-400", "1e-30", "-1e-30", "99999999.994", "99999999.995"),
    *(
        "1" + "0" * 45,
        "0.30000000000000004",
        "4294967299",
        "9" * 1100,
        "500." + "0" * 28 + "1",
    ),
    *(
        "true",
        "false",
        "null",
        "[]",
        "[1]",
        "{}",
        '""',
        '"7"',
        '"007"',
        '"7.0"',
        '"-0"',
        '" 7"',
        '"7\\n"',
        '"1e1"',
    ),
    *('"7."', '"NaN"', '"Male"', '"M\\u0061le"', '"male"', '"null"'),
]
REQUEST_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "[]",
        "7",
        "{}",
        '{"customers": []}',
        '{"customers": null}',
        '{"customers": {}}',
    ),
    *(
        '{"customers": "[1]"}',
        f'{{"Customers": [{VALID_CUSTOMER_JSON}]}}',
        f"[{VALID_CUSTOMER_JSON}]",
        f'[{{"customers": [{VALID_CUSTOMER_JSON}]}}]',
    ),
    *(
        f'{{"customers": [{VALID_CUSTOMER_JSON}]}}{suffix}'
        for suffix in ("", "\n ", " x", "}", "]", ",1", ", 1]", "{}")
    ),
    *(
        f'{{"customers": [{VALID_CUSTOMER_JSON}]',
        f'{{"customers": [{VALID_CUSTOMER_JSON},]}}',
        f"{{'customers': [{VALID_CUSTOMER_JSON}]}}",
    ),
    *(
        f'{{"customers": [{VALID_CUSTOMER_JSON}], "customers": []}}',
        f'{{"customers": 1, "customers": [{VALID_CUSTOMER_JSON}]}}',
    ),
    f'{{"customers": [null, 1, "x", [], {{}}, [{VALID_CUSTOMER_JSON}], {json.dumps(VALID_CUSTOMER_JSON)}, {VALID_CUSTOMER_JSON}]}}',
    '{"customers": [{"tenure": NaN, "monthly_charges": 1}]}',
    '{"customers": [{"tenure": 03, "monthly_charges": 1}]}',
    '{"customers": [{"Tenure": 3, "monthly_charges": 1}, {"tenure": -1, "tenure": 4, "monthly_charges": 1, "x": {}}]}',
    *(
        '{"customers": ['
        + ", ".join(
            f'{VALID_CUSTOMER_JSON[:-1]}, "{field}": {value}}}'
            for value in FIELD_VALUES
        )
        + "]}"
        for field in (*LIMITS, "gender", "customer_id")
    ),
    '{"customers": [' + ",\n".join([VALID_CUSTOMER_JSON] * 700) + "]}",
]


def read_entry(element) -> dict | None:
    if (
        not isinstance(element, dict)
        or element.get("tenure") is None
        or element.get("monthly_charges") is None
    ):
        return None
    entry = {}
    for field, data_type in REQUEST_TYPES.items():
        value = element.get(field)
        if value is None:
            value = DEFAULTS.get(field)
        elif data_type == "string":
            if not isinstance(value, str) or value not in KNOWN_VALUES.get(
                field, [value]
            ):
                return None
        else:
            if isinstance(value, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value):
                value = Decimal(value)
            if not isinstance(value, Decimal) or not 0 <= value <= LIMITS[field]:
                return None
            if data_type == "int" and value != int(value):
                return None
            value = (
                int(value)
                if data_type == "int"
                else abs(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
            )
        entry[field] = value
    if entry["total_charges"] is None:
        entry["total_charges"] = entry["monthly_charges"] * entry["tenure"]
    return entry


def read_batches(source: str) -> list[dict]:
    rows = []
    for batch_id, body in {
        row["batch_id"]: row["body"]
        for row in read_parquet_rows(source, "batch_payloads")
    }.items():
        try:
            elements = json.loads(
                body, parse_float=Decimal, parse_int=Decimal, parse_constant=int
            )["customers"]
        except (ValueError, TypeError, KeyError):
            elements = None
        if not isinstance(elements, list) or not elements:
            rows.append(
                {
                    "batch_id": batch_id,
                    "entry_no": 0,
                    "status": "bad_batch",
                    **dict.fromkeys(REQUEST_TYPES),
                }
            )
            continue
        for entry_no, entry in enumerate(map(read_entry, elements), 1):
            metadata = {
                "batch_id": batch_id,
                "entry_no": entry_no,
                "status": "valid" if entry else "rejected",
            }
            rows.append(metadata | (entry or dict.fromkeys(REQUEST_TYPES)))
    return rows


@pytest.fixture(scope="module")
def broken(spark, small, tmp_path_factory):
    directory = tmp_path_factory.mktemp("batches")
    batches = [
        {"batch_id": batch_id, "submitted_at": at(0), "body": body}
        for batch_id, body in enumerate(REQUEST_BODIES)
    ]
    append_to_table(directory, "batch_payloads", batches + batches[::2])
    return write_deployed_model(directory, small)


@pytest.fixture(params=["medium", "broken"])
def source(request):
    return request.getfixturevalue(request.param)


def test_parsed_entries_match_strict_json_parser(spark, source, tmp_path):
    expected = read_batches(source)
    assert_same_rows(
        collect_rows(scoring.parse_batch_payloads(spark, source, str(tmp_path))),
        expected,
    )
    quarantine = collect_rows(read_table(spark, str(tmp_path), "quarantine"))
    assert len(quarantine) == sum(row["status"] != "valid" for row in expected)
    assert all(row["reasons"] for row in quarantine)


def test_deep_nesting_affects_only_its_own_element(spark, tmp_path):
    nested_json = '[{"a": "]", "b":' * 50_000 + "0" + "}]" * 50_000
    valid_json = f'{{"customers": [{VALID_CUSTOMER_JSON[:-1]}, "x": {nested_json}}}, {VALID_CUSTOMER_JSON[:-1]}, "gender": {nested_json}}}, {VALID_CUSTOMER_JSON}]}}'
    bodies = enumerate(
        [
            valid_json,
            valid_json.replace('"b":0', '"b":'),
            valid_json.replace("0}]", "0", 1),
        ]
    )
    source = append_to_table(
        tmp_path,
        "batch_payloads",
        [{"batch_id": batch_id, "body": body} for batch_id, body in bodies],
    )
    statuses = [
        row.status
        for row in sorted(scoring.parse_batch_payloads(spark, source).collect())
    ]
    assert statuses == ["valid", "rejected", "valid", "bad_batch", "bad_batch"]


def test_batch_summary_matches_entry_totals(spark, source, tmp_path):
    scored_rows = collect_rows(
        scoring.nightly_batch_scoring(spark, source, str(tmp_path))
    )
    totals = Counter((row["batch_id"], row["status"]) for row in read_batches(source))
    totals.update((row["batch_id"], row["risk_level"]) for row in scored_rows)
    for row in scored_rows:
        totals[row["batch_id"], "at risk"] += (
            row["revenue_at_risk_annual"] * row["flagged_for_outreach"]
        )
    category_by_column = {
        "scored": "valid",
        "rejected": "rejected",
        "flagged_for_outreach": "High",
        "high_risk": "High",
    }
    expected = [
        {"batch_id": batch_id, "bad_batch": totals[batch_id, "bad_batch"] > 0}
        | {
            column: totals[batch_id, category]
            for column, category in (
                category_by_column | {"medium_risk": "Medium", "low_risk": "Low"}
            ).items()
        }
        | {"annual_revenue_at_risk": float(totals[batch_id, "at risk"])}
        for batch_id in {batch_id for batch_id, _ in totals}
    ]
    assert_same_rows(collect_rows(scoring.batch_summary(spark, source)), expected)
    assert_same_rows(
        collect_rows(read_table(spark, str(tmp_path), "batch_summary")), expected
    )


def test_json_file_scoring_is_idempotent_and_needs_no_dictionary(
    spark, small, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    (input_dir / "2.json").touch()
    (input_dir / "17.JSON").write_text(
        f'{{\n"customers": [\n{VALID_CUSTOMER_JSON},\n{{"tenure": -1, "gender": 5}}]}}\n'
    )
    (input_dir / "cut off.json").write_text('{"customers": [')
    model_dir = append_to_table(
        tmp_path / "model", "model_trees", read_parquet_rows(small, "model_trees")
    )
    for _ in range(2):
        scoring.nightly_batch_scoring(spark, str(input_dir), output_dir, model_dir)
    (entry,) = collect_rows(read_table(spark, output_dir, "scored_entries"))
    assert (entry["batch_id"], entry["risk_level"], entry["recommended_action"]) == (
        17,
        "High",
        "contract_offer",
    )
    assert entry["risk_factors"] == entry["protective_factors"] == []
    assert (
        read_table(spark, output_dir, "quarantine").where("batch_id = 2").first().status
        == "bad_batch"
    )
    quarantine = collect_by_key(
        read_table(spark, output_dir, "quarantine").where("batch_id != 2"), "status"
    )
    assert quarantine["rejected"]["reasons"] == ["gender", "monthly_charges", "tenure"]
    assert quarantine["bad_batch"]["reasons"] == ["malformed JSON"]
    assert quarantine["bad_batch"]["raw"] == '{"customers": ['
