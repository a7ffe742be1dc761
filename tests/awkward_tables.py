"""Generators for a small dataset of edge cases.

All names, remarks and corrupted cells are synthetic test data.
"""

import csv
import io
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

from tests.builders import MEASUREMENT_FIELDS, as_text, result, write_tables

# Numeric-looking, blank and null-like codes, plus two that sort in the opposite order in UTF-16.
PRODUCTS = [
    "0417",
    "417",
    "NA",
    "",
    "hot",
    "HOT ",
    'GEL, "x"',
    "β/5%",
    "😀",
    "￥",
    None,
]
SPECS = [(97.0, 103.0)] * 6 + [(98.5, 101.5), (97.0, inf), (-inf, inf)]
REMARKS = [None] * 8 + [
    "",
    " padded ",
    'a "b", c',
    "ends in \\",
    "two\nlines",
    "two\r\nlines",
    "cr\ronly",
    "#1",
    "NA",
]
# Timestamps that exercise the DST gap and overlap in the test session's time zone.
DST_TRANSITIONS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 9, 2, 30),
    datetime(2024, 11, 3, 1, 30),
]
INVALID_CELLS = {
    "sample_id": [None],
    "test_date": [
        None,
        "2024-02-30",
        "01.03.2024",
        "2024-03",
        "2024-03-01 24:00:00",
        "2024-03-01T10:00:00Z",
    ],
    "replicate": ["0", "21", "two", "inf"],
    "assay_result_pct": [
        "NAN",
        "99,4",
        "99.7f",
        "1.5d",
        "0x10",
        "９９",
        "1e",
        ".",
        "1 0",
    ],
    "spec_lower_pct": ["103", "200", None],
}
VALID_CELL_VARIANTS = {
    "test_date": ["2024-03-10T02:30:00", " 2024-03-01\t"],
    "replicate": ["2.0", "2.5", "+20"],
    "assay_result_pct": [" 99.5 ", "1.001E+2", "100.", ".5"],
    "spec_upper_pct": ["inf", "+INFINITY"],
    "product": [None],
    "batch_id": [None],
}


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = Random(seed)
    results = _generate_results(rng)
    feed = _generate_feed(rng, results)
    sample_ids = [row["sample_id"] for row in results + feed]
    return write_tables(
        folder,
        assay_results=results,
        result_feed=feed,
        upload_rows=_generate_uploads(rng),
        csv_files=_generate_csv_files(rng),
        result_corrections=_generate_corrections(rng, results, feed),
        batch_requests=[
            *rng.choices(results, k=60),
            {"product": "HOT", "batch_id": "unknown"},
            {},
        ],
        investigations=[
            {
                "investigation_id": investigation_id,
                "sample_id": rng.choice(sample_ids),
                "root_cause": rng.choice(["product", "instrument", None]),
                "closed_at": rng.choice(
                    [_random_timestamp(rng), _random_timestamp(rng), None]
                ),
            }
            for investigation_id in range(40)
        ],
        product_catalog=[
            {
                "product": name,
                "target_pct": 100.1,
                "sigma_pct": 0.3,
                "spec_lower_pct": 97.0,
                "spec_upper_pct": upper,
            }
            for name, upper in {
                "HOT": 103.0,
                "0417": inf,
                "": 103.0,
                "unused": 103.0,
            }.items()
        ],
        review_selections=[
            {"selection_id": selection_id, "products": products, "statuses": statuses}
            for selection_id, (products, statuses) in enumerate(
                [
                    (None, None),
                    ([], None),
                    (["HOT"], []),
                    ([None], [None]),
                    (["HOT", "HOT", None, "0417", ""], ["OOS", "OOS", None, "OOT"]),
                    (["unknown", "SINGLE"], None),
                    (None, ["oos", "OOT"]),
                ]
            )
        ],
    )


def _random_timestamp(rng: Random) -> datetime:
    day = datetime(2023, 11, 1) + timedelta(days=rng.randrange(400))
    timestamps = [day] * 5 + [
        day + timedelta(hours=rng.randrange(24)),
        day + timedelta(microseconds=1),
    ]
    return rng.choice([*timestamps, rng.choice(DST_TRANSITIONS)])


def _generate_batch_test(rng: Random, prefix: str) -> list[dict]:
    """Generate up to five replicates. About half of all rows are skewed to product HOT; the mean shifts up in May."""
    product = rng.choice(["HOT", rng.choice(PRODUCTS)])
    batch_id = rng.choice(["CONTROL"] * 3 + [f"B{rng.randrange(200)}"] * 8 + [None, ""])
    test_date, (lower, upper) = _random_timestamp(rng), rng.choice(SPECS)
    batch_mean = rng.gauss(
        100 + 0.8 * (test_date > datetime(2024, 5, 1)), 0.3
    ) + rng.choice([0] * 12 + [-4, 2])
    return [
        result(
            rng.choice(
                [round(rng.gauss(batch_mean, 0.3), 2)] * 40
                + [97.0, 103.0, 101.0, 0.0, 200.0]
            ),
            sample_id=f"{prefix}-{i}",
            product=product,
            batch_id=batch_id,
            test_date=test_date,
            replicate=rng.choice([i + 1, 1]),
            spec_lower_pct=lower,
            spec_upper_pct=upper,
            analyst_id=rng.choice(["A-1", "A-1", "A-2", "", None]),
            instrument_id=rng.choice(["I-1", "I-1", "I-2", "I-3", "I-4", "", None]),
            received_at=rng.choice(
                [test_date + timedelta(hours=rng.expovariate(0.01))] * 9 + [None]
            ),
            remarks=rng.choice(REMARKS),
        )
        for i in range(rng.randint(1, 5))
    ]


def _generate_results(rng: Random) -> list[dict]:
    rows = [row for i in range(500) for row in _generate_batch_test(rng, f"R{i}")]
    rows += [
        {**row, "sample_id": f"COPY{i}"}
        for i, row in enumerate(rng.choices(rows[:30], k=25))
    ]
    baseline_edge_cases = {
        "CONSTANT": [99.1] * 14,
        "SINGLE": [100.0, 50.0],
        "FAILING": [50.0, 51.0],
        "PAIR": [99.0, 101.0],
    }
    for product, values in baseline_edge_cases.items():
        for i, value in enumerate(values):
            test_date = datetime(2024, 1, 1) + timedelta(days=i // 3 * 40)
            rows.append(
                result(
                    value,
                    sample_id=f"{product}-{i}",
                    product=product,
                    test_date=test_date,
                )
            )
    rng.shuffle(rows)
    return rows


def _generate_feed(rng: Random, results: list[dict]) -> list[dict]:
    rows = [row for i in range(120) for row in _generate_batch_test(rng, f"F{i}")]
    for row in rng.sample(rows, 150):
        row["sample_id"] = rng.choice([rng.choice(rows), rng.choice(results), rows[0]])[
            "sample_id"
        ]
    invalid_overrides = [
        {"assay_result_pct": nan},
        {"spec_upper_pct": nan},
        {"spec_lower_pct": inf},
        {"replicate": 21},
    ]
    for row in rng.sample(rows, 40):
        row.update(
            rng.choice(
                [*invalid_overrides, {rng.choice(list(MEASUREMENT_FIELDS)): None}]
            )
        )
    # PAIR loses its control limits, SINGLE gains them, and CONSTANT returns to zero variance after two revisions.
    rows += [
        result(50.0, sample_id="PAIR-0", product="PAIR"),
        result(99.0, sample_id="NEW", product="SINGLE"),
    ]
    for row in rows:
        row["received_at"] = datetime(2025, 1, 1) + timedelta(days=rng.randrange(40))
    for day, value in ((1, 104.7), (2, 99.1)):
        rows.append(
            result(
                value,
                sample_id="CONSTANT-0",
                product="CONSTANT",
                received_at=datetime(2025, 1, day),
            )
        )
    messages = [
        {**row, "message_id": message_id} for message_id, row in enumerate(rows)
    ]
    messages += rng.choices(messages, k=60)
    rng.shuffle(messages)
    return messages


def _generate_corrections(
    rng: Random, results: list[dict], feed: list[dict]
) -> list[dict]:
    targets = [
        *rng.choices(results[:60], k=80),
        *[results[0]] * 60,
        *rng.choices(feed, k=400),
    ]
    return [
        {
            "correction_id": correction_id,
            "sample_id": target["sample_id"],
            "corrected_result_pct": rng.choice(
                [target["assay_result_pct"], 100.0, 97.0, 50.0, nan, None]
            ),
            "corrected_at": datetime(2025, 1, 1)
            + timedelta(days=rng.randrange(0, 80, 2)),
        }
        for correction_id, target in enumerate(targets)
    ]


def _generate_text_rows(rng: Random, prefix: str) -> list[dict]:
    """Generate string-typed rows for one upload or file. About a third of these inputs contain an invalid cell."""
    typed_rows = [
        row
        for i in range(rng.choice([1, 2, 12]))
        for row in _generate_batch_test(rng, f"{prefix}.{i}")
    ]
    rows = [
        as_text({**row, "test_date": row["test_date"].replace(microsecond=0)})
        for row in typed_rows
    ]
    for cell_variants in [
        VALID_CELL_VARIANTS,
        VALID_CELL_VARIANTS,
        rng.choice([VALID_CELL_VARIANTS, VALID_CELL_VARIANTS, INVALID_CELLS]),
    ]:
        column = rng.choice(list(cell_variants))
        rng.choice(rows)[column] = rng.choice(cell_variants[column])
    rows[-1]["sample_id"] = rng.choice(
        [rows[-1]["sample_id"]] * 4 + ["SHARED", "R0-0", " ", rows[0]["sample_id"]]
    )
    return rows + rows[:1] * (rng.random() < 0.05)


def _generate_uploads(rng: Random) -> list[dict]:
    rows = [
        {**row, "upload_id": upload_id}
        for upload_id in range(80)
        for row in _generate_text_rows(rng, f"U{upload_id}")
    ]
    rng.shuffle(rows)
    return [{**row, "row_id": row_id} for row_id, row in enumerate(rows)]


def _generate_csv_text(rng: Random, prefix: str) -> str:
    columns = [*MEASUREMENT_FIELDS, *rng.choice([[], ["remarks"], ["remarks", "lab"]])]
    rng.shuffle(columns)
    line_end = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    buffer.write(rng.choice(["", "\ufeff", line_end, "\ufeff" + line_end]))
    writer = csv.writer(
        buffer,
        lineterminator=line_end,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow([*columns, "product"])
    for row in _generate_text_rows(rng, prefix):
        cells = [
            {**row, "remarks": rng.choice(REMARKS), "lab": "north"}[name]
            for name in columns
        ]
        writer.writerow([*cells, *rng.choice([[], ["ignored", "too"]])])
        buffer.write(line_end * (rng.random() < 0.1))
    return rng.choice([buffer.getvalue(), buffer.getvalue().rstrip()])


def _generate_csv_files(rng: Random) -> list[dict]:
    header = ",".join(MEASUREMENT_FIELDS)
    contents = [
        None,
        "",
        "\ufeff",
        "\n\n",
        header,
        header.upper(),
        header.replace(",", ";"),
        f"{header}\nS1,B1",
    ]
    contents += [_generate_csv_text(rng, f"C{i % 50}") for i in range(70)]
    return [
        {
            "file_id": file_id,
            "received_at": datetime(2025, 1, rng.randint(1, 3)),
            "content": content,
        }
        for file_id, content in enumerate(contents)
    ]
