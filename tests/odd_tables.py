"""Small edge-case tables covering nulls, NaN, ties, boundary timestamps, unusual strings and one skewed key.

All data is synthetic, including the malformed files and reports.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa

from holdfast.plans.subscription.customers import CATEGORICAL_COLUMNS
from holdfast.sources.layouts import SUBSCRIBERS

NAN, INF = float("nan"), float("inf")
TIMESTAMP_TYPE = pa.timestamp("us")
LAST_SALE = datetime(2025, 11, 30, 18, 30)
EDGE_CASE_TEXTS = [
    "v2.1",
    " padded\t",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "東浜",
    "😀",
    "\uffee",
    "NA",
    "",
]


def build():
    """Return all seven tables, keyed by name."""
    rng = random.Random(7)
    return {
        "invoice_lines": _generate_invoice_lines(rng),
        "subscribers": _generate_subscribers(rng, [f"s{i:03d}" for i in range(122)]),
        "subscriber_updates": _generate_subscriber_updates(rng),
        "viewers": _generate_viewers(rng),
        "campaign_recipients": _generate_recipients(rng),
        "csv_drops": _generate_deliveries(),
        "saved_reports": _generate_reports(),
    }


def _generate_columns(rng, n_rows, **columns):
    """Generate random columns of ``n_rows`` values from (data type, common values, rare values) specs."""
    return {
        name: pa.array(
            [
                rng.choice(rare_values if rng.random() < 0.06 else common_values)
                for _ in range(n_rows)
            ],
            data_type,
        )
        for name, (data_type, common_values, rare_values) in columns.items()
    }


def _generate_invoice_lines(rng):
    # Many sales fall on, or one minute either side of, the day boundaries for labels, cutoffs and inactivity periods.
    timestamps = [
        LAST_SALE - timedelta(days=days, minutes=minutes)
        for days in (29, 30, 59, 89, 90, 91, 121, 179, 181, 182, 269, 359, 500)
        for minutes in (-1, 0, 1)
    ] + [
        LAST_SALE,
        datetime(2025, 3, 1),
        datetime(2025, 3, 9, 2, 30),
        datetime(2024, 2, 29, 23, 59),
    ]
    prices = [Decimal(price) for price in ("0.001", "2.500", "10.000")]
    columns = _generate_columns(
        rng,
        400,
        invoice_no=(
            pa.string(),
            [*map(str, range(25)), "C1", "C2"],
            [None, "c1", " C1", "", "C"],
        ),
        stock_code=(pa.string(), ["a", "A", "a ", "01", "1"], [None, ""]),
        description=(pa.string(), ["mug"], [None, *EDGE_CASE_TEXTS]),
        quantity=(pa.int32(), [1, 4], [None, 0, -3, 2**31 - 1, -(2**31)]),
        invoice_date=(TIMESTAMP_TYPE, timestamps, timestamps),
        unit_price=(pa.decimal128(18, 3), prices, [None, Decimal(0), Decimal(-1)]),
        customer_id=(pa.int64(), [*range(1, 90), *[2**62] * 45], [None, -5]),
        country=(pa.string(), ["Ålvheim", "Other", "zed", *"ABCDEFGH"], [None]),
    )
    delays = [
        timedelta(0),
        timedelta(hours=24),
        timedelta(hours=24, seconds=1),
        timedelta(days=120),
    ]
    load_times = [
        max(invoice_date, datetime(2025, 7, 1)) + rng.choice(delays)
        for invoice_date in columns["invoice_date"].to_pylist()
    ]
    lines = pa.table({**columns, "loaded_at": pa.array(load_times, TIMESTAMP_TYPE)})
    partial_line = {"quantity": 1, "unit_price": prices[1], "customer_id": 999}
    extra_rows = [
        {**partial_line, "invoice_date": timestamps[0], "loaded_at": LAST_SALE}
    ]
    return pa.concat_tables(
        [lines, lines.slice(0, 20), pa.Table.from_pylist(extra_rows, lines.schema)]
    )


def _generate_subscribers(rng, customer_ids, new_level="yes"):
    edge_case_totals = [
        " ",
        "",
        "n/a",
        "NaN",
        "Infinity",
        "1,204.50",
        "$80.00",
        "1e999",
        "1d",
        "\t5",
        "٣",
        None,
    ]
    columns = _generate_columns(
        rng,
        len(customer_ids),
        senior_citizen=(pa.int32(), [0, 1], [None, 0]),
        tenure=(pa.int32(), [0, 11, 12, 30], [None, -1]),
        **{
            name: (pa.string(), ["Yes", "No"], [None, "Yes ", new_level])
            for name in CATEGORICAL_COLUMNS
        },
        monthly_charges=(pa.float64(), [20.1, 20.1, 70.0], [None, NAN, INF, 0.0, -5.0]),
        total_charges=(
            pa.string(),
            ["100", " 12.5 ", "1.2e+03", "-.5", "+7.", *edge_case_totals],
            edge_case_totals,
        ),
        churn=(pa.string(), ["Yes", "No", "No"], [None, "yes", "Yes "]),
    )
    return pa.table({"customer_id": pa.array(customer_ids, pa.string()), **columns})


def _generate_subscriber_updates(rng):
    customer_ids = [
        rng.choice(["s000", rng.choice([None, "new"]), f"s{rng.randrange(150):03d}"])
        for _ in range(150)
    ]
    change_times = [datetime(2025, 7, rng.randint(1, 4)) for _ in customer_ids]
    updates = _generate_subscribers(rng, customer_ids, new_level="Prepaid")
    updates = updates.add_column(
        0, "changed_at", pa.array(change_times, TIMESTAMP_TYPE)
    )
    updates = updates.add_column(
        0, "update_id", pa.array(rng.sample(range(1000), len(customer_ids)), pa.int64())
    )
    return pa.concat_tables([updates, updates.slice(0, 15)])


def _generate_viewers(rng):
    categorical_columns = (
        "gender",
        "region",
        "device",
        "payment_method",
        "favorite_genre",
    )
    columns = _generate_columns(
        rng,
        200,
        age=(pa.int32(), [20, 45, 70], [None, 0]),
        last_login_days=(pa.int32(), [0, 14, 15, 30, 61], [None, 90]),
        watch_hours=(pa.float64(), [0.0, 1.5, 40.0], [None, NAN, -INF, 1e9]),
        monthly_fee=(pa.float64(), [7.49, 7.49, 0.1 + 0.2], [None, NAN, 0.0]),
        number_of_profiles=(pa.int32(), [1], [1]),
        churned=(
            pa.string(),
            ["1", "0", " YES\t", "\u00a0no\u3000"],
            [None, "", "\u00a0", "Y", "2", "1.0"],
        ),
        subscription_type=(pa.string(), ["Basic", "Premium", "premium"], [None]),
        **{
            name: (pa.string(), EDGE_CASE_TEXTS, [None]) for name in categorical_columns
        },
        avg_watch_time_per_day=(pa.float64(), [0.5], [NAN]),
    )
    return pa.table({"customer_id": [f"v{i:03d}" for i in range(200)], **columns})


def _generate_recipients(rng):
    flag_spec = (pa.int32(), [0, 1], [None, 0, 1])
    columns = _generate_columns(
        rng,
        239,
        recency=(pa.int32(), [1, 12], [None, 5]),
        history_segment=(pa.string(), ["low", "high"], [None, "rare"]),
        history=(pa.float64(), [24.5, 24.5, 300.0], [None, NAN, INF, -1.0]),
        mens=flag_spec,
        womens=flag_spec,
        zip_code=(pa.string(), ["City", "city", "St. `A`"], [None]),
        newbie=(pa.int32(), [1], [1]),
        channel=(pa.string(), ["Online", "Phone"], [None]),
        segment=(
            pa.string(),
            ["No E-Mail", "Mens E-Mail", "Womens E-Mail"],
            [None, "no e-mail"],
        ),
        visit=flag_spec,
        conversion=(pa.int32(), [0, 0, 1], [None, 2, -1]),
        spend=(pa.float64(), [0.0, 0.0, 99.5], [None, NAN, INF]),
    )
    return pa.table({"unit_id": rng.sample(range(-50, 1000), 239), **columns})


def _generate_deliveries():
    invoice_header = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
    numbers = [
        "2",
        " +2 ",
        "2.0",
        "0.2e1",
        "2.5",
        "two",
        "3000000000",
        "1e400",
        " ",
        "NA",
        "1e-30",
        ".",
        "-0",
    ]
    numbers += [
        "0.0005",
        "999999999999999.9995",
        "9223372036854775807.0",
        "1.00000000000000000001",
        "2\t",
    ]
    dates = [
        "7/23/2025 9:08",
        "02/29/2024 23:59",
        "2/30/2025 9:08",
        "13/1/2025 9:08",
        "1/1/2025 24:00",
        "",
    ]
    dates += [
        "2025-07-23 09:08:60",
        "2025-07-23",
        "2025-07-23T09:08:00",
        " 7/23/2025 9:08",
        "7/23/25 9:08",
    ]
    valid_record = (
        '007, a ,"PIÑA, 7"" \r\n\nJUG",3,2025-07-23 09:08:00,1.2345,17850.0,Ålvheim'
    )
    invoices = [
        invoice_header,
        valid_record,
        valid_record,
        "",
        f"{valid_record},extra",
        "1,a,b,1,7/23/2025 9:08",
        '""',
        " ",
    ]
    invoices += [
        '2,5" x,"NA",1,7/23/2025 9:08,1,1,"a"b',
        *(f"1,a,b,1,{date},1,2,c" for date in dates),
    ]
    for number in numbers:
        for quantity, price, customer_id in (
            (number, 1, 3),
            (1, number, 4),
            (1, 1, number),
        ):
            invoices.append(f"1,a,b,{quantity},7/23/2025 9:08,{price},{customer_id},c")
    retail = [
        "\r\n".join(invoices),
        "\r\n".join(invoices),
        f'\n{invoice_header}\n{valid_record}\nC9,a,"{"long " * 5000}",1,7/23/2025 9:08,1,17850,"never closed\n',
        "Note,CustomerID,InvoiceDate,Quantity,UnitPrice,Quantity\nx,17850,1/2/2025 0:00,2,4,many\n",
        invoice_header,
    ]

    subscriber_header = ",".join(reversed(SUBSCRIBERS.headers))
    subscribers = [
        f'Yes ,"1,204.50",{number},{"No," * 15}{number},0,s1' for number in numbers
    ]
    subscription = [
        "\ufeff"
        + "\n".join([subscriber_header, *subscribers, f"{subscribers[0]},", "No"]),
        "customerID,Churn\ns1,Yes,too many\n",
    ]

    viewer_header = "customer_id,churned,last_login_days,watch_hours,monthly_fee"
    viewers = [
        "v,\u00a0YES,1.5,2,3",
        "v,1,1,2,3,4",
        "v,maybe,x,2,3",
        "v,NA,1,2,3",
        "v,0,1,2",
        "v,0,1,two,3",
    ]
    media = [f"{viewer_header}\n{viewer}\nw,no,1,1,1" for viewer in viewers]
    media += [
        f'\ufeff"age",{viewer_header},region\n30,v,1,1,1,1',
        f"{viewer_header},age\nv,1,1,1,1,",
        "age\n1",
    ]
    media += [viewer_header, "\n\n"]

    results = "segment,conversion,spend\nNo E-Mail,1,2.5\nNo E-Mail,1,2.5\nx,0.5,1\nx,1,1,1\nno e-mail,0\n,1,NaN"
    experiment = [
        results,
        results,
        f"\ufeff{results}",
        "segment,visit\nNo E-Mail,1",
        "conversion",
    ]

    feeds = {
        "retail": retail,
        "subscription": subscription,
        "media": media,
        "experiment": experiment,
    }
    files = [
        (
            feed,
            (
                None
                if text is None
                else text.encode("latin-1" if feed == "retail" else "utf-8")
            ),
        )
        for feed, texts in feeds.items()
        for text in [*texts, "", None]
    ]
    return pa.table(
        {
            "file_id": list(range(len(files), 0, -1)),
            "feed": [feed for feed, _ in files],
            "file_name": ["export.csv"] * len(files),
            "received_at": pa.array([LAST_SALE] * len(files), TIMESTAMP_TYPE),
            "body": pa.array([body for _, body in files], pa.binary()),
        }
    )


def _generate_reports():
    def make_summary(title, churn_rate, features, **extra_fields):
        return {
            "domain": title,
            "n_customers": 10,
            "churn_rate": churn_rate,
            "model_auc": {
                "logistic_regression": 0.75,
                "random_forest": 1 if features else NAN,
            },
            "top_drivers": [
                {"feature": name, "importance": 0.1 if name else None}
                for name in features
            ],
            "segments": [
                {"segment": 3, "count": 7, "churn_rate": NAN, "avg_anything": 1e-7}
            ],
            "priority_matrix": {"b": 1, "B": 2, "😀": 3, "\uffee": None},
            **extra_fields,
        }

    def make_report(errors=None, uplift=None, **domains):
        document = {
            "domains": domains,
            "domain_errors": errors,
            "uplift": uplift,
            "unknown": [{"NaN": NAN}],
        }
        return json.dumps(document, indent=2)

    first = make_report(
        media=make_summary(
            "M", 0.5, ['NaN "q" \\', "東"], churn_by_plan={"z": 0.1, "Z": NAN}
        )
    )
    second = make_report(
        {"retail": "skipped (none)", "subscription": "Broke:\nNaN"},
        {"n_customers_scored": 3, "overall_conversion_rate": NAN},
        media=make_summary("M", 0.25, ["東", "new", "new", ""]),
        retail=None,
    )
    third = make_report(
        media=make_summary("Same", NAN, []),
        retail=make_summary("Same", 0.1, ["x"]),
        subscription={},
    )
    malformed = [
        None,
        "",
        first[:-1],
        first[:200],
        f"{first} x",
        first + first,
        f"{first},{first}",
        f"[{first}]",
    ]
    malformed += ["null", "7", "{'domains': null}", '{"a": 1}]']
    bodies = [
        ("busy", body)
        for body in [
            first,
            third,
            "{}",
            second,
            second,
            first,
            f" {second}\n",
            *malformed,
        ]
    ]
    bodies += [("broken", body) for body in malformed] + [
        ("namesakes", third),
        ("blank", first),
        ("blank", "{}"),
    ]
    return pa.table(
        {
            "report_id": list(range(len(bodies))),
            "workspace": [workspace for workspace, _ in bodies],
            "saved_at": pa.array(
                [datetime(2025, 1, 1 if i == 3 else 2) for i in range(len(bodies))],
                TIMESTAMP_TYPE,
            ),
            "body": [body for _, body in bodies],
        }
    )
