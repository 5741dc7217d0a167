"""A small synthetic test dataset with a high density of edge cases.

Covers a skewed symbol, ties, duplicates, fractional seconds, timestamps around DST transitions and
before 1970, extreme prices, incorrect year partitions, and deliberately corrupted files and messages.
"""

import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta
from urllib.parse import quote_plus

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_SYMBOLS = [
    "AAA",
    "aaa",
    " AAA ",
    "NA",
    "",
    None,
    'Q,"x"',
    "}{\\",
    "ÉÜ株",
    "\U0001d400",
]
SYMBOLS = ["HOT"] * 6 + EDGE_CASE_SYMBOLS
BASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 57),
    datetime(2023, 12, 31, 23, 55),
    datetime(2024, 3, 10, 1, 58),
    datetime(2024, 6, 30, 23, 57),
    datetime(2024, 11, 3, 1, 30),
]
PRICES = [100] * 6 + [101, 99, 110, 111, 90, 89, 1000, 0, -7]
EXTREME_PRICES = [2**53 + 1, 2**53 + 3, 2**63 - 1, -(2**63), -(2**53) - 1]
INVALID_PRICES = [None, "", "NaN", "1,5", "12d", "9223372036854775808", "1e30"]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024",
    "2024-02-30",
    "2024-01-01 24:00:00",
    "01/02/2024",
    "20240102",
]


def write(output_dir, empty=False):
    """Write all tables to ``output_dir`` (schemas only if ``empty``) and return its path."""
    rng = random.Random(7)
    history = [_random_history_row(rng) for _ in range(900)]
    history += history[:40] + history[:1] * 60
    tick_files = _random_staged_files(rng, "ticks", _random_tick_jsonl)
    daily_files = _random_staged_files(rng, "daily", _random_daily_csv)
    tables = {
        "stream_prices_history": history,
        "price_by_date": _random_daily_rows(rng),
        "raw_ticks": _random_batches(rng, _random_raw_tick),
        "raw_daily_prices": _random_batches(rng, _random_raw_close),
        "tick_files": tick_files,
        "daily_files": daily_files,
        "stream_records": [
            _record(rng, n, history) for n in rng.sample(range(-200, 400), 500)
        ],
        "file_notifications": [
            {
                "notification_id": n,
                "received_at": _random_arrival_time(rng),
                "body": _random_notification_body(rng, daily_files),
            }
            for n in range(40)
        ],
        "queue_envelopes": [_random_envelope(rng, n, tick_files) for n in range(40)],
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows)
        fields = [
            f.with_type(pa.int32()) if f.name == "p_year" else f for f in table.schema
        ]
        table = table.cast(pa.schema(fields))
        pq.write_table(table[: 0 if empty else None], output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_event_time(rng):
    seconds = rng.choice([0, 0, 0.5, 1, 120, 180, 420, 720, 1020.5, 3600, 86400])
    return rng.choice(BASE_TIMESTAMPS) + timedelta(seconds=seconds)


def _random_arrival_time(rng):
    return datetime(2025, 1, 1) + timedelta(
        seconds=rng.choice([0, 0.25, 1, 60, 7200, 86400])
    )


def _random_history_row(rng):
    symbol = rng.choice([*SYMBOLS, "WILD", "OLD"])
    produced_at = BASE_TIMESTAMPS[1] if symbol == "OLD" else _random_event_time(rng)
    delay = timedelta(seconds=rng.choice([-0.5, 0, 300, 3600, 3600.5, 400 * 86400]))
    return {
        "symbol": symbol,
        "price": rng.choice(
            EXTREME_PRICES + PRICES[:2] if symbol == "WILD" else PRICES
        ),
        "produced_at": produced_at,
        "etl_loading_ts": produced_at + delay,
        "p_year": produced_at.year + (rng.random() < 0.1),
    }


def _random_daily_rows(rng):
    days = [date(2023, 9, 1) + timedelta(n) for n in range(480) if n % 7 < 5]
    sector_returns = [[rng.gauss(0, 0.02) for _ in days] for _ in range(3)]
    closes = [
        ("ONE", days[9], 5),
        ("ONCE", date(1969, 12, 30), 5),
        ("HOT", date(1969, 12, 30), 99),
    ]
    closes += [("FLAT", close_date, 50) for close_date in days[:130]]
    closes += [("DOUBLES", close_date, 2**n) for n, close_date in enumerate(days[:62])]
    for n, company in enumerate(dict.fromkeys(SYMBOLS)):
        log_price = math.log(100 if company == "HOT" else 900)
        for close_date, log_return in zip(days, sector_returns[n % 3]):
            log_price += log_return + rng.gauss(0, 0.001 * n)
            (copies,) = rng.choices([0, 1, 2], [1, 30, 1])
            closes += [(company, close_date, int(math.exp(log_price)))] * copies
            if rng.random() < 0.03:
                closes.append((company, close_date, rng.choice([None, 0, -5, 60])))
    partition_years = [
        close_date.year - 3 * (rng.random() < 0.1) for _, close_date, _ in closes
    ]
    return [
        {
            "company": company,
            "close_date": close_date,
            "close_price": price,
            "p_year": year,
        }
        for (company, close_date, price), year in zip(closes, partition_years)
    ]


def _random_price_text(rng, dirty):
    if dirty and rng.random() < 0.15:
        return rng.choice(INVALID_PRICES)
    if rng.random() < 0.02:
        return str(rng.choice(EXTREME_PRICES))
    templates = ["{}", "{}", " {} ", "{}.99999999999999999999", "{}0e-1"]
    return rng.choice(templates).format(rng.choice(PRICES))


def _random_raw_tick(rng, dirty):
    template = rng.choice(["{}", " {} ", "{}Z", "{}-05:00"])
    timestamp = template.format(_random_event_time(rng).isoformat(rng.choice(" T")))
    return {
        "symbol": rng.choice(SYMBOLS),
        "price": _random_price_text(rng, dirty),
        "produced_at": (
            rng.choice(INVALID_TIMESTAMPS)
            if dirty and rng.random() < 0.15
            else timestamp
        ),
    }


def _random_raw_close(rng, dirty):
    price_date = str(
        date(2024, 12, 16) + timedelta(rng.choice([0, 1, 2, 3, 14, 15, 16, 17]))
    )
    edge_case_dates = [
        *INVALID_TIMESTAMPS,
        f"{price_date}T23:00:00-05:00",
        f" {price_date}",
        "2025-1-1",
        "31-12-2024",
    ]
    return {
        "company": rng.choice(SYMBOLS),
        "price_date": (
            rng.choice(edge_case_dates) if dirty and rng.random() < 0.3 else price_date
        ),
        "close_price": _random_price_text(rng, dirty) if rng.random() < 0.97 else None,
    }


def _random_batches(rng, make_row):
    rows = []
    for batch_id in rng.sample(range(-20, 60), 40):
        received_at = _random_arrival_time(rng)
        dirty = rng.random() < 0.5
        for n in range(rng.choice([1, 2, 10, 30])):
            row_key = {"batch_id": batch_id, "line_no": n + 1}
            rows.append(row_key | make_row(rng, dirty) | {"received_at": received_at})
    return rows


def _random_tick_line(rng, dirty):
    tick = _random_raw_tick(rng, dirty) | rng.choice(
        [{}, {"price": 100}, {"price": 2.5}]
    )
    tick |= rng.choice(
        [{}, {}, {"Note": 'a}{"b'}, {"lot": 5, "venue": None}, {"late": True}]
    )
    line = json.dumps(tick, ensure_ascii=rng.random() < 0.5)
    corrupted = [line[:20], line + line, f"[{line}]", "17", "  ", "{}", f" {line} "]
    return rng.choice(corrupted) if dirty and rng.random() < 0.2 else line


def _random_tick_jsonl(rng, dirty):
    lines = [_random_tick_line(rng, dirty) for _ in range(rng.choice([0, 1, 8, 25]))]
    return rng.choice(["\n", "\r\n"]).join(lines)


def _random_daily_csv(rng, dirty):
    header = [
        "company",
        "date",
        "close_price" if rng.random() < 0.9 else "last",
        "remark",
    ]
    rng.shuffle(header)
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r", "\r\n"]))
    writer.writerows([[], header] if dirty else [header])
    for _ in range(rng.choice([0, 1, 1, 12])):
        row = _random_raw_close(rng, dirty)
        row |= {"date": row["price_date"], "remark": 'seen, "twice"'}
        writer.writerow(
            [row.get(name) for name in header][: rng.choice([4] * 9 + [2, 0])]
        )
    return buffer.getvalue()


def _random_staged_files(rng, key_prefix, make_text):
    return [
        {
            "file_id": file_id,
            "bucket_name": "staging",
            "object_key": f"{key_prefix}/ü 5%+x={file_id}",
            "modified_at": _random_arrival_time(rng),
            "file_text": make_text(rng, rng.random() < 0.5) if n else "",
        }
        for n, file_id in enumerate(rng.sample(range(-20, 120), 30))
    ]


def _random_notification_body(rng, files):
    keys = [
        quote_plus(rng.choice(files)["object_key"])
        for _ in range(rng.choice([0, 1, 1, 3]))
    ]
    keys += rng.choice([[]] * 12 + [keys, ["unknown"], ["5%z"], [None]])
    records = [
        {"s3": {"bucket": {"name": "staging"}, "object": {"key": key}}} for key in keys
    ]
    body = json.dumps({"Records": records})
    edge_case_bodies = [
        body[:-1],
        body + body,
        json.dumps({"Event": "s3:TestEvent", "Records": records}),
        json.dumps({"Event": "other", "Records": [5, None, *records]}),
        json.dumps({"records": records}),
        json.dumps({"Records": {"s3": None}}),
        f"[{body}]",
    ]
    return rng.choice(edge_case_bodies) if rng.random() < 0.3 else body


def _random_envelope(rng, envelope_id, files):
    bodies = [
        _random_notification_body(rng, files) for _ in range(rng.choice([0, 1, 1, 2]))
    ] + [None] * (envelope_id == 3)
    messages = [{"message_id": "m", "body": body} for body in bodies]
    return {
        "envelope_id": envelope_id,
        "received_at": _random_arrival_time(rng),
        "messages": messages,
    }


def _record(rng, record_id, history):
    history_row = rng.choice(history)
    tick = {name: history_row[name] for name in ("symbol", "price", "produced_at")}
    text = (
        json.dumps(tick, default=str)
        if rng.random() < 0.6
        else _random_tick_line(rng, True)
    )
    payloads = [
        f"{text}\n".encode(),
        text.encode(),
        text.encode("utf-16"),
        b"",
        b"a\rb\n\nc",
    ]
    load_delay = timedelta(seconds=rng.choice([-1, 0, 60, 3600, 3600.5]))
    return {
        "record_id": record_id,
        "partition_key": history_row["symbol"] or "unknown",
        "payload": rng.choices(payloads, [30, 5, 1, 1, 1])[0],
        "arrived_at": history_row["etl_loading_ts"] - load_delay,
    }
